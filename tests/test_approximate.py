"""Queries without an exact reference: checked against brute force within
their stated tolerance."""

import math
from collections import defaultdict

import duckdb

from netlens.plans import presence, traffic
from tests.compare import duck


def test_p95_within_rank_window(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.itemid: (r.samples, r.p95) for r in traffic.subscriber_p95_traffic(spark, root).collect()}
    con = duck(root)
    rows = con.execute("""SELECT DISTINCT h.itemid, h.clock, h.value FROM history_uint h JOIN zbx_items i USING (itemid)
                          WHERE ends_with(i.name, ': Bits received') OR ends_with(i.name, ': Bits sent')""").fetchall()
    values = defaultdict(list)
    for itemid, _, value in rows:
        values[itemid].append(value)
    assert set(got) == set(values)
    for itemid, vals in values.items():
        vals.sort()
        n = len(vals)
        samples, p95 = got[itemid]
        assert samples == n
        target = math.ceil(0.95 * n)
        low, high = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
        assert vals[low - 1] <= p95 <= vals[high - 1]


def test_distinct_subscribers_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    approx = {(r.device_id, r.day): (r.polls, r.subscribers)
              for r in presence.distinct_subscribers_daily(spark, root).collect()}
    exact = {(r.device_id, r.day): r.n for r in presence.subscriber_availability_daily(spark, root)
             .groupBy("device_id", "day").count().withColumnRenamed("count", "n").collect()}
    assert approx
    for key, (_, est) in approx.items():
        true = exact.get(key, 0)
        assert abs(est - true) <= max(1, 0.05 * true), (key, est, true)


def test_frequent_items_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.itemid: r.rows for r in traffic.frequent_items(spark, root).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"SELECT itemid, COUNT(*) FROM '{root}/history_uint.parquet' GROUP BY 1").fetchall())
    n = sum(counts.values())
    for itemid, c in counts.items():
        if c >= 0.01 * n:
            assert itemid in got
        if c < 0.009 * n:
            assert itemid not in got
    for itemid, rows in got.items():
        assert abs(rows - counts[itemid]) <= 0.001 * n


def test_shared_address_groups_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.device_id, r.login): (r.group_id, r.size) for r in presence.shared_address_groups(spark, root).collect()}
    sessions = presence.assemble_sessions(spark, root).filter("ip_address <> ''").select(
        "device_id", "login", "ip_address").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in sessions:
        a, b = find(("login", r.device_id, r.login)), find(("ip", r.device_id, r.ip_address))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for r in sessions:
        members[find(("login", r.device_id, r.login))].append((r.device_id, r.login))
    want = {}
    for group in members.values():
        logins = sorted(set(group))
        if len(logins) >= 2:
            for device, login in logins:
                want[(device, login)] = (min(lg for _, lg in logins), len(logins))
    assert got == want
