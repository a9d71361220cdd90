"""Address log, outages, durations and inventory changes against poll-by-poll folds over made-up histories."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from netlens.constants import CMD_ACTIVE, CMD_IF_ALIAS, CMD_IP, CMD_LOGIN, CMD_TERSE, CMD_VLAN_TOTAL, OID_IF_ALIAS, OID_VLAN_PPPOE_TOTAL
from netlens.operators import presence as pr
from netlens.operators.sessions import active_addresses
from netlens.plans import discovery, presence, traffic
from netlens.sources.tables import SCHEMAS
from tests.compare import spark_rows

AT = [dt.datetime(2026, 11, 1) + dt.timedelta(hours=3 * k) for k in range(60)]


def _history(seed, keys):
    """Which of ``keys`` are there at each of a router's polls."""
    rng, here, out = random.Random(seed), set(), []
    for ts in AT[:40]:
        here = set() if rng.random() < .1 else here ^ {k for k in keys if rng.random() < .2}
        out.append((ts, set(here)))
    return out


def _runs(history, key):
    """First and last index of each run of polls that hold ``key``."""
    out, start = [], None
    for k, (_, here) in enumerate([*history, (None, set())]):
        if key in here and start is None:
            start = k
        elif key not in here and start is not None:
            out.append((start, k - 1))
            start = None
    return out


def _sequence(spark, histories):
    return pr.in_sequence(spark.createDataFrame([(d, ts) for d, h in histories.items() for ts, _ in h], "device_id string, poll_ts timestamp_ntz"))


def test_runs_and_outages(spark):
    keys = [("10", "ana"), ("10", "Ana"), ("20", "ana"), ("30", "bo")]
    histories = {f"hw-{s}": _history(s, keys) for s in range(6)}
    rows = spark.createDataFrame([(d, ts, *k) for d, h in histories.items() for ts, here in h for k in here],
                                 "device_id string, poll_ts timestamp_ntz, segment string, subscriber string")
    sequence = _sequence(spark, histories)
    want = Counter((d, *k, h[a][0], h[b][0], b - a + 1) for d, h in histories.items() for k in keys for a, b in _runs(h, k))
    assert spark_rows(pr.runs(rows.union(rows), sequence, ["segment", "subscriber"])) == want

    want = Counter()
    for d, h in histories.items():
        segments = [(ts, {s for s, _ in here}) for ts, here in h]
        for segment in ("10", "20", "30"):
            found = _runs(segments, segment)
            for (_, last), after in zip(found, [*found[1:], None]):
                if last + 1 < len(h):
                    want[d, segment, h[last][0], h[last + 1][0], h[after[0]][0] if after else None, len({n for s, n in h[last][1] if s == segment})] += 1
    assert spark_rows(pr.segment_outages(rows, sequence)) == want


def test_durations_take_the_routers_time_first(spark):
    rows = [(0, "ana", 5), (0, "ana", None), (1, "ana", 0), (1, "ana", None), (0, "bo", 9), (1, "bo", None), (3, "cy", 7), (0, "di", None)]
    rows = spark.createDataFrame([("hw-1", AT[k], s, c) for k, s, c in rows], "device_id string, poll_ts timestamp_ntz, subscriber string, connected_seconds long")
    sequence = _sequence(spark, {"hw-1": [(ts, None) for ts in AT[:4]]})
    found = {tuple(r)[1:] for r in pr.session_durations(rows, sequence).collect()}
    assert found == {("ana", AT[0], AT[1], 0, "walk"), ("bo", AT[0], AT[1], 10_800, "polls"), ("di", AT[0], AT[0], 0, "polls")}


def test_addresses_with_and_without_flag(spark):
    lines = ["Flags: R - RADIUS", "  # NAME SERVICE ADDRESS 10.0.0.1x", " 0 R ana pppoe 02:00:00:00:00:01 100.64.0.7", "1 Ana pppoe 02:00:00:00:00:02 100.64.0.7",
             "bo pppoe x 100.64.0.256", "pppoe x 100.64.0.5", ""]
    found = active_addresses(spark.createDataFrame([("mk-1", AT[0], x) for x in lines], "device_id string, poll_ts timestamp_ntz, line string"))
    assert {(r.subscriber, r.address) for r in found.collect()} == {("ana", "100.64.0.7"), ("Ana", "100.64.0.7")}


def _land(spark, root, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def test_polls_without_a_needed_walk_are_skipped(spark, scratch):
    login, address = (f'.{c.split()[-1]}.7 = {v}' for c, v in ((CMD_LOGIN, 'STRING: "ana"'), (CMD_IP, "IpAddress: 100.64.0.1")))
    captures = [("hw-1", ts, c, b, ts) for ts in AT[:3] for c, b in ((CMD_LOGIN, login), (CMD_IP, address))]
    captures[3] = (*captures[3][:3], None, AT[1])
    captures += [("mk-1", ts, CMD_ACTIVE, b, ts) for ts, b in zip(AT, ("0 R ana pppoe x 10.0.0.1\r\n1 bo pppoe x 10.0.0.1", "", "0 R ana pppoe x 10.0.0.1"))]
    captures += [("mk-1", ts, CMD_TERSE, b, ts) for ts, b in zip(AT, ("0 name=<pppoe-ana> interface=v1", "", "0 name=<pppoe-ana> interface=v2"))]
    _land(spark, scratch, {"polls": [(d, ts, True) for d in ("hw-1", "mk-1") for ts in AT[:3]] * 2, "captures": captures})
    found = {tuple(r) for r in presence.address_assignments(spark, scratch).collect()}
    assert found == {("hw-1", "100.64.0.1", "ana", AT[0], AT[2], 2), ("mk-1", "10.0.0.1", "ana", AT[0], AT[0], 1),
                     ("mk-1", "10.0.0.1", "bo", AT[0], AT[0], 1), ("mk-1", "10.0.0.1", "ana", AT[2], AT[2], 1)}
    assert [tuple(r) for r in presence.access_segment_outages(spark, scratch).collect()] == [("mk-1", "v1", AT[0], AT[1], None, 1)]


def test_inventories_come_from_complete_walks(spark, scratch):
    total, alias = f".{OID_VLAN_PPPOE_TOTAL}.4.0.100 = INTEGER: 3", f'.{OID_IF_ALIAS}.4 = STRING: " up "'
    bodies = [(total, alias), (total, None), ("", alias), (total, alias.replace("up", "UP"))]
    walks = [("hw-1", ts, c, b, ts) for ts, both in zip(AT, bodies) for c, b in zip((CMD_VLAN_TOTAL, CMD_IF_ALIAS), both)]
    _land(spark, scratch, {"vlan_walks": walks + walks[:1], "vlan_allow": [("hw-1", "4.0.100")] * 2})
    found = sorted(tuple(r)[2:] for r in discovery.vlan_discovery_changes(spark, scratch).collect())
    assert found == [(AT[2], AT[0], "disappeared", '"up"', None), (AT[3], AT[2], "appeared", None, '"UP"')]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_report_merges_presence_and_traffic(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = presence.subscriber_status_report(spark, root).collect()
    found = {(r.device_id, r.subscriber): r for r in rows}
    assert len(found) == len(rows)
    seen = {(r.device_id, r.subscriber): r for r in presence.subscriber_last_seen(spark, root).collect()}
    reports = {(r.host, r.subscriber): r for q in (traffic.huawei_traffic_report, traffic.mikrotik_traffic_report) for r in q(spark, root).collect()}
    assert set(found) == set(seen) | set(reports)
    held = defaultdict(set)
    for r in presence.address_assignments(spark, root).collect():
        held[r.device_id, r.subscriber].add(r.address)
    for key, r in found.items():
        assert (r.online, r.last_seen) == ((seen[key].online_now, seen[key].last_seen) if key in seen else (False, None))
        report = reports.get(key)
        assert (r.download, r.upload, r.latest_timestamp) == ((report.download, report.upload, report.latest_timestamp) if report else (None,) * 3)
        assert r.address is None or r.address in held[key]
        assert r.vlan != "" and (r.vlan is None or key in seen)


def test_service_trend_agrees_with_the_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    days = defaultdict(list)
    for r in discovery.service_session_counts(spark, root).collect():
        days[r.device_id, r.service, r.poll_ts.date()].append(r.sessions)
    found = discovery.service_session_trend(spark, root).collect()
    assert {tuple(r)[:3]: (r.polls, r.min_sessions, r.max_sessions) for r in found} == {k: (len(v), min(v), max(v)) for k, v in days.items()}
