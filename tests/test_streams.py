"""Streams over files landed in several rounds equal the batch result, across restarts."""

import datetime as dt
import os
from collections import Counter

import pytest

from netlens.functions.naming import HUAWEI, MIKROTIK
from netlens.operators import traffic as tr
from netlens.operators.varbinds import snmp_varbinds
from netlens.plans import jobs, presence
from netlens.sinks.store import VersionedStore
from netlens.sources.captures import capture_lines
from netlens.sources.tables import SCHEMAS, Tables
from netlens.streaming.outbox import alert_outbox_stream
from netlens.streaming.presence import HUAWEI_RULE, MIKROTIK_RULE, apply_capture_batch, in_landing_order, in_poll_order, presence_stream
from netlens.streaming.traffic import apply_history_batch, traffic_stream
from tests import synthetic
from tests.compare import spark_rows


def _land(spark, rows, schema, folder, parts):
    """Write rows as ``parts`` files, in order, into ``folder``; return the file groups."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, (len(rows) + parts - 1) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    return [lambda c=c, k=k: spark.createDataFrame(c, schema).coalesce(1).write.parquet(f"{folder}/part-{k:04d}")
            for k, c in enumerate(chunks)]


def test_presence_streams_match_fold_across_restart(spark, scratch):
    polls_rows, capture_rows, histories = synthetic.build(seed=9, devices=10, n_polls=20, late_share=0.15)
    capture_rows.sort(key=lambda r: r[4])
    polls = spark.createDataFrame(polls_rows, SCHEMAS["polls"])
    landing = f"{scratch}/landing"
    writers = _land(spark, capture_rows, SCHEMAS["captures"], landing, 6)
    source = f"{landing}/*"
    for w in writers[:3]:
        w()
    presence_stream(spark, source, polls, HUAWEI_RULE, f"{scratch}/hw", max_files_per_trigger=1)
    presence_stream(spark, source, polls, MIKROTIK_RULE, f"{scratch}/mk", max_files_per_trigger=1)
    for w in writers[3:]:
        w()
    hw = presence_stream(spark, source, polls, HUAWEI_RULE, f"{scratch}/hw", max_files_per_trigger=1)
    mk = presence_stream(spark, source, polls, MIKROTIK_RULE, f"{scratch}/mk", max_files_per_trigger=1)

    want_hw, want_mk = Counter(), Counter()
    for device, hist in histories.items():
        applied = synthetic.applied_polls(hist)
        if device.startswith("hw-"):
            for row in synthetic.fold_huawei(applied):
                want_hw[(device, *row)] += 1
        else:
            for row in synthetic.fold_mikrotik(applied):
                want_mk[(device, *row)] += 1
    got_hw = Counter()
    for r in hw.collect():
        got_hw[(r.device_id, r.login, r.offline_start, r.vlan)] += r.copies
    got_mk = Counter()
    for r in mk.collect():
        got_mk[(r.device_id, r.name, r.vlan, r.uptime, r.mtu, r.created_at)] += r.copies
    assert got_hw == want_hw
    assert got_mk == want_mk


def test_presence_stream_rerun_changes_nothing(spark, scratch):
    polls_rows, capture_rows, _ = synthetic.build(seed=3, devices=4, n_polls=10)
    polls = spark.createDataFrame(polls_rows, SCHEMAS["polls"])
    landing = f"{scratch}/landing"
    for w in _land(spark, sorted(capture_rows, key=lambda r: r[4]), SCHEMAS["captures"], landing, 2):
        w()
    first = spark_rows(presence_stream(spark, f"{landing}/*", polls, HUAWEI_RULE, f"{scratch}/s"))
    again = spark_rows(presence_stream(spark, f"{landing}/*", polls, HUAWEI_RULE, f"{scratch}/s"))
    assert first == again


def _presence(spark, scratch, name, polls, batches, rule, choose=in_landing_order):
    """The store after batches of made-up captures; every batch comes with the polls recorded by then."""
    store, landed = VersionedStore(spark, f"{scratch}/{name}"), []
    for k, (rows, recorded) in enumerate(batches):
        landed += rows
        frames = [spark.createDataFrame(r, SCHEMAS["captures"]) for r in (rows, landed)]
        apply_capture_batch(store, frames[0], k, spark.createDataFrame([(*p, True) for p in polls[:recorded]], SCHEMAS["polls"]),
                            rule, frames[1], choose, n_buckets=2)
    return store


def _router(vendor, contents):
    """Polls three hours apart of one router, each with its captures; they land within a minute."""
    polls = [(f"{vendor}-1", synthetic.START + dt.timedelta(hours=3 * k)) for k in range(len(contents))]
    render = synthetic.render_huawei if vendor == "hw" else synthetic.render_mikrotik
    return polls, [render(d, ts, what, ts + dt.timedelta(seconds=9)) for (d, ts), what in zip(polls, contents)]


@pytest.mark.parametrize("vendor", ["hw", "mk"])
def test_copies_and_other_commands_after_the_landing_change_nothing(spark, scratch, vendor):
    ana = {1: ("ana", 100)} if vendor == "hw" else [("ana", "vlan1", "1h", "1480")]
    polls, (first, second, third) = _router(vendor, [ana, type(ana)(), type(ana)()])
    late = third[0][4] + dt.timedelta(hours=1)
    again = [(*r[:4], late) for r in second] + [(*second[0][:2], "another command", "x", late)]
    rule = HUAWEI_RULE if vendor == "hw" else MIKROTIK_RULE
    for name, batches in (("one", [(first + again + third + second, 3)]), ("more", [(first + second, 3), (third, 3), (again, 3)])):
        rows = _presence(spark, scratch, vendor + name, polls, batches, rule).read("offline", rule.offline_schema).collect()
        assert [r.offline_start if vendor == "hw" else r.created_at for r in rows] == [polls[0][1] if vendor == "hw" else polls[1][1]]


def test_a_poll_recorded_late_rebuilds_its_router(spark, scratch):
    here, gone = {1: ("ana", 100)}, {}
    polls, captures = _router("hw", [here, here, gone])
    order = [polls[0], polls[2], polls[1]]
    batches = [(captures[0] + captures[1], 1), (captures[2], 2), ([], 3)]
    for choose in (in_landing_order, in_poll_order):
        store = _presence(spark, scratch, choose.__name__, order, batches, HUAWEI_RULE, choose)
        assert [r.offline_start for r in store.read("offline", HUAWEI_RULE.offline_schema).collect()] == [polls[1][1]]


def test_presence_job_adds_what_landed_since(spark, scratch):
    polls, rows, _ = synthetic.build(seed=4, devices=4, n_polls=12, late_share=0.3)
    rows.sort(key=lambda r: r[4])
    root, half = f"{scratch}/landed", len(rows) // 2
    spark.createDataFrame(polls, SCHEMAS["polls"]).write.parquet(f"{root}/polls.parquet")
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, SCHEMAS["captures"]).coalesce(1).write.mode("append").parquet(f"{root}/captures.parquet")
        found = jobs.run_huawei_presence_sync(spark, root, f"{scratch}/job")
    assert spark_rows(found["offline"]) == spark_rows(presence.huawei_presence_replay(spark, root))
    assert spark_rows(found["online"]) == spark_rows(presence.huawei_presence_sync(spark, root))


def test_a_batch_writes_only_its_buckets_and_old_versions_go(spark, scratch):
    items = spark.createDataFrame([(i, 1, f"Cliente c{i}: Bits received") for i in range(40)], SCHEMAS["zbx_items"])
    hosts = spark.createDataFrame([(1, "hw-1")], SCHEMAS["zbx_hosts"])
    store = VersionedStore(spark, f"{scratch}/t", keep=2)
    sample = lambda *rows: spark.createDataFrame(rows, SCHEMAS["history_uint"])
    apply_history_batch(store, sample(*((i, 10, i) for i in range(40))), 0, items, hosts, HUAWEI, n_buckets=8)
    before = store.manifest()["tables"]
    for k in range(1, 5):
        apply_history_batch(store, sample((7, 10 + k, 100 + k)), k, items, hosts, HUAWEI, n_buckets=8)
    after = store.manifest()["tables"]
    assert {t: sum(before[t][b] != after[t][b] for b in before[t]) for t in before} == {"latest": 1, "traffic": 1, "labels": 0}
    assert len(store.versions()) == 2 and len(os.listdir(f"{scratch}/t/latest")) == 3
    table = {r.subscriber: r.download for r in store.read("traffic", tr.traffic_table_schema(HUAWEI)).collect()}
    assert table == {f"c{i}": 104 if i == 7 else i for i in range(40)}
    apply_history_batch(store, sample((7, 99, 0)), 4, items, hosts, HUAWEI, n_buckets=8)
    assert store.manifest()["tables"] == after


@pytest.mark.parametrize("profile", [HUAWEI, MIKROTIK])
def test_items_registered_after_their_samples(spark, scratch, profile):
    name = "Cliente {}: Bits received" if profile is HUAWEI else "Interface <pppoe-{}>: Bits received"
    known = [(1, 1, name.format("ana"))]
    hosts = spark.createDataFrame([(1, f"{profile.host_prefix}1")], SCHEMAS["zbx_hosts"])
    items = lambda: spark.createDataFrame(known, SCHEMAS["zbx_items"])
    history = spark.createDataFrame([(1, 5, 50), (2, 6, 60)], SCHEMAS["history_uint"])
    history.coalesce(1).write.parquet(f"{scratch}/history/a")
    run = lambda: {r.subscriber for r in traffic_stream(spark, f"{scratch}/history/*", items, hosts, profile, f"{scratch}/t").collect()}
    assert run() == {"ana"}
    known.append((2, 1, name.format("bo")))
    assert run() == {"ana", "bo"}
    known[0] = (1, 1, name.format("cy"))
    table = traffic_stream(spark, f"{scratch}/history/*", items, hosts, profile, f"{scratch}/t")
    assert spark_rows(table) == spark_rows(tr.traffic_report(history, items(), hosts, profile))


def test_traffic_stream_equals_report_with_late_rows(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    history = t.history_uint.collect()
    landing = f"{scratch}/history"
    writers = _land(spark, [tuple(r) for r in history], SCHEMAS["history_uint"], landing, 4)
    for w in writers[:2]:
        w()
    traffic_stream(spark, f"{landing}/*", t.zbx_items, t.zbx_hosts, HUAWEI, f"{scratch}/t", max_files_per_trigger=1)
    for w in writers[2:]:
        w()
    got = traffic_stream(spark, f"{landing}/*", t.zbx_items, t.zbx_hosts, HUAWEI, f"{scratch}/t",
                         max_files_per_trigger=1)
    want = tr.traffic_report(t.history_uint, t.zbx_items, t.zbx_hosts, HUAWEI)
    assert spark_rows(got) == spark_rows(want)


def test_outbox_stream_writes_each_alert_once(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/odd")
    rows = [tuple(r) for r in t.alerts.collect()]
    landing = f"{scratch}/alerts"
    writers = _land(spark, rows + rows[:5], SCHEMAS["alerts"], landing, 3)
    writers[0]()
    alert_outbox_stream(spark, f"{landing}/*", f"{scratch}/o", "out/")
    for w in writers[1:]:
        w()
    got = alert_outbox_stream(spark, f"{landing}/*", f"{scratch}/o", "out/")
    assert got.count() == t.alerts.select("alert_id").distinct().count()
    assert got.select("alert_id").distinct().count() == got.count()
