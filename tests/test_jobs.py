"""Jobs that write state and exports: tables are created, reruns change
nothing, and exports read back to what was written."""

import os

from netlens.functions.naming import HUAWEI
from netlens.plans import discovery, enrich, health, jobs, presence, traffic
from tests.compare import spark_rows


def test_huawei_presence_sync_job(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    first = jobs.run_huawei_presence_sync(spark, root, f"{scratch}/hw")
    online = spark_rows(first["online"])
    assert online == spark_rows(presence.huawei_presence_sync(spark, root))
    offline = spark_rows(first["offline"])
    assert offline == spark_rows(presence.huawei_presence_replay(spark, root))
    again = jobs.run_huawei_presence_sync(spark, root, f"{scratch}/hw")
    assert spark_rows(again["online"]) == online
    assert spark_rows(again["offline"]) == offline


def test_mikrotik_presence_sync_job(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = jobs.run_mikrotik_presence_sync(spark, root, f"{scratch}/mk")
    assert spark_rows(first["online"]) == spark_rows(presence.mikrotik_presence_sync(spark, root))
    assert spark_rows(first["offline"]) == spark_rows(presence.mikrotik_presence_replay(spark, root))
    again = jobs.run_mikrotik_presence_sync(spark, root, f"{scratch}/mk")
    assert spark_rows(again["offline"]) == spark_rows(first["offline"])


def test_traffic_upsert_is_idempotent_and_keeps_absent_rows(spark, data_dir, scratch):
    target = f"{scratch}/traffic"
    once = spark_rows(traffic.run_traffic_report(spark, f"{data_dir}/sf0.001", target, HUAWEI))
    twice = spark_rows(traffic.run_traffic_report(spark, f"{data_dir}/sf0.001", target, HUAWEI))
    assert once == twice
    bigger = traffic.run_traffic_report(spark, f"{data_dir}/sf0.01", target, HUAWEI)
    keys = {(r.host, r.subscriber) for r in bigger.collect()}
    assert {(k[0], k[1]) for k in once} <= keys


def test_session_export_one_folder_per_poll(spark, data_dir, scratch):
    path = f"{scratch}/sessions"
    jobs.run_session_list_export(spark, f"{data_dir}/sf0.001", path)
    polls = presence.session_list_export(spark, f"{data_dir}/sf0.001").select("device_id", "poll_ts").distinct().count()
    folders = sum(len(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("device_id="))
    assert folders == polls


def test_vlan_discovery_appends_without_dedup(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    table = f"{scratch}/vlans"
    n = discovery.vlan_discovery(spark, root).count()
    discovery.run_vlan_discovery(spark, root, table, f"{scratch}/doc1")
    assert discovery.run_vlan_discovery(spark, root, table, f"{scratch}/doc2").count() == 2 * n


def test_outbox_and_quarantine_written(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = enrich.run_alert_outbox(spark, root, f"{scratch}/outbox")
    assert out.count() == enrich.alert_outbox(spark, root).count()
    quarantine = health.run_capture_validation(spark, root, f"{scratch}/q", f"{scratch}/clean")
    statuses = {r.status for r in quarantine.select("status").distinct().collect()}
    assert "ok" not in statuses and statuses
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() + quarantine.count() == spark.read.parquet(f"{root}/captures.parquet").count()
