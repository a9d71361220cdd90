"""Side-effecting jobs: the scheduled batch runs that maintain state tables
and write exports.  Each takes the data root and a target folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.naming import HUAWEI, MIKROTIK
from netlens.plans import discovery, enrich, health, presence, reports, traffic
from netlens.sinks.store import VersionedStore, write_text_groups
from netlens.sources.tables import Tables
from netlens.streaming.common import table_glob
from netlens.streaming.presence import HUAWEI_RULE, MIKROTIK_RULE, PresenceRule, catch_up, in_poll_order


def _sync_presence(spark: SparkSession, root: str, target: str, rule: PresenceRule) -> dict[str, DataFrame]:
    """Bring the stored online and offline tables up to the polls landed so far.

    Only captures that landed since the last run are read.  A poll counts in
    its place however late it landed: its router is then replayed alone.
    """
    return catch_up(spark, table_glob(root, "captures"), lambda: Tables(spark, root).polls, rule, target, choose=in_poll_order)


def run_huawei_presence_sync(spark: SparkSession, root: str, target: str, export_path: str | None = None):
    """Huawei presence job; optionally also writes each poll's session CSV."""
    tables = _sync_presence(spark, root, target, HUAWEI_RULE)
    if export_path:
        run_session_list_export(spark, root, export_path)
    return tables


def run_mikrotik_presence_sync(spark: SparkSession, root: str, target: str):
    """MikroTik presence job."""
    return _sync_presence(spark, root, target, MIKROTIK_RULE)


def run_session_list_export(spark: SparkSession, root: str, path: str) -> None:
    """One text folder of ``index,login,ip,vlan,connection_time`` lines per router and poll."""
    df = presence.session_list_export(spark, root).withColumn(
        "poll", F.date_format("poll_ts", "yyyyMMdd'T'HHmmss.SSS"))
    write_text_groups(df, path, ["device_id", "poll"])


def run_mikrotik_active_snapshot(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Replace the active-session table as one new version."""
    store = VersionedStore(spark, target)
    latest = store.latest_version()
    store.commit(0 if latest is None else latest + 1, {"active": presence.mikrotik_active_snapshot(spark, root)})
    return store.read("active")


JOBS = {
    "huawei_presence_sync": run_huawei_presence_sync,
    "mikrotik_presence_sync": run_mikrotik_presence_sync,
    "session_list_export": run_session_list_export,
    "mikrotik_active_snapshot": run_mikrotik_active_snapshot,
    "huawei_traffic_report": lambda spark, root, target: traffic.run_traffic_report(spark, root, target, HUAWEI),
    "mikrotik_traffic_report": lambda spark, root, target: traffic.run_traffic_report(spark, root, target, MIKROTIK),
    "vlan_discovery": lambda spark, root, target: discovery.run_vlan_discovery(
        spark, root, f"{target}/snmp_data", f"{target}/documents-{uuid.uuid4().hex[:8]}"),
    "interface_description_export": discovery.run_interface_description_export,
    "alert_outbox": enrich.run_alert_outbox,
    "capture_validation": lambda spark, root, target: health.run_capture_validation(
        spark, root, f"{target}/quarantine", f"{target}/clean"),
    "history_archive": reports.run_history_archive,
    "connection_records": reports.kept_as("connection_records", reports.connection_records),
    "router_daily_report": reports.kept_as("router_daily_report", reports.router_daily_report),
}
