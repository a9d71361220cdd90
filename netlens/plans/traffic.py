"""Traffic queries over Zabbix history, items and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.functions.naming import HUAWEI, MIKROTIK, VendorProfile
from netlens.operators import traffic as tr
from netlens.operators import usage
from netlens.operators.analytics import cluster_subscribers, traffic_profiles
from netlens.operators.analytics import traffic_anomaly_scores as anomaly_scores
from netlens.plans.inputs import traffic_items
from netlens.sinks.store import VersionedStore
from netlens.sources.tables import Tables


#: The provider's own time zone, in which reports count days and hours.
LOCAL_ZONE = "America/Sao_Paulo"


def latest_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every item's latest clock and the largest value at that clock."""
    return tr.latest_samples(Tables(spark, root).history_uint)


def subscriber_items(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber items of both vendors with host, subscriber and metric."""
    t = Tables(spark, root)
    return tr.all_subscriber_items(t.zbx_items, t.zbx_hosts).select(
        "vendor", "host", "itemid", "subscriber", "metric")


def label_samples(spark: SparkSession, root: str) -> DataFrame:
    """Latest sample of each subscriber item, labelled."""
    t = Tables(spark, root)
    return tr.label_samples(tr.latest_samples(t.history_uint),
                            tr.all_subscriber_items(t.zbx_items, t.zbx_hosts))


def _report(spark: SparkSession, root: str, profile: VendorProfile) -> DataFrame:
    t = Tables(spark, root)
    return tr.traffic_report(t.history_uint, t.zbx_items, t.zbx_hosts, profile)


def huawei_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest download, upload and 3 h to 30 d values per Huawei subscriber."""
    return tr.order_by_freshness(_report(spark, root, HUAWEI))


def mikrotik_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest traffic per MikroTik subscriber (no 24 h column)."""
    return tr.order_by_freshness(_report(spark, root, MIKROTIK))


def run_traffic_report(spark: SparkSession, root: str, target: str, profile: VendorProfile,
                       version: int | None = None) -> DataFrame:
    """Upsert the vendor's report into the traffic table at ``target``.

    The table is created empty if absent; new rows replace old ones by
    ``(host, subscriber)`` and subscribers missing from the report stay.
    Returns the published table, freshest first.
    """
    store = VersionedStore(spark, target)
    current = store.read("traffic", tr.traffic_table_schema(profile))
    updated = tr.upsert_by_key(current, _report(spark, root, profile), ["host", "subscriber"])
    latest = store.latest_version()
    version = (0 if latest is None else latest + 1) if version is None else version
    store.commit(version, {"traffic": updated})
    return tr.order_by_freshness(store.read("traffic"))


def top_download_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest latest downloads per Huawei host."""
    return tr.top_download_subscribers(_report(spark, root, HUAWEI))


def stale_items(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber items with no sample in the last 24 hours of the data."""
    t = Tables(spark, root)
    return tr.stale_items(t.history_uint, tr.all_subscriber_items(t.zbx_items, t.zbx_hosts))


def traffic_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, min, max and mean per item."""
    return tr.hourly_rollup(Tables(spark, root).history_uint)


def subscriber_p95_traffic(spark: SparkSession, root: str) -> DataFrame:
    """95th percentile of every download and upload item."""
    t = Tables(spark, root)
    return tr.p95_traffic(t.history_uint, t.zbx_items)


def history_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and conflicting clocks per item."""
    return tr.history_duplicates(Tables(spark, root).history_uint)


def frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with at least one percent of all history rows."""
    return tr.frequent_items(Tables(spark, root).history_uint)


def case_only_subscriber_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber names on one host that differ only in case."""
    t = Tables(spark, root)
    return tr.case_only_collisions(tr.all_subscriber_items(t.zbx_items, t.zbx_hosts))


def traffic_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-score of every sample against its item's usual level."""
    t = Tables(spark, root)
    return anomaly_scores(t.history_uint, t.zbx_items)


def subscriber_traffic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Usage segments of subscribers from volume and hourly download shape."""
    t = Tables(spark, root)
    profiles = traffic_profiles(t.history_uint, tr.all_subscriber_items(t.zbx_items, t.zbx_hosts)).persist()
    segments = cluster_subscribers(profiles)
    profiles.unpersist()
    return segments


def subscriber_usage_daily(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Bytes downloaded and uploaded per subscriber and local day."""
    t = Tables(spark, root)
    return usage.subscriber_usage_daily(t.history_uint, traffic_items(t), zone)


def router_busy_hour(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The busiest local hour of every router and day, by download."""
    t = Tables(spark, root)
    return usage.router_busy_hour(t.history_uint, traffic_items(t), zone)
