"""Reports that bring several sources together by router and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.constants import HUAWEI_PREFIX, MIKROTIK_PREFIX
from netlens.functions.timeconv import to_local
from netlens.operators.enrich import item_id


def alerts_by_host(alerts: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every alert whose message names an item, once, with the item's host as device_id."""
    known = items.join(hosts, "hostid").select(F.col("itemid").alias("item_id"), F.col("host").alias("device_id")).distinct()
    return (alerts.select("alert_id", "alert_ts", item_id(F.col("message")).alias("item_id")).dropDuplicates(["alert_id"])
            .join(known, "item_id"))


def router_daily_report(online: DataFrame, drops: DataFrame, outages: DataFrame, usage: DataFrame, alerts: DataFrame, zone: str) -> DataFrame:
    """One row per router and local day that any source knows.

    Every source gives rows with only its own columns, and one aggregate puts
    them together: no source can lose or repeat another's.  ``usage`` has a
    local day already; the others' times are UTC.
    """
    def by_day(rows: DataFrame, at: str, *columns: Column) -> DataFrame:
        return rows.select("device_id", F.to_date(to_local(F.col(at), zone)).alias("day"), *columns)

    one = F.lit(1)
    facts = [by_day(online, "poll_ts", F.struct((-F.col("subscribers")).alias("fewer"), "poll_ts").alias("peak")),
             by_day(drops, "next_poll", one.alias("drops")), by_day(outages, "first_down", one.alias("outages")), by_day(alerts, "alert_ts", one.alias("alerts")),
             usage.select(F.col("host").alias("device_id"), "day", "download_bytes", "upload_bytes")]
    rows = facts[0]
    for more in facts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return (rows.filter(F.col("device_id").startswith(HUAWEI_PREFIX) | F.col("device_id").startswith(MIKROTIK_PREFIX))
            .groupBy("device_id", "day")
            .agg(F.min("peak").alias("peak"), *(F.count(c).alias(c) for c in ("drops", "outages", "alerts")),
                 F.sum("download_bytes").alias("download_bytes"), F.sum("upload_bytes").alias("upload_bytes"))
            .select("device_id", "day", (-F.col("peak.fewer")).alias("peak_online"), F.col("peak.poll_ts").alias("peak_at"),
                    "drops", "outages", "download_bytes", "upload_bytes", "alerts"))
