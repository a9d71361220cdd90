"""Latest samples and per-subscriber traffic reports from Zabbix history.

Scale notes.  ``history_uint`` is the largest table and one item (a core
link) may hold a tenth or more of it.  Every aggregate here is a hash
aggregate with a partial (map-side) phase, so a hot item collapses to one
buffer per task before the shuffle.  The latest sample per item packs
``(clock, value)`` into one ``decimal(38,0)`` so that ``max`` stays on the
hash-aggregate path (a ``max(struct)`` buffer forces a sort aggregate).
Samples are aggregated before they meet the item dimension, so the join is
one row per item, never per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.constants import REPORT_SHIFT_HOURS
from netlens.functions.naming import HUAWEI, MIKROTIK, VendorProfile
from netlens.functions.timeconv import epoch_to_ntz, hour_start, to_local

_SHIFT = "CAST(18446744073709551616 AS DECIMAL(38,0))"   # 2**64: one slot per clock
_OFFSET = "CAST(9223372036854775808 AS DECIMAL(38,0))"   # 2**63: makes any bigint value non-negative


def pack_clock_value(clock: Column, value: Column) -> Column:
    """Order-preserving packing of (clock, value) into one decimal.

    ``clock * 2**64 + (value + 2**63)`` compares exactly like the pair, for
    any bigint value and any clock of magnitude below 5e18.
    """
    return clock.cast("decimal(38,0)") * F.expr(_SHIFT) + (value.cast("decimal(38,0)") + F.expr(_OFFSET))


def unpack_clock(packed: Column) -> Column:
    """The clock of a packed pair.

    Whole slots are cut off with a remainder first: a decimal quotient alone
    is rounded, which moves the largest values to the next clock.
    """
    return ((packed - packed % F.expr(_SHIFT)) / F.expr(_SHIFT)).cast("bigint")


def unpack_value(packed: Column) -> Column:
    clock = unpack_clock(packed).cast("decimal(38,0)")
    return (packed - clock * F.expr(_SHIFT) - F.expr(_OFFSET)).cast("bigint")


def latest_samples(history: DataFrame) -> DataFrame:
    """Per item: the largest clock and the largest value at that clock.

    Ties on the latest clock resolve to the larger value, and exact
    repeats change nothing.  No time bound: idle items keep their sample.
    """
    packed = (history.groupBy("itemid")
              .agg(F.max(pack_clock_value(F.col("clock"), F.col("value"))).alias("_p")))
    return packed.select("itemid", unpack_clock(F.col("_p")).alias("clock"),
                         unpack_value(F.col("_p")).alias("value"))


def merge_latest(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two latest-sample tables; a late sample never wins over a newer one."""
    return latest_samples(left.unionByName(right))


def subscriber_items(items: DataFrame, hosts: DataFrame, profile: VendorProfile) -> DataFrame:
    """The vendor's subscriber items, labelled with host, subscriber and metric."""
    h = hosts.filter(F.col("host").startswith(profile.host_prefix)).select("hostid", "host")
    it = items.filter(F.col("name").contains(profile.name_marker))
    return (it.join(h, "hostid")
            .select(F.lit(profile.vendor).alias("vendor"), "host", "itemid", "name",
                    profile.subscriber(F.col("name")).alias("subscriber"),
                    profile.metric(F.col("name")).alias("metric")))


def all_subscriber_items(items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Subscriber items of both vendors."""
    return subscriber_items(items, hosts, HUAWEI).unionByName(subscriber_items(items, hosts, MIKROTIK))


def label_samples(samples: DataFrame, labelled_items: DataFrame) -> DataFrame:
    """Inner join of latest samples to labelled subscriber items."""
    return (samples.join(labelled_items, "itemid")
            .select("vendor", "host", "itemid", "subscriber", "metric", "clock", "value"))


def report_timestamp(clock: Column, shift_hours: int = REPORT_SHIFT_HOURS, source_tz: str = "UTC") -> Column:
    """A sample clock as the report's timestamp: the database's wall clock plus the shift.

    ``source_tz`` is the time zone of the monitoring database.  The shift is
    added to its wall clock, as the report always did, so it is not undone
    when that zone changes its clocks.
    """
    return F.timestamp_add("HOUR", F.lit(shift_hours), to_local(epoch_to_ntz(clock), source_tz))


def subscriber_traffic(labelled: DataFrame, profile: VendorProfile,
                       shift_hours: int = REPORT_SHIFT_HOURS, source_tz: str = "UTC") -> DataFrame:
    """Pivot each subscriber's latest samples into one report row.

    A metric column is the largest latest value of the subscriber's items
    with that metric.  Items with an unknown ending still create the row
    and move its timestamp.
    """
    metric_aggs = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
                   for m in profile.metric_columns]
    return (labelled.groupBy("host", "subscriber")
            .agg(*metric_aggs, F.max("clock").alias("_clock"))
            .select("host", "subscriber", *profile.metric_columns,
                    report_timestamp(F.col("_clock"), shift_hours, source_tz).alias("latest_timestamp")))


def traffic_report(history: DataFrame, items: DataFrame, hosts: DataFrame,
                   profile: VendorProfile, source_tz: str = "UTC") -> DataFrame:
    """Latest traffic per subscriber of one vendor."""
    labelled = label_samples(latest_samples(history), subscriber_items(items, hosts, profile))
    return subscriber_traffic(labelled, profile, source_tz=source_tz)


def traffic_table_schema(profile: VendorProfile) -> T.StructType:
    """Schema of a vendor's stored traffic table."""
    return T.StructType(
        [T.StructField("host", T.StringType()), T.StructField("subscriber", T.StringType())]
        + [T.StructField(m, T.LongType()) for m in profile.metric_columns]
        + [T.StructField("latest_timestamp", T.TimestampNTZType())])


def order_by_freshness(traffic: DataFrame) -> DataFrame:
    """Freshest first; ties broken by subscriber."""
    return traffic.orderBy(F.col("latest_timestamp").desc(), F.col("subscriber").asc())


def top_download_subscribers(traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest downloads per host, ties by subscriber.

    The rank filter plans as a window group limit, which keeps only ``n``
    rows per host on each task before the shuffle, so a host holding a
    large share of subscribers is cut down before it meets one task.
    """
    by_host = Window.partitionBy("host").orderBy(F.col("download").desc(), F.col("subscriber").asc())
    return (traffic.filter(F.col("download").isNotNull())
            .withColumn("rank", F.row_number().over(by_host))
            .filter(F.col("rank") <= n)
            .select("host", F.col("rank").cast("int"), "subscriber", "download"))


def stale_items(history: DataFrame, labelled_items: DataFrame, idle_seconds: int = 86400) -> DataFrame:
    """Subscriber items without a sample in the last ``idle_seconds`` of the data.

    The reference time is the largest clock in the history, taken as a
    scalar subquery over the per-item maxima (the same aggregate, so its
    shuffle is reused instead of scanning the history again).
    """
    last = history.groupBy("itemid").agg(F.max("clock").alias("last_clock"))
    reference = last.agg(F.max("last_clock")).scalar()
    return (labelled_items.select("host", "itemid", "name").distinct()
            .join(last, "itemid", "left")
            .filter(F.col("last_clock").isNull() | (F.col("last_clock") < reference - F.lit(idle_seconds)))
            .select("host", "itemid", "name", "last_clock"))


def distinct_samples(history: DataFrame) -> DataFrame:
    """History with exact repeats removed."""
    return history.select("itemid", "clock", "value").distinct()


def hourly_rollup(history: DataFrame) -> DataFrame:
    """Count, min, max and mean per item and UTC hour, exact repeats counted once."""
    d = distinct_samples(history)
    return (d.groupBy("itemid", hour_start(F.col("clock")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def p95_traffic(history: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """95th percentile of each download or upload item over the whole span.

    ``percentile_approx`` is a mergeable sketch (rank error about
    1/``accuracy`` of the count), so the hot item is summarised per task
    instead of being sorted in one.  Samples are summarised before items
    are chosen: the other way round, the join would bring all samples of the
    hot item to one task.
    """
    wanted = items.filter(F.col("name").endswith(": Bits received") | F.col("name").endswith(": Bits sent"))
    per_item = (distinct_samples(history).groupBy("itemid")
                .agg(F.count(F.lit(1)).alias("samples"),
                     F.percentile_approx("value", 0.95, accuracy).alias("p95")))
    return per_item.join(wanted.select("itemid"), "itemid", "left_semi")


def history_duplicates(history: DataFrame) -> DataFrame:
    """Per item: rows repeating an identical row, and clocks with conflicting values.

    Rows are sorted once by item, clock and value, and each is compared with
    the one before it.  A sort needs little memory per row and can spill,
    while tables of counts by row and by clock would hold every key at once.
    """
    at_clock = Window.partitionBy("itemid", "clock").orderBy("value")
    repeats = (F.row_number().over(at_clock) > 1) & F.col("value").eqNullSafe(F.lag("value").over(at_clock))
    compared = history.select("itemid", repeats.alias("repeats"), F.dense_rank().over(at_clock).alias("nth_value"))
    second_value = (F.col("nth_value") == 2) & ~F.col("repeats")
    per_item = (compared.groupBy("itemid")
                .agg(F.count_if("repeats").alias("repeated_rows"), F.count_if(second_value).alias("conflicting_clocks")))
    return per_item.filter((F.col("repeated_rows") > 0) | (F.col("conflicting_clocks") > 0))


def frequent_items(history: DataFrame, support: float = 0.01) -> DataFrame:
    """Items producing at least ``support`` of all history rows.

    Counts are exact hash-aggregate counts; the total is a scalar subquery
    summing them, so the history is aggregated once.
    """
    counts = history.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return (counts.filter(F.col("rows") >= total * F.lit(support))
            .select("itemid", "rows", (F.col("rows") / total).cast("double").alias("share")))


def case_only_collisions(labelled_items: DataFrame) -> DataFrame:
    """Subscriber names on one host that differ only in letter case."""
    names = labelled_items.select("host", "subscriber").distinct()
    return (names.groupBy("host", F.lower("subscriber").alias("folded"))
            .agg(F.array_sort(F.collect_set("subscriber")).alias("variants"))
            .filter(F.size("variants") >= 2))


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace rows by key: new rows win, absent keys stay."""
    return current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
