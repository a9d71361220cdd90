"""Traffic volume from sampled rates: each sample holds until the item's next one.

A rate and the time it holds give bytes; a span over several hours or days is
divided at their local borders.  One item may hold a large share of all
samples, so the next sample is looked up per item and UTC day, and only the
last sample of each such part takes its successor from the item's next part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.timeconv import epoch_to_ntz, from_local, ntz_to_epoch, ntz_to_micros, start_of, to_local
from netlens.sources.captures import POLL_KEY

_PART_SECONDS = 86_400
_HOUR_MICROS = 3_600_000_000


def held_samples(history: DataFrame) -> DataFrame:
    """Every item's value at each clock (the largest, if several) with ``until``, its next clock.

    An item's last sample holds for no time and is left out.  Each part ends
    with a row that has the next part's first clock, so samples are shuffled
    and sorted once.  Of several values at a clock all but the last, the
    largest, hold for no time either.
    """
    samples = history.select("itemid", F.floor(F.col("clock") / _PART_SECONDS).alias("part"), "clock", "value")
    ends = (samples.groupBy("itemid", "part").agg(F.min("clock").alias("first"))
            .select("itemid", "part", F.lead("first").over(Window.partitionBy("itemid").orderBy("part")).alias("clock"))
            .filter(F.col("clock").isNotNull()))
    inside = Window.partitionBy("itemid", "part").orderBy("clock", "value")
    return (samples.unionByName(ends, allowMissingColumns=True)
            .withColumn("until", F.lead("clock").over(inside))
            .filter(F.col("until") > F.col("clock"))
            .select("itemid", "clock", "until", "value"))


def _held_by(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """Held samples of the wanted items, with their labels."""
    return held_samples(history.join(wanted, "itemid", "left_semi")).join(wanted, "itemid")


def _divided(held: DataFrame, unit: str, zone: str) -> DataFrame:
    """Held samples divided at the borders of local units: adds ``period``, the unit's local start, ``start`` and ``end``."""
    first, last = (start_of(unit, to_local(epoch_to_ntz(c), zone)) for c in (F.col("clock"), F.col("until") - 1))
    step = F.expr(f"INTERVAL 1 {unit}")
    pieces = held.withColumn("period", F.explode(F.sequence(F.least(first, last), F.greatest(first, last), step)))
    start, end = (ntz_to_epoch(from_local(p, zone)) for p in (F.col("period"), F.col("period") + step))
    return pieces.withColumn("start", F.greatest("clock", start)).withColumn("end", F.least("until", end)).filter(F.col("end") > F.col("start"))


def volume_per_period(history: DataFrame, unit: str, zone: str) -> DataFrame:
    """Bits that each item moved per local ``unit`` (HOUR or DAY) in which it holds time.

    ``period`` is the unit's local start.  An hour that the clocks repeat is
    one period of two hours; one that they skip has none.  Sums are exact
    decimals, so that they don't depend on the order of rows.
    """
    seconds = (F.col("end") - F.col("start")).cast("decimal(12,0)")
    return (_divided(held_samples(history), unit, zone).groupBy("itemid", "period")
            .agg(F.sum(F.col("value").cast("decimal(20,0)") * seconds).alias("bits")))


def subscriber_usage_daily(history: DataFrame, labelled_items: DataFrame, zone: str) -> DataFrame:
    """Bytes downloaded and uploaded per subscriber and local day; of several items of one metric the largest counts."""
    wanted = labelled_items.filter(F.col("metric").isin("download", "upload")).select("itemid", "host", "subscriber", "metric")
    per_item = volume_per_period(history.join(wanted, "itemid", "left_semi"), "DAY", zone)
    volume = F.max(F.when(F.col("metric") == "download", F.col("bits"))), F.max(F.when(F.col("metric") == "upload", F.col("bits")))
    return (per_item.join(wanted, "itemid")
            .groupBy("host", "subscriber", F.to_date("period").alias("day"))
            .agg(*((v.cast("double") / 8).alias(f"{m}_bytes") for v, m in zip(volume, ("download", "upload")))))


def _bits_per_hour(held: DataFrame, zone: str) -> DataFrame:
    """Bits that each host moved per local hour in which any of its items holds time.

    Columns: host, period and bits.  A host's total rate changes where a
    sample begins or ends to hold.  Adding up these changes per hour, and
    then hour by hour, gives what every hour moved, however long samples
    hold: none is divided into hours.
    """
    rate = F.col("value").cast("decimal(20,0)")
    begins = F.struct(F.col("clock").alias("at"), F.col("clock").alias("second"), rate.alias("rate"), F.lit(1).alias("items"))
    ends = F.struct(F.col("until").alias("at"), (F.col("until") - 1).alias("second"), (-rate).alias("rate"), F.lit(-1).alias("items"))
    changes = (held.select("host", F.inline(F.array(begins, ends)))
               .groupBy("host", start_of("HOUR", to_local(epoch_to_ntz(F.col("second")), zone)).alias("changed"))
               .agg(F.sum("rate").alias("rate"), F.sum(F.col("rate") * F.col("at").cast("decimal(12,0)")).alias("rate_at"),
                    F.sum("items").alias("items"), F.max("items").alias("begins")))
    hour = F.expr("INTERVAL 1 HOUR")
    upto = F.lead("changed").over(Window.partitionBy("host").orderBy("changed")) - hour
    hours = changes.withColumn("upto", F.coalesce(upto, "changed")).withColumn("period", F.explode(F.sequence("changed", "upto", hour)))
    here = F.col("period") == F.col("changed")
    for change in ("rate", "rate_at", "items", "begins"):
        hours = hours.withColumn(change, F.when(here, F.col(change)).otherwise(0))
    before = Window.partitionBy("host").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    start, end = (ntz_to_epoch(from_local(p, zone)).cast("decimal(12,0)") for p in (F.col("period"), F.col("period") + hour))
    return (hours.withColumn("rate_before", F.coalesce(F.sum("rate").over(before), F.lit(0)))
            .withColumn("items_before", F.coalesce(F.sum("items").over(before), F.lit(0)))
            .withColumn("start", start).withColumn("end", end)
            .filter((F.col("end") > F.col("start")) & ((F.col("items_before") > 0) | (F.col("begins") > 0)))
            .select("host", "period", (F.col("rate_before") * (F.col("end") - F.col("start")) + F.col("rate") * F.col("end") - F.col("rate_at")).alias("bits")))


def router_busy_hour(history: DataFrame, labelled_items: DataFrame, zone: str) -> DataFrame:
    """Each router's local hour with the largest download per local day, the earliest if tied, and its mean rate."""
    wanted = labelled_items.filter(F.col("metric") == "download").select("itemid", "host")
    hours = _bits_per_hour(_held_by(history, wanted), zone)
    best = F.max_by(F.struct("period", "bits"), F.struct("bits", -ntz_to_epoch(F.col("period"))))
    return (hours.groupBy("host", F.to_date("period").alias("day")).agg(best.alias("best"))
            .select("host", "day", F.col("best.period").alias("busy_hour"), (F.col("best.bits").cast("double") / 3600).alias("mean_bps")))


def polls_in_force(periods: DataFrame, polls: DataFrame, unit: str) -> DataFrame:
    """Each router's periods, divided wherever a new poll takes over from the one before.

    ``periods`` has device_id and period, the UTC start of an HOUR or DAY.
    Columns: device_id, period, since, until and poll_ts, the latest poll at
    or before ``since`` (null before the first).  The window per router runs
    over one row per poll and period only.
    """
    marks = (periods.select("device_id", F.col("period").alias("since"), F.lit(None).cast("timestamp_ntz").alias("poll_ts"))
             .unionByName(polls.select("device_id", F.col("poll_ts").alias("since"), "poll_ts")).distinct())
    in_order = Window.partitionBy("device_id").orderBy("since", "poll_ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = start_of(unit, F.col("since"))
    return (marks.select("device_id", period.alias("period"), "since",
                         F.least(F.lead("since").over(in_order), period + F.expr(f"INTERVAL 1 {unit}")).alias("until"),
                         F.last("poll_ts", ignorenulls=True).over(so_far).alias("poll_ts"))
            .filter(F.col("since") < F.col("until")))


def volume_per_poll(history: DataFrame, labelled_items: DataFrame, polls: DataFrame) -> DataFrame:
    """What subscribers' items moved while each of their router's polls was the latest.

    Columns: device_id, subscriber, metric, itemid, poll_ts (null before the
    router's first poll), value, since and upto, the microseconds between
    which it held, and microbits, an exact decimal: bits times a million, as
    polls start at fractions of a second.  Samples meet the polls of their
    UTC day, so that few of them need dividing before.
    """
    wanted = (labelled_items.filter(F.col("metric").isin("download", "upload"))
              .select("itemid", F.col("host").alias("device_id"), "subscriber", "metric").distinct())
    pieces = _divided(_held_by(history, wanted), "DAY", "UTC").withColumnsRenamed({"start": "from_second", "end": "to_second"})
    known = (history.groupBy("itemid").agg(F.min("clock").alias("first"), F.max("clock").alias("last")).join(wanted, "itemid")
             .groupBy("device_id").agg(*(start_of("DAY", epoch_to_ntz(c)).alias(n) for n, c in (("first", F.min("first")), ("last", F.max("last"))))))
    days = known.select("device_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("period"))
    slices = polls_in_force(days, polls, "DAY").select(
        "device_id", "period", "poll_ts", ntz_to_micros(F.col("since")).alias("poll_since"), ntz_to_micros(F.col("until")).alias("poll_upto"))
    since = F.greatest(F.col("from_second") * 1_000_000, "poll_since")
    upto = F.least(F.col("to_second") * 1_000_000, "poll_upto")
    return (pieces.join(slices, ["device_id", "period"]).filter(upto > since)
            .select("device_id", "subscriber", "metric", "itemid", "poll_ts", "value", since.alias("since"), upto.alias("upto"))
            .withColumn("microbits", _microbits(F.col("since"), F.col("upto"))))


def _microbits(since: Column, upto: Column) -> Column:
    return F.col("value").cast("decimal(20,0)") * (upto - since).cast("decimal(12,0)")


def in_bytes(microbits: Column) -> Column:
    return microbits.cast("double") / 8_000_000


def segment_traffic_hourly(volume: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bytes and subscribers per router, access segment and hour; ``''`` is where no poll shows the subscriber on any.

    ``volume`` comes from ``volume_per_poll``; ``sessions`` has the poll,
    subscriber and segment of every session.  Of several segments the
    largest as text counts.
    """
    places = sessions.groupBy(*POLL_KEY, "subscriber").agg(F.max("segment").alias("segment"))
    moved = (F.coalesce(in_bytes(F.sum(F.when(F.col("metric") == m, F.col("microbits")))), F.lit(0.0)).alias(f"{m}_bytes")
             for m in ("download", "upload"))
    first, last = (F.floor(c / _HOUR_MICROS) for c in (F.col("since"), F.col("upto") - 1))
    start = F.col("number") * _HOUR_MICROS
    hours = (volume.join(places, [*POLL_KEY, "subscriber"], "left")
             .withColumn("number", F.explode(F.sequence(first, last)))
             .withColumn("microbits", _microbits(F.greatest("since", start), F.least("upto", start + _HOUR_MICROS))))
    return (hours.groupBy(F.col("device_id").alias("host"), F.coalesce("segment", F.lit("")).alias("segment"), "number")
            .agg(*moved, F.countDistinct("subscriber").alias("subscribers"))
            .select("host", "segment", epoch_to_ntz(F.col("number") * 3600).alias("hour"), "download_bytes", "upload_bytes", "subscribers"))
