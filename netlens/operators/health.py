"""Collection health: capture validation and per-router poll statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.sources.captures import POLL_KEY

TIMEOUT_MARKER = "Timeout: No Response"


def validate_captures(captures: DataFrame, polls: DataFrame) -> DataFrame:
    """One status per captures row; only ``ok`` rows may be parsed.

    Rules, first match wins: ``unrecorded_poll``, ``failed_poll``,
    ``null_body``, ``timeout`` (the body reports an SNMP timeout),
    ``duplicate`` (a later copy of the same command exists, or an identical
    row at the same time already counts), else ``ok``.
    """
    recorded = polls.groupBy(*POLL_KEY).agg(F.max(F.col("ok").cast("int")).alias("_ok"))
    df = captures.join(recorded, POLL_KEY, "left")
    per_cmd = Window.partitionBy(*POLL_KEY, "command")
    same_time = Window.partitionBy(*POLL_KEY, "command", "received_at").orderBy(F.col("body").asc_nulls_first())
    df = (df.withColumn("_newest", F.max("received_at").over(per_cmd))
          .withColumn("_prev_body", F.lag("body").over(same_time))
          .withColumn("_pos", F.row_number().over(same_time)))
    repeated_same_time = (F.col("_pos") > 1) & F.col("_prev_body").eqNullSafe(F.col("body"))
    status = (F.when(F.col("_ok").isNull(), "unrecorded_poll")
              .when(F.col("_ok") == 0, "failed_poll")
              .when(F.col("body").isNull(), "null_body")
              .when(F.col("body").contains(TIMEOUT_MARKER), "timeout")
              .when((F.col("received_at") < F.col("_newest")) | repeated_same_time, "duplicate")
              .otherwise("ok"))
    return df.select(*POLL_KEY, "command", "received_at", "body", status.alias("status"))


def poll_health(captures: DataFrame, polls: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per router: recorded, ok and failed polls, unrecorded and late polls,
    duplicate captures and null bodies."""
    p = (polls.groupBy("device_id")
         .agg(F.countDistinct("poll_ts").alias("polls_recorded"),
              F.countDistinct(F.when(F.col("ok"), F.col("poll_ts"))).alias("polls_ok"),
              F.countDistinct(F.when(~F.col("ok"), F.col("poll_ts"))).alias("polls_failed")))
    recorded = polls.select(*POLL_KEY).distinct().withColumn("_recorded", F.lit(True))
    per_poll = (captures.groupBy(*POLL_KEY)
                .agg(F.max("received_at").alias("_landed"), F.count(F.lit(1)).alias("_rows"),
                     F.countDistinct("command").alias("_commands"),
                     F.sum(F.when(F.col("body").isNull(), 1).otherwise(0)).alias("_null"))
                .join(recorded, POLL_KEY, "left"))
    late = F.col("_landed") > F.col("poll_ts") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    c = (per_poll.groupBy("device_id")
         .agg(F.sum(F.when(F.col("_recorded").isNull(), 1).otherwise(0)).alias("unrecorded"),
              F.sum(F.when(late, 1).otherwise(0)).alias("late"),
              F.sum(F.col("_rows") - F.col("_commands")).alias("duplicate_captures"),
              F.sum("_null").alias("null_bodies")))
    out = p.join(c, "device_id", "full")
    cols = ["polls_recorded", "polls_ok", "polls_failed", "unrecorded", "late", "duplicate_captures", "null_bodies"]
    return out.select("device_id", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in cols])
