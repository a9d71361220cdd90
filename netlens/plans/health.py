"""Collection-health queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import health as hl
from netlens.sources.tables import Tables


def capture_validation(spark: SparkSession, root: str) -> DataFrame:
    """A status for every landed capture; anything but ``ok`` is quarantined."""
    t = Tables(spark, root)
    return hl.validate_captures(t.captures, t.polls).drop("body")


def run_capture_validation(spark: SparkSession, root: str, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write non-ok captures with their status to the quarantine table and the
    ok rows (the only ones parsing jobs should read) to the clean table."""
    t = Tables(spark, root)
    checked = hl.validate_captures(t.captures, t.polls).persist()
    checked.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(quarantine_path)
    checked.filter(F.col("status") == "ok").drop("status").write.mode("errorifexists").parquet(clean_path)
    checked.unpersist()
    return spark.read.parquet(quarantine_path)


def poll_health(spark: SparkSession, root: str) -> DataFrame:
    """Per-router collection health."""
    t = Tables(spark, root)
    return hl.poll_health(t.captures, t.polls)
