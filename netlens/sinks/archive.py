"""An archive of monitoring history by UTC day, to which any portion of the history can be added.

What is in the archive decides what is added, so a rerun, an overlap or a run
after a failed one repeats nothing.  One job may write an archive at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.timeconv import epoch_to_ntz
from netlens.sinks.store import path_exists

SAMPLE = ("itemid", "clock", "value")
SCHEMA = "itemid bigint, clock bigint, value bigint, day date"


def archived_samples(spark: SparkSession, target: str, days: list | None = None) -> DataFrame:
    """The archive's samples, or those of some days (None is the day of samples without a clock)."""
    path = f"{target}/samples"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    found = spark.read.schema(SCHEMA).parquet(path)
    if days is None:
        return found
    wanted = F.col("day").isin([d for d in days if d is not None])
    return found.filter(F.coalesce(wanted, F.lit(False)) | (F.col("day").isNull() if None in days else F.lit(False)))


def _compare(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Every sample of either side once, with its number of rows in each."""
    both = (landed.withColumn("input_rows", F.lit(1)).withColumn("copies", F.lit(0))
            .unionByName(archived.withColumn("input_rows", F.lit(0)).withColumn("copies", F.lit(1))))
    return both.groupBy("day", *SAMPLE).agg(F.sum("input_rows").alias("input_rows"), F.sum("copies").alias("copies"))


def archive_history(history: DataFrame, target: str) -> DataFrame:
    """Add the samples of ``history`` that the archive lacks, and return the manifest of the days touched.

    A sample is a distinct item, clock and value; it is filed under the UTC
    day of its clock.  The manifest is counted from the written archive and
    kept beside it.  An archive that lacks a sample, or holds one twice,
    raises an error.
    """
    spark = history.sparkSession
    landed = history.select(*SAMPLE, F.to_date(epoch_to_ntz(F.col("clock"))).alias("day"))
    days = [r.day for r in landed.select("day").distinct().collect()]
    new = _compare(landed, archived_samples(spark, target, days)).filter("copies = 0").select("day", *SAMPLE)
    # By range, so that a large day is spread over several tasks and a small one lies in one file.
    (new.repartitionByRange("day", "itemid", "clock").sortWithinPartitions("day", "itemid", "clock")
     .write.mode("append").partitionBy("day").parquet(f"{target}/samples"))

    manifest = (_compare(landed, archived_samples(spark, target, days)).groupBy("day")
                .agg(F.sum("input_rows").alias("input_rows"), F.count(F.lit(1)).alias("samples"), F.countDistinct("itemid").alias("items"),
                     F.min("clock").alias("first_clock"), F.max("clock").alias("last_clock"),
                     F.sum(F.col("value").cast("decimal(28,0)")).alias("value_sum"), F.count_if(F.col("copies") != 1).alias("wrong")))
    path = f"{target}/manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(path)
    manifest = spark.read.schema(manifest.schema).parquet(path)
    wrong = manifest.agg(F.sum("wrong")).first()[0]
    if wrong:
        raise ValueError(f"{wrong} samples are missing from the archive {target} or in it more than once")
    return manifest.drop("wrong")
