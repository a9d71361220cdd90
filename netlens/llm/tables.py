"""Reading the corpus tables, and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from netlens.session import checkpoint_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table under ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the written table, so a lost executor costs a task
    and not the steps before, and a table read twice is computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
