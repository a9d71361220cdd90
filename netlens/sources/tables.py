"""Explicit schemas and readers for the input tables.

Nothing is inferred: every table is read with its declared schema, so a
collector that lands an extra or retyped column fails loudly instead of
silently changing a job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netlens.session import apply_guards

SCHEMAS: dict[str, T.StructType] = {
    "zbx_hosts": T.StructType([
        T.StructField("hostid", T.LongType()),
        T.StructField("host", T.StringType()),
    ]),
    "zbx_items": T.StructType([
        T.StructField("itemid", T.LongType()),
        T.StructField("hostid", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "history_uint": T.StructType([
        T.StructField("itemid", T.LongType()),
        T.StructField("clock", T.LongType()),
        T.StructField("value", T.LongType()),
    ]),
    "polls": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampNTZType()),
        T.StructField("ok", T.BooleanType()),
    ]),
    "captures": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampNTZType()),
        T.StructField("command", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "vlan_allow": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("snmp_index_vla", T.StringType()),
    ]),
    "pppoe_services": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("service", T.StringType()),
    ]),
    "bgp_peers": T.StructType([
        T.StructField("peer_ip", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("asn", T.LongType()),
    ]),
    "whois_replies": T.StructType([
        T.StructField("lookup_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    "alerts": T.StructType([
        T.StructField("alert_id", T.LongType()),
        T.StructField("alert_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("chat_id", T.StringType()),
    ]),
}

#: VLAN inventory walks have a table of their own, in the form of ``captures``.
SCHEMAS["vlan_walks"] = SCHEMAS["captures"]


def table_path(root: str, name: str) -> str:
    """Where a table lives under a data root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, name: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Read a Zabbix or state table over JDBC with its declared schema.

    Large tables such as ``history_uint`` should be split on a numeric column
    (``itemid`` or ``clock``) so each partition is its own range query.
    Zabbix stores unsigned values as ``decimal(20,0)``; they are cast to the
    declared ``bigint`` columns.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one data root, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        apply_guards(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
