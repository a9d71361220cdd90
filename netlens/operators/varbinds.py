"""SNMP walk dumps as a long table of OID, value type and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.text import strip_enclosing_quotes
from netlens.sources.captures import POLL_KEY


def with_varbind(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``oid``, ``value_type`` and ``value`` parsed from ``.<oid> = <TYPE>: <value>``.

    The line splits at its first ``' = '``; the OID loses its leading dot.
    The right part splits at its first ``': '`` into type and value; without
    one, the type is ``''``.  One pair of enclosing quotes is removed, so
    ``""`` and ``STRING: ""`` both give ``''``.  A line without ``' = '`` has
    OID ``''``, type ``''`` and the whole line as value.

    Intermediate positions are separate columns so each is computed once
    per line (the optimizer does not re-inline an expression used twice).
    """
    text = F.col(line)
    df = df.withColumn("_sep", F.locate(" = ", text))
    df = df.withColumn("_rest", F.when(F.col("_sep") > 0, text.substr(F.col("_sep") + 3, F.length(text))))
    df = df.withColumn("_colon", F.locate(": ", F.col("_rest")))
    rest = F.col("_rest")
    has_type = F.col("_colon") > 0
    df = df.withColumn("_raw", F.when(has_type, rest.substr(F.col("_colon") + 2, F.length(rest))).otherwise(rest))
    has_sep = F.col("_sep") > 0
    return (df.withColumn("oid", F.when(has_sep, F.trim(F.regexp_replace(
                F.trim(text.substr(F.lit(1), F.col("_sep") - 1)), r"^\.", ""))).otherwise(F.lit("")))
            .withColumn("value_type", F.when(has_sep & has_type, rest.substr(F.lit(1), F.col("_colon") - 1))
                        .otherwise(F.lit("")))
            .withColumn("value", F.when(has_sep, strip_enclosing_quotes(F.col("_raw"))).otherwise(text))
            .drop("_sep", "_rest", "_colon", "_raw"))


def snmp_varbinds(lines: DataFrame) -> DataFrame:
    """One row per line of every ``snmpwalk`` capture."""
    walks = lines.filter(F.col("command").startswith("snmpwalk")).select(*POLL_KEY, "command", "line_no", "line")
    return with_varbind(walks).select(*POLL_KEY, "command", "line_no", "oid", "value_type", "value")


def oid_index(oid: Column, parts: int) -> Column:
    """The last ``parts`` dot-separated components of an OID."""
    return F.substring_index(oid, ".", -parts)


def oid_column(varbinds: DataFrame, prefix: str, parts: int = 1) -> DataFrame:
    """One OID subtree keyed by its last one or three components.

    When an index repeats within a poll, the line with the largest
    ``line_no`` wins, as repeated assignments to a map would.
    """
    sub = varbinds.filter(F.col("oid").startswith(prefix + "."))
    return (sub.groupBy(*POLL_KEY, oid_index(F.col("oid"), parts).alias("index"))
            .agg(F.max_by("value", "line_no").alias("value"),
                 F.max_by("value_type", "line_no").alias("value_type"))
            .select(F.lit(prefix).alias("prefix"), *POLL_KEY, "index", "value", "value_type"))


def walk_values(varbinds: DataFrame, command: str, parts: int = 1) -> DataFrame:
    """The last line per index of one walk command, for each poll.

    Only real varbind lines (with an OID) count.
    """
    sub = varbinds.filter((F.col("command") == command) & (F.col("oid") != ""))
    return (sub.groupBy(*POLL_KEY, oid_index(F.col("oid"), parts).alias("index"))
            .agg(F.max_by("value", "line_no").alias("value"),
                 F.max_by("value_type", "line_no").alias("value_type"),
                 F.max("line_no").alias("line_no")))
