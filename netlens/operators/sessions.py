"""Subscriber sessions from Huawei walks and MikroTik listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.constants import (ACTIVE_HEADER_PREFIXES, CMD_IP, CMD_LOGIN, CMD_TERSE,
                               CMD_TIME, CMD_VLAN, TERSE_PAIR_PATTERN)
from netlens.functions.text import fields
from netlens.operators.varbinds import oid_index
from netlens.sources.captures import POLL_KEY

HUAWEI_SESSION_COMMANDS = (CMD_LOGIN, CMD_IP, CMD_VLAN, CMD_TIME)


def _last_of(command: str) -> Column:
    """Value of the last line of ``command`` within the group."""
    return F.max_by(F.col("value"), F.when(F.col("command") == command, F.col("line_no")))


def huawei_session_walks(varbinds: DataFrame) -> DataFrame:
    """Per poll and SNMP index, the last value of each session walk.

    One aggregate keyed by ``(poll, index)`` with a conditional ``max_by``
    per walk replaces three joins; it is clustered on the poll key, so it
    needs no shuffle beyond the capture pipeline's.  Columns are raw text:
    ``login``, ``ip``, ``vlan``, ``time`` (null when the walk has no line).
    """
    sub = varbinds.filter(F.col("command").isin(list(HUAWEI_SESSION_COMMANDS)) & (F.col("oid") != ""))
    return (sub.groupBy(*POLL_KEY, oid_index(F.col("oid"), 1).alias("index"))
            .agg(_last_of(CMD_LOGIN).alias("login"),
                 _last_of(CMD_IP).alias("ip"),
                 _last_of(CMD_VLAN).alias("vlan"),
                 _last_of(CMD_TIME).alias("time")))


def assemble_sessions(varbinds: DataFrame) -> DataFrame:
    """Huawei sessions: one row per index of the login walk.

    A missing IP is ``''``, a missing or non-numeric connection time 0, and
    a missing or non-numeric VLAN null (the session is kept).
    """
    walks = huawei_session_walks(varbinds).filter(F.col("login").isNotNull())
    return walks.select(
        *POLL_KEY,
        F.col("index").try_cast("int").alias("snmp_index"),
        "login",
        F.coalesce(F.col("ip"), F.lit("")).alias("ip_address"),
        F.col("vlan").try_cast("int").alias("vlan"),
        F.coalesce(F.col("time").try_cast("bigint"), F.lit(0).cast("bigint")).alias("connection_time"),
    )


def session_csv_lines(varbinds: DataFrame) -> DataFrame:
    """``index,login,ip,vlan,connection_time`` per session, raw text, no quoting."""
    walks = huawei_session_walks(varbinds).filter(F.col("login").isNotNull())
    parts = [F.col(c) for c in ("index", "login", "ip", "vlan", "time")]
    return walks.select(*POLL_KEY, F.col("index").alias("snmp_index"),
                        F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts]).alias("line"))


def _clean_terse_value(value: Column) -> Column:
    return F.btrim(value, F.lit("<>"))


def with_terse(df: DataFrame, line: str = "line") -> DataFrame:
    """Add name, vlan (the interface), uptime, mtu and has_name from a
    ``print terse`` line.

    Among the ``key=value`` pairs the last one per key wins (so
    ``actual-mtu=`` sets the MTU).  Values lose enclosing ``<`` and ``>``,
    the name a leading ``pppoe-``; absent keys give ``''``.  The pairs are
    extracted once per line into a column, then looked up per key.
    """
    df = df.withColumn("_pairs", F.arrays_zip(
        F.regexp_extract_all(F.col(line), F.lit(TERSE_PAIR_PATTERN), 1).alias("k"),
        F.regexp_extract_all(F.col(line), F.lit(TERSE_PAIR_PATTERN), 2).alias("v")))

    def last(key: str) -> Column:
        return F.try_element_at(F.filter("_pairs", lambda p: p["k"] == key), F.lit(-1))["v"]

    df = df.withColumn("_name", last("name"))
    return (df.withColumn("has_name", F.col("_name").isNotNull())
            .withColumn("name", F.coalesce(F.regexp_replace(_clean_terse_value(F.col("_name")), "^pppoe-", ""),
                                           F.lit("")))
            .withColumn("vlan", F.coalesce(_clean_terse_value(last("interface")), F.lit("")))
            .withColumn("uptime", F.coalesce(_clean_terse_value(last("uptime")), F.lit("")))
            .withColumn("mtu", F.coalesce(_clean_terse_value(last("mtu")), F.lit("")))
            .drop("_pairs", "_name"))


def terse_sessions(dense: DataFrame) -> DataFrame:
    """MikroTik session entries: one row per non-blank ``print terse`` line.

    ``dense`` holds non-blank lines numbered over non-blank lines only.  A
    line without any pair gives four empty strings.
    """
    lines = dense.filter(F.col("command") == CMD_TERSE).select(*POLL_KEY, "line_no", "line")
    return with_terse(lines).select(*POLL_KEY, "line_no", "name", "vlan", "uptime", "mtu", "has_name")


def active_sessions(lines: DataFrame, name_field: int = 3) -> DataFrame:
    """Name and address from ``/ppp active print`` lines.

    Header lines (``Flags``, ``Columns``, ``#`` at the very start) are
    skipped.  Lines with at least five fields give the ``name_field``-th
    field and the last field; lines lacking the flag column are not special.
    """
    header = None
    for prefix in ACTIVE_HEADER_PREFIXES:
        cond = F.col("line").startswith(prefix)
        header = cond if header is None else header | cond
    parts = fields(F.col("line"))
    return (lines.filter(~header)
            .withColumn("_f", parts)
            .filter(F.size("_f") >= 5)
            .select(*POLL_KEY, "line_no",
                    F.get(F.col("_f"), name_field - 1).alias("name"),
                    F.element_at(F.col("_f"), -1).alias("address")))


#: An IPv4 address in dotted form.
IPV4 = r"^((25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(25[0-5]|2[0-4]\d|[01]?\d?\d)$"


def active_addresses(lines: DataFrame) -> DataFrame:
    """Subscriber and address of ``/ppp active print`` lines, with or without their flag.

    The address is the last field and the name the fourth from the end, so a
    missing flag column moves neither.  Lines that don't end in an IPv4
    address, such as headers, are left out.
    """
    return (lines.withColumn("_f", fields(F.col("line"))).filter(F.size("_f") >= 4)
            .select(*POLL_KEY, F.try_element_at("_f", F.lit(-1)).alias("address"), F.try_element_at("_f", F.lit(-4)).alias("subscriber"))
            .filter(F.col("address").rlike(IPV4)))
