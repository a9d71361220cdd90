"""Shared intermediate inputs of the query plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.constants import CMD_TERSE, HUAWEI_PREFIX, MIKROTIK_PREFIX
from netlens.operators.sessions import (HUAWEI_SESSION_COMMANDS, assemble_sessions,
                                        terse_sessions)
from netlens.operators.traffic import all_subscriber_items
from netlens.operators.varbinds import snmp_varbinds
from netlens.sinks.store import written_once
from netlens.sources.captures import (POLL_KEY, capture_lines, dense_lines, latest_captures)
from netlens.sources.tables import Tables


def huawei_varbinds(t: Tables, commands: Iterable[str]) -> DataFrame:
    """Varbinds of the given walks, valid Huawei polls only."""
    latest = latest_captures(t.captures, t.polls, commands=list(commands), device_prefix=HUAWEI_PREFIX)
    return snmp_varbinds(capture_lines(latest))


def huawei_sessions(t: Tables) -> DataFrame:
    return assemble_sessions(huawei_varbinds(t, HUAWEI_SESSION_COMMANDS))


def mikrotik_terse(t: Tables) -> DataFrame:
    latest = latest_captures(t.captures, t.polls, commands=[CMD_TERSE], device_prefix=MIKROTIK_PREFIX)
    return terse_sessions(dense_lines(latest))


def session_captures(t: Tables) -> DataFrame:
    """Latest session captures of both vendors from one read of ``captures``.

    Huawei routers contribute their four session walks, MikroTik routers
    their ``print terse`` listing.  Queries that need both vendors derive
    their branches from this one DataFrame.  Each branch scans the captures
    with its own filter on router and command, so no row is read for both.
    """
    hw = F.col("device_id").startswith(HUAWEI_PREFIX) & F.col("command").isin(list(HUAWEI_SESSION_COMMANDS))
    mk = F.col("device_id").startswith(MIKROTIK_PREFIX) & (F.col("command") == CMD_TERSE)
    return latest_captures(t.captures.filter(hw | mk), t.polls)


def both_vendor_sessions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(Huawei sessions, MikroTik terse rows) from one capture read."""
    caps = session_captures(t)
    hw = caps.filter(F.col("device_id").startswith(HUAWEI_PREFIX))
    mk = caps.filter(F.col("device_id").startswith(MIKROTIK_PREFIX))
    return assemble_sessions(snmp_varbinds(capture_lines(hw))), terse_sessions(dense_lines(mk))


def presence_from(hw_sessions: DataFrame, mk_terse: DataFrame) -> DataFrame:
    """Subscribers present at every valid poll of both vendors.

    Huawei: the login of each index of the login walk (last line per
    index); MikroTik: the names of ``print terse`` lines that carry a name
    pair.  Columns: device_id, poll_ts, subscriber, sessions (indexes or
    lines carrying it).
    """
    hw = (hw_sessions.groupBy(*POLL_KEY, F.col("login").alias("subscriber"))
          .agg(F.count(F.lit(1)).alias("sessions")))
    mk = (mk_terse.filter(F.col("has_name"))
          .groupBy(*POLL_KEY, F.col("name").alias("subscriber"))
          .agg(F.count(F.lit(1)).alias("sessions")))
    return hw.unionByName(mk)


def presence(t: Tables) -> DataFrame:
    return presence_from(*both_vendor_sessions(t))


def traffic_items(t: Tables) -> DataFrame:
    """Download and upload items of subscribers, labelled.

    They are written first: Spark then knows how small they are, and can send
    them to the history's rows instead of shuffling these by item.
    """
    items = all_subscriber_items(t.zbx_items, t.zbx_hosts).filter(F.col("metric").isin("download", "upload"))
    return written_once(items.select("itemid", "host", "subscriber", "metric"), "traffic-items")
