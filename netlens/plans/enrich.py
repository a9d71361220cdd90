"""Peer naming and alert queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators import enrich as en
from netlens.sources.tables import Tables

DEFAULT_DESTINATION = "uploads/graphs/"


def whois_fields(spark: SparkSession, root: str) -> DataFrame:
    """Name fields of the latest stored whois reply per key, line by line."""
    return en.whois_fields(Tables(spark, root).whois_replies)


def peer_as_names(spark: SparkSession, root: str) -> DataFrame:
    """The AS name of every BGP peer, with the source that gave it."""
    t = Tables(spark, root)
    return en.resolve_as_names(t.bgp_peers, t.whois_replies)


def peer_asn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Peers and routers per ASN, with its name."""
    t = Tables(spark, root)
    return en.peer_asn_summary(t.bgp_peers, t.whois_replies)


def peer_lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Peers with no stored whois reply at all."""
    t = Tables(spark, root)
    return en.peer_lookup_gaps(t.bgp_peers, t.whois_replies)


def alert_outbox(spark: SparkSession, root: str, destination: str = DEFAULT_DESTINATION) -> DataFrame:
    """Delivery record of every alert."""
    return en.alert_outbox(Tables(spark, root).alerts, destination)


def run_alert_outbox(spark: SparkSession, root: str, path: str,
                     destination: str = DEFAULT_DESTINATION) -> DataFrame:
    """Write the outbox table for the delivery service and return it."""
    alert_outbox(spark, root, destination).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """History samples of each alert's item in the hour up to the alert."""
    t = Tables(spark, root)
    return en.alert_history(t.alerts, t.history_uint)


def alerts_without_item(spark: SparkSession, root: str) -> DataFrame:
    """Alerts whose chart cannot be built, with the reason."""
    t = Tables(spark, root)
    return en.alerts_without_item(t.alerts, t.zbx_items)


def alert_counts_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts and first and last alert per item."""
    t = Tables(spark, root)
    return en.alert_counts_per_item(t.alerts, t.zbx_items, t.zbx_hosts)
