"""Queries that need both presence and monitoring data, and the jobs that keep their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netlens.operators import enrich, reports, usage
from netlens.operators import presence as pr
from netlens.operators.traffic import all_subscriber_items
from netlens.plans import presence
from netlens.plans.inputs import presence as subscribers_present
from netlens.plans.inputs import traffic_items
from netlens.plans.traffic import LOCAL_ZONE, subscriber_usage_daily
from netlens.sinks.archive import archive_history
from netlens.sinks.store import VersionedStore, written_once
from netlens.session import fresh_folder
from netlens.sources.captures import POLL_KEY
from netlens.sources.tables import Tables


def segment_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Traffic that each access VLAN of a router carried per hour."""
    t = Tables(spark, root)
    sessions, polls = presence.segment_sessions(t)
    sessions = sessions.join(polls, POLL_KEY, "left_semi")
    volume = usage.volume_per_poll(t.history_uint, traffic_items(t), polls)
    return usage.segment_traffic_hourly(volume, sessions)


def alert_triage(spark: SparkSession, root: str) -> DataFrame:
    """For every alert about a subscriber, whether it and its neighbours on the VLAN were online."""
    t = Tables(spark, root)
    sessions, polls = presence.segment_sessions(t)
    return enrich.alert_triage(t.alerts, all_subscriber_items(t.zbx_items, t.zbx_hosts),
                               written_once(sessions, "segment-sessions"), written_once(polls, "segment-polls"))


def connection_records(spark: SparkSession, root: str) -> DataFrame:
    """Every online episode with the addresses held and the bytes moved in it."""
    t = Tables(spark, root)
    sequence = pr.poll_sequence(t.polls)
    held, polls = presence.held_addresses(t)
    volume = usage.volume_per_poll(t.history_uint, traffic_items(t), sequence)
    return pr.connection_records(subscribers_present(t), sequence, held.join(polls, POLL_KEY, "left_semi"), volume)


def router_daily_report(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Peak of subscribers online, drops, outages, traffic and alerts per router and local day."""
    t = Tables(spark, root)
    return reports.router_daily_report(
        presence.online_counts_per_poll(spark, root), presence.drop_events(t), presence.access_segment_outages(spark, root),
        subscriber_usage_daily(spark, root, zone), reports.alerts_by_host(t.alerts, t.zbx_items, t.zbx_hosts), zone)


def history_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole history in a new folder of the shared checkpoint folder, and return its manifest."""
    return run_history_archive(spark, root, fresh_folder(spark, "history-archive"))


def run_history_archive(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Add what the archive at ``target`` lacks; returns the manifest of the days touched."""
    return archive_history(Tables(spark, root).history_uint, target)


def kept_as(name: str, query: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str, str], DataFrame]:
    """A job that publishes a query's rows as the newest version of a table under its target."""
    def run(spark: SparkSession, root: str, target: str) -> DataFrame:
        store = VersionedStore(spark, target)
        latest = store.latest_version()
        store.commit(0 if latest is None else latest + 1, {name: query(spark, root)})
        return store.read(name)
    return run
