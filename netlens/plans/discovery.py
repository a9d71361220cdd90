"""Discovery and gauge queries over Huawei walks and MikroTik listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.constants import (CMD_ENT_NAME, CMD_IF_ALIAS, CMD_IF_NAME, CMD_LOGIN, CMD_OPTICAL_RX,
                               CMD_OPTICAL_TX, CMD_PPPOE_STATISTICS, CMD_SERVERS, CMD_TERSE,
                               CMD_VLAN, CMD_VLAN_TOTAL, HUAWEI_PREFIX, MIKROTIK_PREFIX)
from netlens.operators import discovery as dv
from netlens.operators import gauges as gg
from netlens.operators.sessions import assemble_sessions
from netlens.operators.presence import counting_polls, in_sequence
from netlens.operators.varbinds import snmp_varbinds, walk_values
from netlens.plans.inputs import huawei_varbinds
from netlens.sinks.store import append_rows, create_table_if_absent, write_text_groups
from netlens.sources.captures import POLL_KEY, all_lines, capture_lines, dense_lines, latest_captures
from netlens.sources.tables import Tables


def _vlan_rows(t: Tables) -> DataFrame:
    return dv.discover_vlans(huawei_varbinds(t, [CMD_VLAN_TOTAL, CMD_IF_ALIAS]), t.vlan_allow)


def vlan_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Allowed PPPoE VLAN sub-interfaces per valid Huawei poll, alias quoted."""
    return _vlan_rows(Tables(spark, root)).drop("line_no")


def _polls_with(t: Tables, command: str, prefix: str) -> DataFrame:
    return latest_captures(t.captures, t.polls, commands=[command], device_prefix=prefix).select(*POLL_KEY)


def vlan_discovery_documents(spark: SparkSession, root: str) -> DataFrame:
    """One ``{"data": [...]}`` VLAN discovery document per Huawei poll with the walk."""
    t = Tables(spark, root)
    return dv.lld_documents(_vlan_rows(t), _polls_with(t, CMD_VLAN_TOTAL, HUAWEI_PREFIX), dv.VLAN_MACROS)


def vlan_discovery_serve(spark: SparkSession, root: str) -> DataFrame:
    """The stored VLAN table as the reader serves it: every discovered row, with repeats counted."""
    rows = _vlan_rows(Tables(spark, root))
    return (rows.groupBy("device_id", "snmp_index_vla", "if_alias", "vlan")
            .agg(F.countDistinct("poll_ts").alias("copies"), F.max("poll_ts").alias("last_poll")))


VLAN_TABLE_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()),
                                  T.StructField("poll_ts", T.TimestampNTZType()),
                                  T.StructField("snmp_index_vla", T.StringType()),
                                  T.StructField("if_alias", T.StringType()),
                                  T.StructField("vlan", T.StringType())])


def run_vlan_discovery(spark: SparkSession, root: str, table_path: str, documents_path: str) -> DataFrame:
    """Append discovered VLANs to the stored table and write the documents.

    The table is created if absent and rows are appended without
    de-duplication (reruns append again, as the discovery reader expects).
    """
    create_table_if_absent(spark, table_path, VLAN_TABLE_SCHEMA)
    rows = vlan_discovery(spark, root)
    append_rows(rows, table_path)
    vlan_discovery_documents(spark, root).write.mode("errorifexists").parquet(documents_path)
    return spark.read.parquet(table_path)


def interface_description_export(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty interface aliases per Huawei poll as ``index = text`` lines."""
    return dv.description_lines(huawei_varbinds(Tables(spark, root), [CMD_IF_ALIAS]))


def run_interface_description_export(spark: SparkSession, root: str, path: str) -> None:
    """Write one text file of description lines per router and poll."""
    df = interface_description_export(spark, root).withColumn("poll", F.date_format("poll_ts", "yyyyMMdd'T'HHmmss.SSS"))
    write_text_groups(df, path, ["device_id", "poll"])


def physical_ports(spark: SparkSession, root: str) -> DataFrame:
    """Physical Ethernet ports per Huawei poll from ifName."""
    return dv.physical_ports(huawei_varbinds(Tables(spark, root), [CMD_IF_NAME]))


def ports_with_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Physical ports with their aliases (empty ones kept)."""
    return dv.ports_with_aliases(huawei_varbinds(Tables(spark, root), [CMD_IF_NAME, CMD_IF_ALIAS]))


def head_per_walk(spark: SparkSession, root: str) -> DataFrame:
    """The first 80 non-blank lines of every SNMP walk capture of a valid poll."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, command_prefix="snmpwalk")
    return dv.head_lines(dense_lines(latest), 80)


def optical_port_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Optical port inventory per Huawei poll (ifName, alias and entity zipped by position)."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_IF_NAME, CMD_IF_ALIAS, CMD_ENT_NAME],
                             device_prefix=HUAWEI_PREFIX)
    return dv.optical_port_discovery(dense_lines(latest))


def optical_port_documents(spark: SparkSession, root: str) -> DataFrame:
    """The optical port inventory as one bare-array discovery document per poll."""
    t = Tables(spark, root)
    rows = optical_port_discovery(spark, root)
    return dv.lld_documents(rows, _polls_with(t, CMD_IF_NAME, HUAWEI_PREFIX), dv.OPTICAL_MACROS,
                            wrap=False, order="ordinal")


def pppoe_server_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Enabled PPPoE servers of every MikroTik poll, numbered, with their interface."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_SERVERS], device_prefix=MIKROTIK_PREFIX)
    return dv.pppoe_servers(dense_lines(latest)).select(*POLL_KEY, "server_no", "service_name", "service_interface")


def optical_power_readings(spark: SparkSession, root: str) -> DataFrame:
    """RX and TX optical power per port and Huawei poll, in dBm."""
    return gg.optical_power(huawei_varbinds(Tables(spark, root), [CMD_OPTICAL_RX, CMD_OPTICAL_TX]))


def optical_power_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max and mean optical power per port and direction."""
    return gg.optical_power_daily(optical_power_readings(spark, root))


def _port_names(t: Tables) -> DataFrame:
    return walk_values(huawei_varbinds(t, [CMD_ENT_NAME]), CMD_ENT_NAME)


def optical_power_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Ports whose optical power left its window, over all Huawei polls."""
    return gg.optical_power_alarms(optical_power_readings(spark, root), _port_names(Tables(spark, root)))


def optical_power_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ports whose received power is falling, and in how many days it reaches the alarm limit."""
    return gg.optical_power_forecast(optical_power_readings(spark, root), _port_names(Tables(spark, root)))


def vlan_session_gauges(spark: SparkSession, root: str) -> DataFrame:
    """PPPoE session total per VLAN index and Huawei poll."""
    return gg.vlan_session_totals(huawei_varbinds(Tables(spark, root), [CMD_VLAN_TOTAL]))


def pppoe_statistics_totals(spark: SparkSession, root: str) -> DataFrame:
    """The ``TOTAL`` of each Huawei poll's PPPoE statistics output."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_PPPOE_STATISTICS], device_prefix=HUAWEI_PREFIX)
    return gg.pppoe_statistics_totals(all_lines(latest))


def service_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per configured PPPoE service at each MikroTik poll."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_TERSE], device_prefix=MIKROTIK_PREFIX)
    return gg.sessions_per_service(dense_lines(latest), t.pppoe_services, latest.select(*POLL_KEY))


def vlan_gauge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Router per-VLAN totals against sessions counted from the session walks."""
    vb = huawei_varbinds(Tables(spark, root), [CMD_VLAN_TOTAL, CMD_LOGIN, CMD_VLAN])
    return gg.vlan_gauge_reconciliation(vb, assemble_sessions(vb))


def pppoe_server_documents(spark: SparkSession, root: str) -> DataFrame:
    """PPPoE servers as one bare-array discovery document per MikroTik poll."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_SERVERS], device_prefix=MIKROTIK_PREFIX)
    rows = dv.pppoe_servers(dense_lines(latest))
    return dv.lld_documents(rows, latest.select(*POLL_KEY), dv.SERVER_MACROS, wrap=False, order="server_no")


def vlan_discovery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Allowed VLAN indexes that appeared, disappeared or changed alias since the router's previous inventory."""
    t = Tables(spark, root)
    commands = (CMD_VLAN_TOTAL, CMD_IF_ALIAS)
    landed = t.vlan_walks.select(*POLL_KEY, F.lit(True).alias("ok"))
    walks = latest_captures(t.vlan_walks, landed, commands=commands, device_prefix=HUAWEI_PREFIX)
    inventory = dv.discover_vlans(snmp_varbinds(capture_lines(walks)), t.vlan_allow)
    return dv.inventory_changes(inventory, in_sequence(counting_polls(walks, {HUAWEI_PREFIX: commands})))


def service_session_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum, maximum and mean sessions of every configured PPPoE service."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_TERSE], device_prefix=MIKROTIK_PREFIX).filter(F.col("body").isNotNull())
    return gg.service_trend(gg.sessions_per_service(dense_lines(latest), t.pppoe_services, latest.select(*POLL_KEY)))
