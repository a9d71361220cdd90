"""Presence queries: sessions, drops, replayed state and presence analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.constants import (CMD_ACTIVE, CMD_IP, CMD_LOGIN, CMD_TERSE, CMD_VLAN, HUAWEI_PREFIX, MIKROTIK_PREFIX,
                               OID_SESSION_LOGIN, OID_VLAN_PPPOE_TOTAL)
from netlens.functions.naming import HUAWEI, MIKROTIK
from netlens.functions.text import body_lines, is_blank
from netlens.operators import presence as pr
from netlens.operators.analytics import drop_features, drop_risk, train_drop_model
from netlens.operators.analytics import session_count_forecast as forecast_sessions
from netlens.operators.graph import connected_components
from netlens.operators.sessions import (HUAWEI_SESSION_COMMANDS, active_addresses, huawei_session_walks,
                                        session_csv_lines, with_terse)
from netlens.operators.sessions import assemble_sessions as join_walks
from netlens.operators.sessions import terse_sessions as parse_terse
from netlens.operators.sessions import active_sessions as parse_active
from netlens.operators.traffic import all_subscriber_items, traffic_report
from netlens.operators.varbinds import oid_column as select_subtree
from netlens.operators.varbinds import oid_index, with_varbind
from netlens.operators.varbinds import snmp_varbinds as parse_varbinds
from netlens.plans.inputs import (both_vendor_sessions, huawei_sessions, huawei_varbinds, mikrotik_terse,
                                  presence, presence_from)
from netlens.sources.captures import POLL_KEY, all_lines, dense_lines, latest_captures
from netlens.sources.captures import capture_lines as split_capture_lines
from netlens.sources.tables import Tables


def assemble_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All Huawei sessions of every valid poll."""
    return huawei_sessions(Tables(spark, root))


def terse_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All MikroTik ``print terse`` entries of every valid poll."""
    return mikrotik_terse(Tables(spark, root)).drop("has_name")


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Name and address of every MikroTik active session at every valid poll."""
    t = Tables(spark, root)
    latest = latest_captures(t.captures, t.polls, commands=[CMD_ACTIVE], device_prefix=MIKROTIK_PREFIX)
    lines = all_lines(latest).filter(~F.col("line").rlike(r"^\s*$"))
    return parse_active(lines)


def mikrotik_active_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Active-session table from each MikroTik router's latest valid poll."""
    t = Tables(spark, root)
    act = active_sessions(spark, root)
    latest = pr.latest_valid_polls(t.polls, MIKROTIK_PREFIX)
    return (act.join(latest, POLL_KEY, "left_semi")
            .groupBy("device_id", "name", "address")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("poll_ts").alias("created_at")))


def session_list_export(spark: SparkSession, root: str) -> DataFrame:
    """Per valid Huawei poll, the session list as CSV lines."""
    return session_csv_lines(huawei_varbinds(Tables(spark, root), HUAWEI_SESSION_COMMANDS))


def _huawei_snapshots(t: Tables) -> DataFrame:
    return pr.huawei_snapshots(huawei_sessions(t))


def _mikrotik_snapshots(t: Tables) -> DataFrame:
    return pr.mikrotik_snapshots(mikrotik_terse(t))


def huawei_drop_events(spark: SparkSession, root: str) -> DataFrame:
    """Every Huawei session drop between consecutive valid polls."""
    t = Tables(spark, root)
    return pr.huawei_drop_events(_huawei_snapshots(t), pr.poll_sequence(t.polls, HUAWEI_PREFIX))


def mikrotik_drop_events(spark: SparkSession, root: str) -> DataFrame:
    """Every MikroTik name drop between consecutive valid polls."""
    t = Tables(spark, root)
    return pr.mikrotik_drop_events(_mikrotik_snapshots(t), pr.poll_sequence(t.polls, MIKROTIK_PREFIX))


def huawei_presence_replay(spark: SparkSession, root: str) -> DataFrame:
    """Huawei offline history after replaying every valid poll."""
    t = Tables(spark, root)
    return pr.huawei_offline_history(_huawei_snapshots(t), pr.poll_sequence(t.polls, HUAWEI_PREFIX))


def mikrotik_presence_replay(spark: SparkSession, root: str) -> DataFrame:
    """MikroTik offline table after replaying every valid poll."""
    t = Tables(spark, root)
    return pr.mikrotik_offline_table(_mikrotik_snapshots(t), pr.poll_sequence(t.polls, MIKROTIK_PREFIX))


def huawei_presence_sync(spark: SparkSession, root: str) -> DataFrame:
    """Current Huawei session table per router after its latest valid poll."""
    t = Tables(spark, root)
    return pr.huawei_online_table(huawei_sessions(t), t.polls, HUAWEI_PREFIX)


def mikrotik_presence_sync(spark: SparkSession, root: str) -> DataFrame:
    """Current MikroTik online table per router after its latest valid poll."""
    t = Tables(spark, root)
    return pr.mikrotik_online_table(mikrotik_terse(t), t.polls, MIKROTIK_PREFIX)


def drop_events_from(hw_sessions: DataFrame, mk_terse: DataFrame, polls: DataFrame) -> DataFrame:
    """Drops of both vendors: device_id, subscriber, dropped_after, next_poll.

    One poll sequence serves both vendors (it is per router anyway).
    """
    sequence = pr.poll_sequence(polls)
    hw = pr.huawei_drop_events(pr.huawei_snapshots(hw_sessions), sequence)
    mk = pr.mikrotik_drop_events(pr.mikrotik_snapshots(mk_terse), sequence)
    return (hw.select("device_id", F.col("login").alias("subscriber"),
                      F.col("offline_start").alias("dropped_after"), F.col("detected_at").alias("next_poll"))
            .unionByName(mk.select("device_id", F.col("name").alias("subscriber"),
                                   F.col("last_seen").alias("dropped_after"),
                                   F.col("missed_at").alias("next_poll"))))


def drop_events(t: Tables) -> DataFrame:
    return drop_events_from(*both_vendor_sessions(t), t.polls)


def daily_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Drops and distinct dropped subscribers per router and UTC day."""
    d = drop_events(Tables(spark, root))
    return (d.groupBy("device_id", F.to_date("next_poll").alias("day"))
            .agg(F.count(F.lit(1)).alias("drops"), F.countDistinct("subscriber").alias("subscribers")))


def flapping_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers dropping three or more times on one router in a UTC day."""
    d = drop_events(Tables(spark, root))
    return (d.groupBy("device_id", "subscriber", F.to_date("next_poll").alias("day"))
            .agg(F.count(F.lit(1)).alias("drops"))
            .filter(F.col("drops") >= 3))


def reconnect_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each drop came back on the same router, and after how long."""
    t = Tables(spark, root)
    hw, mk = both_vendor_sessions(t)
    return pr.reconnect_gaps(drop_events_from(hw, mk, t.polls), presence_from(hw, mk))


def session_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive valid polls with a subscriber online."""
    t = Tables(spark, root)
    return pr.session_episodes(presence(t), pr.poll_sequence(t.polls))


def subscriber_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Last sighting per subscriber and router, and whether online now."""
    t = Tables(spark, root)
    return pr.subscriber_last_seen(presence(t), t.polls)


def subscriber_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of valid polls at which each subscriber was online."""
    t = Tables(spark, root)
    return pr.subscriber_availability_daily(presence(t), t.polls)


def distinct_subscribers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct subscribers per router and day (HyperLogLog++)."""
    t = Tables(spark, root)
    polls = t.polls.filter(F.col("device_id").startswith(HUAWEI_PREFIX)
                           | F.col("device_id").startswith(MIKROTIK_PREFIX))
    return pr.distinct_subscribers_daily(presence(t), polls)


def concurrent_logins(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with two or more sessions at once on a router."""
    p = presence(Tables(spark, root))
    return p.filter(F.col("sessions") >= 2).select(*POLL_KEY, "subscriber", "sessions")


def online_counts_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and distinct subscribers at every valid poll with the session capture.

    Huawei: distinct indexes of the login walk and distinct logins (last
    line per index).  MikroTik: ``print terse`` lines containing ``name=``
    and distinct names.  Two aggregates, both clustered on the poll key the
    capture pipeline is already partitioned by; a poll whose capture is
    empty still gets a row of zeros.
    """
    t = Tables(spark, root)
    hw = F.col("device_id").startswith(HUAWEI_PREFIX) & (F.col("command") == CMD_LOGIN)
    mk = F.col("device_id").startswith(MIKROTIK_PREFIX) & (F.col("command") == CMD_TERSE)
    latest = latest_captures(t.captures.filter(hw | mk), t.polls)
    lines = (latest.select(*POLL_KEY, "command", F.posexplode_outer(body_lines(F.col("body"))).alias("pos", "line"))
             .withColumn("line", F.when(~is_blank(F.col("line")), F.col("line"))))
    is_hw = F.col("command") == CMD_LOGIN
    walk = with_varbind(lines.filter(is_hw))
    terse = with_terse(lines.filter(~is_hw))
    keyed = (walk.select(*POLL_KEY, "pos", F.when(F.col("line").isNotNull() & (F.col("oid") != ""),
                                                   oid_index(F.col("oid"), 1)).alias("_key"),
                         F.col("value").alias("_subscriber"), F.lit(True).alias("_session"))
             .unionByName(terse.select(*POLL_KEY, "pos",
                                       F.when(F.col("line").isNotNull(), F.col("pos").cast("string")).alias("_key"),
                                       F.when(F.col("has_name"), F.col("name")).alias("_subscriber"),
                                       F.coalesce(F.col("line").contains("name="), F.lit(False)).alias("_session"))))
    per_key = (keyed.groupBy(*POLL_KEY, "_key")
               .agg(F.max_by("_subscriber", "pos").alias("_subscriber"), F.max("_session").alias("_session")))
    return (per_key.groupBy(*POLL_KEY)
            .agg(F.sum(F.when(F.col("_key").isNotNull() & F.col("_session"), 1).otherwise(0)).cast("bigint")
                 .alias("sessions"),
                 F.countDistinct(F.when(F.col("_key").isNotNull(), F.col("_subscriber"))).alias("subscribers")))


def index_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Huawei session indexes that carried two or more logins over time."""
    s = huawei_sessions(Tables(spark, root))
    return (s.groupBy("device_id", "snmp_index")
            .agg(F.countDistinct("login").alias("logins"), F.min("poll_ts").alias("first_poll"),
                 F.max("poll_ts").alias("last_poll"))
            .filter(F.col("logins") >= 2))


def address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """IP addresses held by two or more Huawei logins in the same poll."""
    s = huawei_sessions(Tables(spark, root)).filter(F.col("ip_address") != "")
    return (s.groupBy(*POLL_KEY, "ip_address")
            .agg(F.array_sort(F.collect_set("login")).alias("logins"))
            .filter(F.size("logins") >= 2))


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered non-blank lines of every landed command output of a valid poll."""
    t = Tables(spark, root)
    return split_capture_lines(latest_captures(t.captures, t.polls))


def snmp_varbinds(spark: SparkSession, root: str) -> DataFrame:
    """Every SNMP walk dump of a valid poll as OID, value type and value."""
    t = Tables(spark, root)
    return parse_varbinds(split_capture_lines(latest_captures(t.captures, t.polls, command_prefix="snmpwalk")))


def shared_address_groups(spark: SparkSession, root: str) -> DataFrame:
    """Huawei logins linked through shared IP addresses, as connected groups."""
    s = huawei_sessions(Tables(spark, root)).filter(F.col("ip_address") != "")
    labels = connected_components(s, ["device_id"], "login", "ip_address")
    sizes = labels.groupBy("device_id", "component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, ["device_id", "component"])
            .filter(F.col("size") >= 2)
            .select("device_id", "login", F.col("component").alias("group_id"), "size"))


def presence_traffic_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers seen online without traffic items, and monitored ones never seen online."""
    t = Tables(spark, root)
    seen = presence(t).select("device_id", "subscriber").distinct().withColumn("_side", F.lit(1))
    monitored = (all_subscriber_items(t.zbx_items, t.zbx_hosts)
                 .select(F.col("host").alias("device_id"), "subscriber").distinct().withColumn("_side", F.lit(2)))
    sides = (seen.unionByName(monitored).groupBy("device_id", "subscriber")
             .agg(F.sum("_side").alias("_sides")))
    return (sides.filter(F.col("_sides") != 3)
            .select("device_id", "subscriber",
                    F.when(F.col("_sides") == 1, "no_items").otherwise("never_online").alias("side")))


def oid_column(spark: SparkSession, root: str) -> DataFrame:
    """The login subtree keyed by one component and the VLAN-total subtree by three."""
    vb = snmp_varbinds(spark, root)
    login = select_subtree(vb, OID_SESSION_LOGIN, 1)
    totals = select_subtree(vb, OID_VLAN_PPPOE_TOTAL, 3)
    return login.unionByName(totals).select("prefix", *POLL_KEY, "index", "value")


def session_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day online session count per router and poll hour."""
    return forecast_sessions(online_counts_per_poll(spark, root))


def drop_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Drop probability at the next poll for every subscriber online now,
    from a logistic regression over the presence history."""
    t = Tables(spark, root)
    features = drop_features(presence(t), pr.poll_sequence(t.polls)).persist()
    model = train_drop_model(features)
    features.unpersist()
    return drop_risk(features, model)


def _needed_captures(t: Tables, needs: dict[str, tuple[str, ...]]) -> DataFrame:
    """The captures that count of each router's needed commands, by router prefix."""
    wanted = F.lit(False)
    for prefix, commands in needs.items():
        wanted = wanted | (F.col("device_id").startswith(prefix) & F.col("command").isin(*commands))
    return latest_captures(t.captures.filter(wanted), t.polls)


def _of_vendor(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.filter(F.col("device_id").startswith(prefix))


ADDRESS_COMMANDS = {HUAWEI_PREFIX: (CMD_LOGIN, CMD_IP), MIKROTIK_PREFIX: (CMD_ACTIVE,)}
SEGMENT_COMMANDS = {HUAWEI_PREFIX: (CMD_LOGIN, CMD_VLAN), MIKROTIK_PREFIX: (CMD_TERSE,)}


def held_addresses(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Which subscriber holds which address at each poll, and the polls that count for it."""
    caps = _needed_captures(t, ADDRESS_COMMANDS)
    hw = join_walks(parse_varbinds(split_capture_lines(_of_vendor(caps, HUAWEI_PREFIX)))).filter(F.col("ip_address") != "")
    held = (hw.select(*POLL_KEY, F.col("ip_address").alias("address"), F.col("login").alias("subscriber"))
            .unionByName(active_addresses(all_lines(_of_vendor(caps, MIKROTIK_PREFIX)))))
    return held, pr.counting_polls(caps, ADDRESS_COMMANDS)


def address_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Which subscriber held which address, from when to when."""
    held, polls = held_addresses(Tables(spark, root))
    return pr.runs(held, pr.in_sequence(polls), ["address", "subscriber"])


def address_pool_usage(spark: SparkSession, root: str, prefix_length: int = 24) -> DataFrame:
    """How full each router's IPv4 address pools get per day."""
    return pr.address_pool_usage(*held_addresses(Tables(spark, root)), prefix_length)


def segment_sessions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Every session's subscriber and access VLAN (null without one), and the polls that count for it."""
    caps = _needed_captures(t, SEGMENT_COMMANDS)
    hw = join_walks(parse_varbinds(split_capture_lines(_of_vendor(caps, HUAWEI_PREFIX))))
    mk = parse_terse(dense_lines(_of_vendor(caps, MIKROTIK_PREFIX)))
    sessions = (hw.select(*POLL_KEY, F.col("vlan").cast("string").alias("segment"), F.col("login").alias("subscriber"))
                .unionByName(mk.select(*POLL_KEY, F.nullif("vlan", F.lit("")).alias("segment"), F.col("name").alias("subscriber"))))
    return sessions, pr.counting_polls(caps, SEGMENT_COMMANDS)


def access_segment_outages(spark: SparkSession, root: str) -> DataFrame:
    """When all sessions of a router's VLAN were gone, how many subscribers it hit and when service returned."""
    sessions, polls = segment_sessions(Tables(spark, root))
    return pr.segment_outages(sessions.filter(F.col("segment").isNotNull()), pr.in_sequence(polls))


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Length of every completed online episode, by the router's connection time or else by the polls."""
    t = Tables(spark, root)
    walks = huawei_session_walks(huawei_varbinds(t, HUAWEI_SESSION_COMMANDS)).filter(F.col("login").isNotNull())
    hw = walks.select(*POLL_KEY, F.col("login").alias("subscriber"), F.col("time").try_cast("bigint").alias("connected_seconds"))
    mk = mikrotik_terse(t).filter(F.col("has_name")).select(
        *POLL_KEY, F.col("name").alias("subscriber"), F.lit(None).cast("bigint").alias("connected_seconds"))
    return pr.session_durations(hw.unionByName(mk), pr.poll_sequence(t.polls))


def _last_sightings(t: Tables) -> DataFrame:
    """Each subscriber's last sighting on a router, with the VLAN and address it had there."""
    hw, mk = both_vendor_sessions(t)
    hw = (hw.groupBy(*POLL_KEY, F.col("login").alias("subscriber"))
          .agg(F.max(F.struct("snmp_index", F.col("vlan").cast("string").alias("vlan"), F.col("ip_address").alias("address"))).alias("s"))
          .select(*POLL_KEY, "subscriber", "s.vlan", "s.address"))
    mk = (mk.filter(F.col("has_name")).groupBy(*POLL_KEY, F.col("name").alias("subscriber"))
          .agg(F.max_by("vlan", "line_no").alias("vlan")).withColumn("address", F.lit(None).cast("string")))
    last = (hw.unionByName(mk).groupBy("device_id", "subscriber")
            .agg(F.max("poll_ts").alias("poll_ts"), F.max_by(F.struct("vlan", "address"), "poll_ts").alias("s")))
    active = active_addresses(all_lines(_needed_captures(t, {MIKROTIK_PREFIX: (CMD_ACTIVE,)})))
    active = active.groupBy(*POLL_KEY, "subscriber").agg(F.max("address").alias("active_address"))
    latest = pr.latest_valid_polls(t.polls).withColumnRenamed("poll_ts", "latest")
    return (last.join(active, [*POLL_KEY, "subscriber"], "left").join(latest, "device_id", "left")
            .select("device_id", "subscriber", (F.col("poll_ts") == F.col("latest")).alias("online"), F.col("poll_ts").alias("last_seen"),
                    "s.vlan", F.coalesce("s.address", "active_address").alias("address")))


def subscriber_status_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscriber and router: online or not, where last seen, and its latest traffic."""
    t = Tables(spark, root)
    hw, mk = (traffic_report(t.history_uint, t.zbx_items, t.zbx_hosts, profile)
              .select(F.col("host").alias("device_id"), "subscriber", "download", "upload", "latest_timestamp") for profile in (HUAWEI, MIKROTIK))
    return pr.status_report(_last_sightings(t), hw.unionByName(mk))
