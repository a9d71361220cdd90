"""Presence: who is online at each poll, who dropped, who came back.

The collector reloads a router's session table on every successful poll and
records drops by comparing with the previous poll.  Replaying that poll by
poll is a sequential fold; here it is computed in one pass with windows:

* ``lead(poll_ts)`` over each router's valid polls gives every poll's
  successor (this window runs over the polls table, one small row per poll);
* ``lead(poll_ts)`` over each session key (SNMP index or MikroTik name) gives
  the key's next sighting.  A sighting whose next sighting is not the
  router's next poll is a drop detected at that next poll;
* a drop survives the purge rule iff the subscriber is never seen again at
  or after the poll that detected it.

Windows are partitioned by ``(device_id, key)``, never by router alone, so a
router holding a third of all sessions is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators.usage import in_bytes
from netlens.sources.captures import POLL_KEY, valid_polls


def poll_sequence(polls: DataFrame, prefix: str | None = None) -> DataFrame:
    """Each router's valid polls in order, with successor and position.

    Columns: device_id, poll_ts, next_poll (null for the last), seq (from 1),
    is_last.
    """
    by_device = Window.partitionBy("device_id").orderBy("poll_ts")
    return (valid_polls(polls, prefix)
            .withColumn("next_poll", F.lead("poll_ts").over(by_device))
            .withColumn("seq", F.row_number().over(by_device))
            .withColumn("is_last", F.col("next_poll").isNull()))


def latest_valid_polls(polls: DataFrame, prefix: str | None = None) -> DataFrame:
    """Each router's latest valid poll."""
    return (valid_polls(polls, prefix).groupBy("device_id")
            .agg(F.max("poll_ts").alias("poll_ts")))


def _drops_by_key(sightings: DataFrame, sequence: DataFrame, key: list[str]) -> DataFrame:
    """Sightings whose key is absent at the router's next valid poll.

    Adds ``detected_at`` (the next poll) to each dropping sighting.
    """
    with_next = sightings.join(sequence.select(*POLL_KEY, "next_poll"), POLL_KEY)
    by_key = Window.partitionBy("device_id", *key).orderBy("poll_ts")
    return (with_next.withColumn("_next_seen", F.lead("poll_ts").over(by_key))
            .filter(F.col("next_poll").isNotNull()
                    & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("next_poll"))))
            .withColumnRenamed("next_poll", "detected_at")
            .drop("_next_seen"))


def huawei_snapshots(sessions: DataFrame) -> DataFrame:
    """Index to (login, vlan) per valid Huawei poll, from assembled sessions."""
    return (sessions.filter(F.col("snmp_index").isNotNull())
            .select(*POLL_KEY, "snmp_index", "login", "vlan"))


def huawei_drop_events(snapshots: DataFrame, sequence: DataFrame) -> DataFrame:
    """Every index present at one valid poll and absent at the next.

    A login moving to another index counts as a drop; an index taken over
    by another login does not.
    """
    drops = _drops_by_key(snapshots, sequence, ["snmp_index"])
    return drops.select("device_id", "snmp_index", "login", "vlan",
                        F.col("poll_ts").alias("offline_start"), "detected_at")


def mikrotik_snapshots(terse: DataFrame) -> DataFrame:
    """Distinct names per valid MikroTik poll, with the name's last line attributes."""
    return (terse.groupBy(*POLL_KEY, "name")
            .agg(F.max_by(F.struct("vlan", "uptime", "mtu"), "line_no").alias("_a"))
            .select(*POLL_KEY, "name", "_a.vlan", "_a.uptime", "_a.mtu"))


def mikrotik_drop_events(snapshots: DataFrame, sequence: DataFrame) -> DataFrame:
    """Every name present at one valid poll and absent at the next."""
    drops = _drops_by_key(snapshots, sequence, ["name"])
    return drops.select("device_id", "name", "vlan", "uptime", "mtu",
                        F.col("poll_ts").alias("last_seen"), F.col("detected_at").alias("missed_at"))


def _with_last_sighting(snapshots: DataFrame, key: str) -> DataFrame:
    """Adds each subscriber's last sighting on its router, computed on the
    same rows (one more window, no second pass over the captures)."""
    return snapshots.withColumn("_last_sighting",
                                F.max("poll_ts").over(Window.partitionBy("device_id", key)))


def huawei_offline_history(snapshots: DataFrame, sequence: DataFrame) -> DataFrame:
    """The Huawei offline list after replaying every valid poll.

    Drops are appended keyed by index, then rows of logins present at the
    same poll are purged; a drop therefore survives iff its login is never
    present at or after the poll that detected it.  ``copies`` counts
    identical rows (a login dropping from two indexes at once).
    """
    drops = _drops_by_key(_with_last_sighting(snapshots, "login"), sequence, ["snmp_index"])
    alive = drops.filter(F.col("_last_sighting") < F.col("detected_at"))
    return (alive.groupBy("device_id", "login", F.col("poll_ts").alias("offline_start"),
                          F.coalesce(F.col("vlan").cast("string"), F.lit("")).alias("vlan"))
            .agg(F.count(F.lit(1)).alias("copies")))


def mikrotik_offline_table(snapshots: DataFrame, sequence: DataFrame) -> DataFrame:
    """The MikroTik offline table after replaying every valid poll.

    At each poll the names seen are purged first, then the names that
    vanished are appended stamped with that poll; a row survives iff the
    name is never seen again afterwards.
    """
    drops = _drops_by_key(_with_last_sighting(snapshots, "name"), sequence, ["name"])
    alive = drops.filter(F.col("_last_sighting") < F.col("detected_at"))
    return (alive.groupBy("device_id", "name", "vlan", "uptime", "mtu",
                          F.col("detected_at").alias("created_at"))
            .agg(F.count(F.lit(1)).alias("copies")))


def huawei_online_table(sessions: DataFrame, polls: DataFrame, prefix: str) -> DataFrame:
    """Session table of each Huawei router after its latest valid poll."""
    latest = latest_valid_polls(polls, prefix)
    return (sessions.join(latest, POLL_KEY, "left_semi")
            .select("device_id", "snmp_index", "login", "ip_address", "vlan", "connection_time",
                    F.lit("online").alias("status"), F.col("poll_ts").alias("created_at")))


def mikrotik_online_table(terse: DataFrame, polls: DataFrame, prefix: str) -> DataFrame:
    """Online table of each MikroTik router after its latest valid poll.

    The job keeps duplicate lines; here they are one row with ``copies``.
    """
    latest = latest_valid_polls(polls, prefix)
    return (terse.join(latest, POLL_KEY, "left_semi")
            .groupBy("device_id", "name", "vlan", "uptime", "mtu")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("poll_ts").alias("created_at"))
            .select("device_id", "name", "vlan", "uptime", "mtu", "copies",
                    F.lit("online").alias("status"), "created_at"))


def session_episodes(presence: DataFrame, sequence: DataFrame) -> DataFrame:
    """Maximal runs of consecutive valid polls at which a subscriber is present.

    Gaps and islands: a run is where ``seq - row_number`` is constant.
    """
    p = presence.select(*POLL_KEY, "subscriber").distinct().join(
        sequence.select(*POLL_KEY, "seq", "is_last"), POLL_KEY)
    by_sub = Window.partitionBy("device_id", "subscriber").orderBy("seq")
    islands = p.withColumn("_island", F.col("seq") - F.row_number().over(by_sub))
    return (islands.groupBy("device_id", "subscriber", "_island")
            .agg(F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("polls"), F.max("is_last").alias("still_online"))
            .drop("_island"))


def subscriber_last_seen(presence: DataFrame, polls: DataFrame) -> DataFrame:
    """Last sighting, number of sightings and whether online at the latest valid poll."""
    latest = latest_valid_polls(polls).withColumnRenamed("poll_ts", "_latest")
    seen = (presence.select(*POLL_KEY, "subscriber").distinct()
            .groupBy("device_id", "subscriber")
            .agg(F.max("poll_ts").alias("last_seen"), F.count(F.lit(1)).alias("times_seen")))
    return (seen.join(latest, "device_id", "left")
            .select("device_id", "subscriber", "last_seen", "times_seen",
                    F.coalesce(F.col("last_seen") == F.col("_latest"), F.lit(False)).alias("online_now")))


def subscriber_availability_daily(presence: DataFrame, polls: DataFrame) -> DataFrame:
    """Share of a day's valid polls at which each subscriber was online."""
    per_day = (valid_polls(polls).groupBy("device_id", F.to_date("poll_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("polls")))
    online = (presence.select(*POLL_KEY, "subscriber").distinct()
              .groupBy("device_id", "subscriber", F.to_date("poll_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("online_polls")))
    return (online.join(per_day, ["device_id", "day"])
            .select("device_id", "subscriber", "day", "online_polls", "polls",
                    (F.col("online_polls") / F.col("polls")).alias("availability")))


def distinct_subscribers_daily(presence: DataFrame, polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct subscribers per router and day with a HyperLogLog++ sketch.

    The sketch aggregates partially on every task, so the cost stays at a
    few kilobytes per group whatever the number of subscribers.
    """
    per_day = (valid_polls(polls).groupBy("device_id", F.to_date("poll_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("polls")))
    approx = (presence.groupBy("device_id", F.to_date("poll_ts").alias("day"))
              .agg(F.approx_count_distinct("subscriber", rsd).alias("subscribers")))
    return (per_day.join(approx, ["device_id", "day"], "left")
            .select("device_id", "day", "polls",
                    F.coalesce(F.col("subscribers"), F.lit(0)).cast("bigint").alias("subscribers")))


def reconnect_gaps(drops: DataFrame, presence: DataFrame) -> DataFrame:
    """When each dropped subscriber was next seen on the same router.

    ``drops`` has device_id, subscriber, dropped_after and next_poll.  The
    earliest sighting at or after ``next_poll`` comes from one window over
    the union of drops and sightings, from the latest row backwards, so that
    each row only adds to the rows before it; a sighting at the same instant
    as a drop comes first.
    """
    d = (drops.groupBy("device_id", "subscriber", "dropped_after")
         .agg(F.min("next_poll").alias("ts"))
         .withColumn("_sighting", F.lit(0)))
    s = (presence.select("device_id", "subscriber", F.col("poll_ts").alias("ts")).distinct()
         .withColumn("dropped_after", F.lit(None).cast("timestamp_ntz"))
         .withColumn("_sighting", F.lit(1)))
    u = d.unionByName(s)
    ahead = (Window.partitionBy("device_id", "subscriber").orderBy(F.desc("ts"), F.desc("_sighting"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = u.withColumn("reconnected_at", F.min(F.when(F.col("_sighting") == 1, F.col("ts"))).over(ahead))
    return (found.filter(F.col("_sighting") == 0)
            .select("device_id", "subscriber", "dropped_after", "reconnected_at",
                    F.timestamp_diff("SECOND", F.col("dropped_after"), F.col("reconnected_at"))
                    .alias("gap_seconds")))


def counting_polls(captures: DataFrame, needs: dict[str, tuple[str, ...]]) -> DataFrame:
    """Polls whose needed commands all have a body, by router prefix; an empty body is one too.

    ``captures`` holds one copy per command, see ``latest_captures``.
    """
    needed = [F.when(F.col("device_id").startswith(prefix), F.col("command").isin(*commands)) for prefix, commands in needs.items()]
    count = F.coalesce(*[F.when(F.col("device_id").startswith(prefix), F.lit(len(commands))) for prefix, commands in needs.items()])
    return (captures.filter(F.col("body").isNotNull() & F.coalesce(*needed))
            .groupBy(*POLL_KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == count).select(*POLL_KEY))


def in_sequence(polls: DataFrame) -> DataFrame:
    """``poll_sequence`` of polls that are already known to count."""
    return poll_sequence(polls.withColumn("ok", F.lit(True)))


def runs(sightings: DataFrame, sequence: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of a router's consecutive polls at which ``keys`` were seen.

    Columns: device_id, the keys, first_seen, last_seen and polls.  Sightings
    at polls outside ``sequence`` don't count.
    """
    seen = sightings.select(*POLL_KEY, *keys).distinct().join(sequence.select(*POLL_KEY, "seq"), POLL_KEY)
    by_key = Window.partitionBy("device_id", *keys).orderBy("seq")
    return (seen.withColumn("_run", F.col("seq") - F.row_number().over(by_key))
            .groupBy("device_id", *keys, "_run")
            .agg(F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"), F.count(F.lit(1)).alias("polls"))
            .drop("_run"))


def segment_outages(sessions: DataFrame, sequence: DataFrame) -> DataFrame:
    """Runs of polls at which a segment had no session, although it had one just before.

    ``sessions`` has the poll, segment and subscriber of every session.  A
    segment is missing, not reported as down, so an outage shows as a gap
    between two sightings, or after the last one.
    """
    up = sessions.groupBy(*POLL_KEY, "segment").agg(F.countDistinct("subscriber").alias("subscribers"))
    by_segment = Window.partitionBy("device_id", "segment").orderBy("poll_ts")
    return (up.join(sequence.select(*POLL_KEY, "next_poll"), POLL_KEY)
            .withColumn("restored_at", F.lead("poll_ts").over(by_segment))
            .filter(F.col("next_poll").isNotNull() & ~F.col("next_poll").eqNullSafe(F.col("restored_at")))
            .select("device_id", "segment", F.col("poll_ts").alias("last_up"), F.col("next_poll").alias("first_down"),
                    "restored_at", "subscribers"))


def session_durations(presence: DataFrame, sequence: DataFrame) -> DataFrame:
    """Length of every episode that a later poll ended.

    ``presence`` has the poll, subscriber and connected_seconds, what the
    router says about the connection, or null.  Its value at the episode's
    last poll counts; without one, the time between first and last poll.
    """
    seen = presence.groupBy(*POLL_KEY, "subscriber").agg(F.max("connected_seconds").alias("walk")).join(
        sequence.select(*POLL_KEY, "seq", "is_last"), POLL_KEY)
    by_subscriber = Window.partitionBy("device_id", "subscriber").orderBy("seq")
    episodes = (seen.withColumn("_run", F.col("seq") - F.row_number().over(by_subscriber))
                .groupBy("device_id", "subscriber", "_run")
                .agg(F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"),
                     F.max_by("walk", "seq").alias("walk"), F.max("is_last").alias("open"))
                .filter(~F.col("open")))
    between = F.timestamp_diff("SECOND", F.col("first_seen"), F.col("last_seen"))
    return episodes.select("device_id", "subscriber", "first_seen", "last_seen", F.coalesce("walk", between).alias("duration_seconds"),
                           F.when(F.col("walk").isNotNull(), "walk").otherwise("polls").alias("source"))


def status_report(last_sightings: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per router and subscriber that either side knows.

    ``last_sightings`` has online, last_seen, vlan and address, ``traffic``
    the latest download, upload and latest_timestamp, both one row per key.
    """
    key = ["device_id", "subscriber"]
    blank = lambda c: F.nullif(F.col(c), F.lit("")).alias(c)
    return (last_sightings.join(traffic, key, "full_outer")
            .select(*key, F.coalesce("online", F.lit(False)).alias("online"), "last_seen", blank("vlan"), blank("address"),
                    "download", "upload", "latest_timestamp"))


#: An IPv4 address as four decimal numbers without leading zeros.
PLAIN_IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}\z"


def _pool(address: Column, prefix_length: int) -> Column:
    """The network of an IPv4 address, like ``100.64.1.0/24``."""
    octets = F.split(address, r"\.").cast("array<bigint>")
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda sofar, octet: sofar * 256 + octet)
    start = number - number % (2 ** (32 - prefix_length))
    return F.concat(F.concat_ws(".", *((F.shiftright(start, bits) % 256).cast("string") for bits in (24, 16, 8, 0))), F.lit(f"/{prefix_length}"))


def address_pool_usage(held: DataFrame, polls: DataFrame, prefix_length: int) -> DataFrame:
    """Peak, mean and distinct addresses in use per router, pool and UTC day.

    ``held`` has the poll, address and subscriber, ``polls`` the polls that
    count.  The mean is over all of the day's polls, also those at which
    nobody used the pool.  An address counts as new at its first poll of a
    day, so one pass gives the day's distinct addresses too.
    """
    day = F.to_date("poll_ts").alias("day")
    used = (held.filter(F.col("address").rlike(PLAIN_IPV4)).join(polls, POLL_KEY, "left_semi").select(*POLL_KEY, "address").distinct()
            .select("*", day, _pool(F.col("address"), prefix_length).alias("pool")))
    first = F.min("poll_ts").over(Window.partitionBy("device_id", "address", "day"))
    per_poll = (used.withColumn("new", (F.col("poll_ts") == first).cast("int")).groupBy(*POLL_KEY, "day", "pool")
                .agg(F.count(F.lit(1)).alias("addresses"), F.sum("new").alias("new")))
    days = (per_poll.groupBy("device_id", "pool", "day")
            .agg(F.min(F.struct((-F.col("addresses")).alias("fewer"), "poll_ts")).alias("peak"), F.sum("addresses").alias("addresses"), F.sum("new").alias("new")))
    return (days.join(polls.groupBy("device_id", day).agg(F.count(F.lit(1)).alias("polls")), ["device_id", "day"])
            .select("device_id", "pool", "day", (-F.col("peak.fewer")).alias("peak_addresses"), F.col("peak.poll_ts").alias("peak_at"),
                    (F.col("addresses") / F.col("polls")).alias("mean_addresses"), F.col("new").alias("distinct_addresses")))


def connection_records(presence: DataFrame, sequence: DataFrame, held: DataFrame, volume: DataFrame) -> DataFrame:
    """Every online episode with the addresses held and the bytes moved in it.

    ``held`` has the poll, address and subscriber at polls that count for
    addresses, ``volume`` comes from ``volume_per_poll`` over the same polls
    as ``sequence``.  At each of these a subscriber is in one episode at
    most, so addresses and traffic find theirs by the poll, without a join
    over time.  What moved after an episode's last poll isn't in it.  Of
    several items of one metric the one with the most bytes counts.
    """
    seen = presence.select(*POLL_KEY, "subscriber").distinct().join(sequence.select(*POLL_KEY, "seq", "next_poll"), POLL_KEY)
    by_subscriber = Window.partitionBy("device_id", "subscriber").orderBy("seq")
    seen = (seen.withColumn("run", F.col("seq") - F.row_number().over(by_subscriber))
            .withColumn("goes_on", F.lead("poll_ts").over(by_subscriber) == F.col("next_poll")))
    run = ["device_id", "subscriber", "run"]
    episodes = (seen.join(held.select(*POLL_KEY, "subscriber", "address").distinct(), [*POLL_KEY, "subscriber"], "left").groupBy(*run)
                .agg(F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"), F.max(F.col("next_poll").isNull()).alias("still_online"),
                     F.array_sort(F.collect_set("address")).alias("addresses")))
    metrics = ("download", "upload")
    moved = (volume.join(seen.filter("goes_on"), [*POLL_KEY, "subscriber"]).groupBy(*run, "metric", "itemid").agg(F.sum("microbits").alias("microbits"))
             .groupBy(*run).agg(*(in_bytes(F.max(F.when(F.col("metric") == m, F.col("microbits")))).alias(f"{m}_bytes") for m in metrics)))
    return (episodes.join(moved, run, "left")
            .select("device_id", "subscriber", "first_seen", "last_seen", "still_online", "addresses", *(f"{m}_bytes" for m in metrics)))
