"""Presence state kept current from the capture stream.

The stream remembers when each command of each poll first and last arrived,
which is a small row per command.  From these rows and the polls recorded so
far follows which polls count, and in which state each router must be:

* a stream in landing order applies a poll when the last command that it needs
  first arrives, unless a later poll of the router landed before it.  Copies
  received afterwards, and other commands, change nothing;
* a job that catches up takes every recorded poll in its place, however late
  it landed, and the newest copy of each command.

Per batch, a router whose newest polls are new is advanced: they are folded
into its stored state by the window operators of the batch replay, seeded with
the last snapshot.  Where an older poll came in, changed or no longer counts,
such as one that was recorded late, the router alone is rebuilt from its landed
captures.  State lies in buckets by router; a batch reads and writes only those
it touches, as one version, so a retried batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.constants import CMD_TERSE, HUAWEI_PREFIX, MIKROTIK_PREFIX
from netlens.operators import presence as pr
from netlens.operators.sessions import HUAWEI_SESSION_COMMANDS, assemble_sessions, terse_sessions
from netlens.operators.varbinds import snmp_varbinds
from netlens.sinks.store import VersionedStore, bucket_of, buckets_in
from netlens.sources.captures import POLL_KEY, capture_lines, dense_lines, valid_polls
from netlens.sources.tables import SCHEMAS
from netlens.streaming.common import read_stream, run_until_caught_up

_TS = T.TimestampNTZType()


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl])


ARRIVAL_SCHEMA = _schema([("device_id", T.StringType()), ("poll_ts", _TS), ("command", T.StringType()), ("first", _TS), ("last", _TS)])
APPLIED_SCHEMA = _schema([("device_id", T.StringType()), ("poll_ts", _TS), ("landed", _TS)])
#: Buckets of the state; more of them make a batch of few routers cheaper and a full one write more files.
BUCKETS = 32
#: Versions that readers of the state can rely on.
KEPT_VERSIONS = 10


@dataclass(frozen=True)
class PresenceRule:
    """How one vendor's captures become snapshots, drops and tables."""

    prefix: str
    commands: tuple[str, ...]
    snapshot_schema: T.StructType
    online_schema: T.StructType
    offline_schema: T.StructType
    parse: Callable[[DataFrame], DataFrame]          # latest captures -> parsed session rows
    snapshots: Callable[[DataFrame], DataFrame]      # parsed rows -> snapshot rows
    replay: Callable[[DataFrame, DataFrame], DataFrame]  # snapshots, poll sequence -> offline rows
    online: Callable[[DataFrame], DataFrame]         # parsed rows of one poll per device -> online rows
    subscriber: str                                  # snapshot column naming the subscriber


def _huawei_parse(latest: DataFrame) -> DataFrame:
    return assemble_sessions(snmp_varbinds(capture_lines(latest)))


def _huawei_online(sessions: DataFrame) -> DataFrame:
    return sessions.select("device_id", "snmp_index", "login", "ip_address", "vlan", "connection_time",
                           F.lit("online").alias("status"), F.col("poll_ts").alias("created_at"))


def _mikrotik_parse(latest: DataFrame) -> DataFrame:
    return terse_sessions(dense_lines(latest))


def _mikrotik_online(terse: DataFrame) -> DataFrame:
    return (terse.groupBy("device_id", "name", "vlan", "uptime", "mtu")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("poll_ts").alias("created_at"))
            .select("device_id", "name", "vlan", "uptime", "mtu", "copies",
                    F.lit("online").alias("status"), "created_at"))


_S = T.StringType()
HUAWEI_RULE = PresenceRule(
    prefix=HUAWEI_PREFIX,
    commands=HUAWEI_SESSION_COMMANDS,
    snapshot_schema=_schema([("device_id", _S), ("poll_ts", _TS), ("snmp_index", T.IntegerType()),
                             ("login", _S), ("vlan", T.IntegerType())]),
    online_schema=_schema([("device_id", _S), ("snmp_index", T.IntegerType()), ("login", _S), ("ip_address", _S),
                           ("vlan", T.IntegerType()), ("connection_time", T.LongType()), ("status", _S),
                           ("created_at", _TS)]),
    offline_schema=_schema([("device_id", _S), ("login", _S), ("offline_start", _TS), ("vlan", _S),
                            ("copies", T.LongType())]),
    parse=_huawei_parse,
    snapshots=pr.huawei_snapshots,
    replay=pr.huawei_offline_history,
    online=_huawei_online,
    subscriber="login",
)

MIKROTIK_RULE = PresenceRule(
    prefix=MIKROTIK_PREFIX,
    commands=(CMD_TERSE,),
    snapshot_schema=_schema([("device_id", _S), ("poll_ts", _TS), ("name", _S), ("vlan", _S), ("uptime", _S),
                             ("mtu", _S)]),
    online_schema=_schema([("device_id", _S), ("name", _S), ("vlan", _S), ("uptime", _S), ("mtu", _S),
                           ("copies", T.LongType()), ("status", _S), ("created_at", _TS)]),
    offline_schema=_schema([("device_id", _S), ("name", _S), ("vlan", _S), ("uptime", _S), ("mtu", _S),
                            ("created_at", _TS), ("copies", T.LongType())]),
    parse=_mikrotik_parse,
    snapshots=pr.mikrotik_snapshots,
    replay=pr.mikrotik_offline_table,
    online=_mikrotik_online,
    subscriber="name",
)


def in_landing_order(arrivals: DataFrame, valid: DataFrame, n_commands: int) -> DataFrame:
    """Polls that a stream applies, with the time at which each landed."""
    landed = (arrivals.groupBy(*POLL_KEY).agg(F.count(F.lit(1)).alias("_n"), F.max("first").alias("landed"))
              .filter(F.col("_n") == n_commands).drop("_n").join(valid, POLL_KEY, "left_semi"))
    before = Window.partitionBy("device_id").orderBy("landed", "poll_ts").rowsBetween(Window.unboundedPreceding, -1)
    return (landed.withColumn("_newest", F.max("poll_ts").over(before))
            .filter(F.col("_newest").isNull() | (F.col("poll_ts") > F.col("_newest"))).drop("_newest"))


def in_poll_order(arrivals: DataFrame, valid: DataFrame, n_commands: int) -> DataFrame:
    """All recorded polls, with the time of the newest copy of any of their commands, or null."""
    newest = arrivals.groupBy(*POLL_KEY).agg(F.max("last").alias("landed"))
    return valid.join(newest, POLL_KEY, "left")


def _newest_copy(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """The copy of each command that counts: the newest one up to the poll's landing."""
    newest = Window.partitionBy(*POLL_KEY, "command").orderBy(F.col("received_at").desc())
    return (rows.join(polls, POLL_KEY).filter(F.col("received_at") <= F.col("landed")).drop("landed")
            .withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r"))


def apply_capture_batch(store: VersionedStore, batch: DataFrame, batch_id: int | None, polls: DataFrame, rule: PresenceRule,
                        landed_captures: DataFrame, choose: Callable = in_landing_order, n_buckets: int = BUCKETS) -> None:
    """Fold one batch of landed captures into the stored presence state.

    ``landed_captures`` is all that landed so far, read only where a router
    must be rebuilt.  Without a ``batch_id`` nothing new landed, and only
    polls that were recorded since are looked for.
    """
    if batch_id is not None and store.has_batch(batch_id):
        return
    bucket = bucket_of(n_buckets, "device_id")
    capture_columns = SCHEMAS["captures"].fieldNames()

    def ours(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("device_id").startswith(rule.prefix) & F.col("command").isin(*rule.commands)).select(*capture_columns)

    mine = ours(batch).persist()
    arrived = mine.groupBy(*POLL_KEY, "command").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    arrivals = (store.read("arrivals", ARRIVAL_SCHEMA).unionByName(arrived).groupBy(*POLL_KEY, "command")
                .agg(F.min("first").alias("first"), F.max("last").alias("last")).persist())
    applied = choose(arrivals, valid_polls(polls, rule.prefix), len(rule.commands)).select(*APPLIED_SCHEMA.fieldNames()).persist()
    before = store.read("applied", APPLIED_SCHEMA).persist()
    reached = before.groupBy("device_id").agg(F.max("poll_ts").alias("_reached"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in APPLIED_SCHEMA.fieldNames()]
    new = applied.alias("a").join(before.alias("b"), same, "left_anti")
    gone = before.alias("a").join(applied.alias("b"), same, "left_anti")
    moved = (new.join(reached, "device_id", "left").unionByName(gone.join(reached, "device_id"))
             .groupBy("device_id").agg(F.coalesce(F.max(F.col("poll_ts") <= F.col("_reached")), F.lit(False)).alias("rebuild"))).persist()
    touched = buckets_in(moved.select("device_id").union(mine.select("device_id")), bucket)
    if not touched:
        if batch_id is not None:
            store.publish({}, batch_id)
        return
    rebuilt, advanced = (moved.filter(c).select("device_id") for c in (F.col("rebuild"), ~F.col("rebuild")))
    some_rebuilt = not rebuilt.isEmpty()

    def stored(name: str, schema: T.StructType) -> DataFrame:
        return store.read(name, schema, touched)

    # Polls to fold in: all of a rebuilt router, the new ones of an advanced one.
    fresh = applied.join(rebuilt, "device_id", "left_semi").unionByName(new.join(advanced, "device_id", "left_semi")).persist()
    pending = stored("pending", SCHEMAS["captures"]).unionByName(mine)
    captures = pending.join(advanced, "device_id", "left_semi")
    if some_rebuilt:
        captures = captures.unionByName(ours(landed_captures).join(rebuilt, "device_id", "left_semi"))
    parsed = rule.parse(_newest_copy(captures, fresh)).persist()

    snapshots = rule.snapshots(parsed)
    old_snapshots = stored("snapshot", rule.snapshot_schema).join(rebuilt, "device_id", "left_anti")
    base = reached.join(rebuilt, "device_id", "left_anti").select("device_id", F.col("_reached").alias("poll_ts"))
    sequence = pr.in_sequence(base.unionByName(fresh.select(*POLL_KEY)))
    dropped = rule.replay(old_snapshots.unionByName(snapshots), sequence).select(*rule.offline_schema.fieldNames())
    seen_now = snapshots.select("device_id", rule.subscriber).distinct()
    offline = (stored("offline", rule.offline_schema).join(rebuilt, "device_id", "left_anti")
               .join(seen_now, ["device_id", rule.subscriber], "left_anti").unionByName(dropped))
    offline = (offline.groupBy(*[c for c in rule.offline_schema.fieldNames() if c != "copies"])
               .agg(F.sum("copies").cast("bigint").alias("copies")).select(*rule.offline_schema.fieldNames()))

    newest = fresh.groupBy("device_id").agg(F.max("poll_ts").alias("poll_ts"))
    online = rule.online(parsed.join(newest, POLL_KEY, "left_semi")).select(*rule.online_schema.fieldNames())
    unmoved = moved.select("device_id")
    last = applied.groupBy("device_id").agg(F.max("poll_ts").alias("_last"))
    waiting = (pending.join(last, "device_id", "left")
               .filter(F.col("_last").isNull() | (F.col("poll_ts") > F.col("_last"))).select(*capture_columns))

    def in_touched(rows: DataFrame) -> DataFrame:
        return rows.filter(bucket.isin(*touched))

    tables = {
        "arrivals": in_touched(arrivals),
        "applied": in_touched(applied),
        "pending": waiting,
        "snapshot": old_snapshots.join(unmoved, "device_id", "left_anti").unionByName(snapshots.join(newest, POLL_KEY, "left_semi")),
        "online": stored("online", rule.online_schema).join(unmoved, "device_id", "left_anti").unionByName(online),
        "offline": offline,
    }
    store.publish({name: (rows, bucket, touched) for name, rows in tables.items()}, batch_id)
    for df in (mine, arrivals, applied, before, moved, fresh, parsed):
        df.unpersist()


def _read(polls: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return polls() if callable(polls) else polls


def start_presence_stream(spark: SparkSession, source: str, polls: DataFrame | Callable[[], DataFrame], rule: PresenceRule, root: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          processing_time: str = "1 minute", choose: Callable = in_landing_order):
    """Start the stream; a function as ``polls`` is called for every batch, so that new polls are seen."""
    store = VersionedStore(spark, f"{root}/state", keep=KEPT_VERSIONS)
    captures = read_stream(spark, source, "captures", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_capture_batch(store, batch, batch_id, _read(polls), rule, _landed(spark, source), choose)

    writer = captures.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _landed(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["captures"]).parquet(source)


def catch_up(spark: SparkSession, source: str, polls: DataFrame | Callable[[], DataFrame], rule: PresenceRule, root: str,
             max_files_per_trigger: int | None = None, choose: Callable = in_landing_order) -> dict[str, DataFrame]:
    """Apply what landed since the last run, and polls recorded since, and return the online and offline tables."""
    run_until_caught_up(start_presence_stream(spark, source, polls, rule, root, max_files_per_trigger=max_files_per_trigger, choose=choose))
    store = VersionedStore(spark, f"{root}/state")
    landed = _landed(spark, source)
    apply_capture_batch(store, landed.limit(0), None, _read(polls), rule, landed, choose)
    return {"online": store.read("online", rule.online_schema), "offline": store.read("offline", rule.offline_schema)}


def presence_stream(spark: SparkSession, source: str, polls: DataFrame | Callable[[], DataFrame], rule: PresenceRule, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the presence stream over everything landed and return the offline table."""
    return catch_up(spark, source, polls, rule, root, max_files_per_trigger)["offline"]
