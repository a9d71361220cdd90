"""Traffic tables kept current from the history stream.

The latest sample of every item is kept, whether or not the item is
registered yet, and a late sample never replaces a newer one.  Items are read
afresh for each batch.  Subscribers with new samples, and those whose items
were registered, renamed or removed, get a new row in the traffic table.  State
and table lie in buckets by item and by subscriber; a batch writes only those
it touches, together as one version.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.functions.naming import VendorProfile
from netlens.operators import traffic as tr
from netlens.sinks.store import VersionedStore, bucket_of, buckets_in
from netlens.streaming.common import read_stream, run_until_caught_up

LATEST_SCHEMA = T.StructType([T.StructField("itemid", T.LongType()), T.StructField("clock", T.LongType()),
                              T.StructField("value", T.LongType())])
LABEL_SCHEMA = T.StructType([T.StructField("vendor", T.StringType()), T.StructField("host", T.StringType()), T.StructField("itemid", T.LongType()),
                             T.StructField("subscriber", T.StringType()), T.StructField("metric", T.StringType())])
#: Buckets of the state; more of them make a batch of few items cheaper and a full one write more files.
BUCKETS = 32
#: Versions that readers of the table can rely on.
KEPT_VERSIONS = 10
Dimension = DataFrame | Callable[[], DataFrame]


def apply_history_batch(store: VersionedStore, batch: DataFrame, batch_id: int | None, items: DataFrame, hosts: DataFrame,
                        profile: VendorProfile, n_buckets: int = BUCKETS) -> None:
    """Fold one batch of history rows into the stored state and traffic table.

    Without a ``batch_id`` there are no new samples, and only changed items
    are looked for.
    """
    if batch_id is not None and store.has_batch(batch_id):
        return
    key = ["host", "subscriber"]
    of_item, of_subscriber = bucket_of(n_buckets, "itemid"), bucket_of(n_buckets, *key)
    labels = tr.subscriber_items(items, hosts, profile).select(*LABEL_SCHEMA.fieldNames()).persist()
    before = store.read("labels", LABEL_SCHEMA)
    changed = labels.exceptAll(before).union(before.exceptAll(labels)).persist()
    latest = tr.latest_samples(batch).persist()
    touched = labels.join(latest, "itemid", "left_semi").unionByName(changed).select(*key).distinct().persist()
    needed = labels.join(touched, key, "left_semi").persist()

    new_buckets, table_buckets = buckets_in(latest, of_item), buckets_in(touched, of_subscriber)
    merged = tr.merge_latest(store.read("latest", LATEST_SCHEMA, new_buckets), latest).persist()
    others = [b for b in buckets_in(needed, of_item) if b not in new_buckets]
    samples = merged.unionByName(store.read("latest", LATEST_SCHEMA, others))
    rows = tr.subscriber_traffic(tr.label_samples(samples, needed), profile)
    schema = tr.traffic_table_schema(profile)
    table = store.read("traffic", schema, table_buckets).join(touched, key, "left_anti").unionByName(rows)
    if new_buckets or table_buckets or batch_id is not None:
        store.publish({"latest": (merged, of_item, new_buckets), "traffic": (table, of_subscriber, table_buckets),
                       "labels": (labels.filter(of_item.isin(*(moved := buckets_in(changed, of_item)))), of_item, moved)}, batch_id)
    for df in (labels, changed, latest, touched, needed, merged):
        df.unpersist()


def _read(table: Dimension) -> DataFrame:
    return table() if callable(table) else table


def start_traffic_stream(spark: SparkSession, source: str, items: Dimension, hosts: Dimension,
                         profile: VendorProfile, root: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str = "1 minute"):
    """Start the stream; functions as ``items`` and ``hosts`` are called for every batch, so that new items are seen."""
    store = VersionedStore(spark, f"{root}/state", keep=KEPT_VERSIONS)
    history = read_stream(spark, source, "history_uint", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_history_batch(store, batch, batch_id, _read(items), _read(hosts), profile)

    writer = (history.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def traffic_stream(spark: SparkSession, source: str, items: Dimension, hosts: Dimension,
                   profile: VendorProfile, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the traffic stream over everything landed and return the traffic table."""
    run_until_caught_up(start_traffic_stream(spark, source, items, hosts, profile, root,
                                             max_files_per_trigger=max_files_per_trigger))
    store = VersionedStore(spark, f"{root}/state")
    apply_history_batch(store, spark.createDataFrame([], LATEST_SCHEMA), None, _read(items), _read(hosts), profile)
    return tr.order_by_freshness(store.read("traffic", tr.traffic_table_schema(profile)))
