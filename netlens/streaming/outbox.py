"""Alert outbox as a stream: one delivery record per alert id, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators.enrich import alert_outbox
from netlens.streaming.common import read_stream, run_until_caught_up


def start_alert_outbox_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              destination: str, available_now: bool = True,
                              processing_time: str = "1 minute"):
    """Turn landed alerts into outbox rows in the Parquet table ``sink``.

    ``dropDuplicates`` on ``alert_id`` keeps one key per alert in the state
    store, so an alert landing twice, in the same or a later batch, is
    written once; the file sink's commit log and the checkpoint make the
    output exactly-once across restarts.
    """
    alerts = read_stream(spark, source, "alerts").dropDuplicates(["alert_id"])
    records = alert_outbox(alerts, destination)
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def alert_outbox_stream(spark: SparkSession, source: str, root: str, destination: str) -> DataFrame:
    """Run the outbox stream over everything landed and return the outbox."""
    query = start_alert_outbox_stream(spark, source, f"{root}/outbox", f"{root}/_checkpoint", destination)
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/outbox")
