"""From landed captures to numbered lines of valid polls.

Scale notes.  A capture body is bounded (one command's output, ~80 kB), so a
poll, i.e. ``(device_id, poll_ts)``, is a bounded unit of work even when one
router produces a third of all rows.  The pipeline is hash-partitioned on
``(device_id, poll_ts)`` exactly once; the de-duplication window and every
later per-poll aggregate are clustered on a superset of those keys, so they
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.text import body_lines, is_blank, non_blank_lines

POLL_KEY = ["device_id", "poll_ts"]


def valid_polls(polls: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per recorded poll whose run succeeded (``ok`` true).

    Polls recorded twice are identical rows and count once.  ``prefix``
    restricts to one vendor's routers (``hw-`` or ``mk-``).
    """
    df = polls.filter(F.col("ok"))
    if prefix:
        df = df.filter(F.col("device_id").startswith(prefix))
    return df.select(*POLL_KEY).distinct()


def latest_captures(captures: DataFrame, polls: DataFrame,
                    commands: Iterable[str] | None = None,
                    command_prefix: str | None = None,
                    device_prefix: str | None = None) -> DataFrame:
    """The capture that counts for each command of each valid poll.

    When a command landed several times, the copy with the latest
    ``received_at`` counts.  Captures of failed or unrecorded polls are
    dropped.  Filters on command and device run before the shuffle, so they
    reach the Parquet scan.
    """
    df = captures
    if commands is not None:
        df = df.filter(F.col("command").isin(list(commands)))
    if command_prefix is not None:
        df = df.filter(F.col("command").startswith(command_prefix))
    if device_prefix is not None:
        df = df.filter(F.col("device_id").startswith(device_prefix))
    df = df.repartition(*POLL_KEY)
    df = df.join(valid_polls(polls, device_prefix), POLL_KEY, "left_semi")
    newest = Window.partitionBy(*POLL_KEY, "command").orderBy(F.col("received_at").desc())
    return (df.withColumn("_rank", F.row_number().over(newest))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def capture_lines(latest: DataFrame) -> DataFrame:
    """Numbered lines of each capture, blank lines dropped.

    ``line_no`` counts every piece of the body from 1, blank ones included,
    so it is the position in the original output.  Null bodies give nothing.
    """
    exploded = latest.select(*POLL_KEY, "command",
                             F.posexplode(body_lines(F.col("body"))).alias("pos", "line"))
    return (exploded.filter(~is_blank(F.col("line")))
            .select(*POLL_KEY, "command", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def all_lines(latest: DataFrame) -> DataFrame:
    """Every line of each capture, blank ones kept, numbered from 1."""
    exploded = latest.select(*POLL_KEY, "command",
                             F.posexplode(body_lines(F.col("body"))).alias("pos", "line"))
    return exploded.select(*POLL_KEY, "command", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def dense_lines(latest: DataFrame) -> DataFrame:
    """Non-blank lines of each capture, numbered from 1 over those lines only."""
    exploded = latest.select(*POLL_KEY, "command",
                             F.posexplode(non_blank_lines(F.col("body"))).alias("pos", "line"))
    return exploded.select(*POLL_KEY, "command", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
