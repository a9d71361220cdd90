"""Spark session helpers shared by the command line, tests and timing runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "netlens", checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution re-plans joins at run time (broadcasting a side only
    once its real size is known), coalesces small shuffle partitions and
    splits skewed ones; it cannot add partitions, so their number stays as
    the cluster sets it unless ``shuffle_partitions`` is given.  Times are
    UTC.  The web UI stays off.
    ``checkpoint_dir`` is used only when the cluster names none;
    ``driver_memory`` matters in local mode, where the driver runs the tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_guards(spark)
    checkpoint_root(spark)
    return spark


def apply_guards(spark: SparkSession) -> None:
    """Session settings the jobs rely on for correct plans.

    Union output partitioning is turned off: when the children of a union
    are shuffled separately, adaptive execution may coalesce them to
    different partition counts while a parent still relies on the union's
    claimed hash partitioning, and the job fails (seen on Spark 4.1 in a
    join fed by a union of per-field branches).  With it off, Spark adds
    the exchange it needs after a union.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins.
    Where it is unset, a local master (a laptop or a test) gets a fresh local
    folder; on a cluster that would be a disk other machines don't see, so it
    is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        jdir = sc._jsc.sc().getCheckpointDir()
        current = jdir.get() if jdir.isDefined() else None
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="netlens-checkpoints-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
