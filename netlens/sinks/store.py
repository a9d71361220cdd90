"""Table writing on any Hadoop-compatible file system.

Parquet folders cannot be updated in place (no ``MERGE``), so state tables are
published as *versions*: each version is written to a fresh folder, and a
small commit marker naming the folders is written last with an atomic rename.
Readers follow the newest marker, so they never see a half-written version,
and a retried batch (same version id) finds its marker and does nothing.
A store removes only what it wrote itself, and only on request.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.session import fresh_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a temporary name, then rename."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}.tmp")
    fs.mkdirs(hpath.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def bucket_of(n: int, *keys: str) -> Column:
    """The bucket, from 0 to n - 1, of rows with these keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")


def buckets_in(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that ``rows`` fall into: never more numbers than there are buckets."""
    return sorted(r[0] for r in rows.select(bucket).distinct().collect())


class VersionedStore:
    """A set of tables published together as numbered versions.

    ``commit(version, {"online": df, ...})`` writes every table to a fresh
    folder and then the marker ``_commits/<version>.json``.  ``read(name)``
    returns the table of the newest committed version (or None).

    Tables of long-running jobs are kept in buckets: ``publish`` rewrites
    only the buckets that a batch touched, and the new version names the
    others where they are.

    With ``keep``, folders that this object wrote are removed once the newest
    ``keep`` versions no longer name them, so that whoever reads a version
    has that many batches to finish.  Folders of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._keep = keep
        self._mine: dict[str, set[str]] = {}
        self._newest: list[tuple[int, set[str]]] = []

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:020d}.json"

    def versions(self) -> list[int]:
        return [int(n.split(".")[0]) for n in list_names(self.spark, f"{self.root}/_commits")
                if n.endswith(".json") and not n.startswith(".")]

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, self._marker(version))

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest_version() if version is None else version
        if version is None:
            return {}
        return json.loads(read_small_file(self.spark, self._marker(version)))

    def has_batch(self, batch: int) -> bool:
        """Whether a stream's batch is part of the newest version."""
        return self.manifest().get("batch", -1) >= batch

    def commit(self, version: int, tables: dict[str, DataFrame], carry: bool = True) -> bool:
        """Publish ``tables`` as ``version``; False when it was already published.

        With ``carry``, tables of the previous version that are not given
        are carried over unchanged.
        """
        if self.is_committed(version):
            return False
        previous = self.manifest() if carry else {}
        entry = dict(previous.get("tables", {}))
        for name, df in tables.items():
            folder = self._new_folder(name, version)
            df.write.mode("errorifexists").parquet(folder)
            self._mine[folder] = {folder}
            entry[name] = folder
        self._mark(version, entry, previous.get("batch", -1))
        return True

    def publish(self, tables: dict[str, tuple[DataFrame, Column, list[int]]], batch: int | None = None) -> None:
        """Publish the next version, in which some buckets of some tables are new.

        Each table comes with the column that says its rows' bucket and the
        buckets to replace; ``rows`` must hold all rows of those and no others.
        ``batch`` is the stream's batch that this version completes.
        """
        previous = self.manifest()
        version = previous.get("version", -1) + 1
        entry = dict(previous.get("tables", {}))
        changed = {name: table for name, table in tables.items() if table[2]}
        folders = {name: self._new_folder(name, version) for name in changed}

        def write(name: str) -> None:
            rows, bucket, _ = changed[name]
            rows.withColumn("_bucket", bucket).repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(folders[name])

        # The tables of a batch are small, so their jobs run side by side.
        with ThreadPoolExecutor(max(1, len(changed))) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(write), changed))
        for name, folder in folders.items():
            replaced = changed[name][2]
            written = {n.split("=")[1]: f"{folder}/{n}" for n in list_names(self.spark, folder) if n.startswith("_bucket=")}
            self._mine[folder] = set(written.values())
            kept = {b: path for b, path in entry.get(name, {}).items() if int(b) not in replaced}
            entry[name] = kept | written
        self._mark(version, entry, previous.get("batch", -1) if batch is None else batch)

    def _new_folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:020d}-{uuid.uuid4().hex[:12]}"

    def _mark(self, version: int, entry: dict, batch: int) -> None:
        write_small_file(self.spark, self._marker(version), json.dumps({"version": version, "batch": batch, "tables": entry}))
        named = {p for t in entry.values() for p in ([t] if isinstance(t, str) else t.values())}
        self._newest.append((version, named))
        if self._keep and len(self._newest) > self._keep:
            self._remove(self._marker(self._newest.pop(0)[0]))
            in_use = set().union(*(paths for _, paths in self._newest))
            for folder, paths in list(self._mine.items()):
                if not paths & in_use:
                    self._remove(folder)
                    del self._mine[folder]

    def _remove(self, path: str) -> None:
        """Remove something that this object wrote."""
        fs, hpath, _ = _fs(self.spark, path)
        fs.delete(hpath, True)

    def read(self, name: str, schema: T.StructType | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """A table of the newest version, or only some of its buckets."""
        found = self.manifest().get("tables", {}).get(name)
        if isinstance(found, dict):
            paths = [path for b, path in found.items() if buckets is None or int(b) in buckets]
            if paths:
                return self.spark.read.schema(schema).parquet(*paths)
        elif found:
            return self.spark.read.parquet(found)
        return None if schema is None else self.spark.createDataFrame([], schema)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for plans that use it several times."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` unless ``path`` exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows without de-duplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_groups(df: DataFrame, path: str, group_cols: list[str], line_col: str = "line") -> None:
    """Write ``line_col`` as text, one folder per group and one file per folder.

    Rows are hash-partitioned on the group, so each group's lines are
    written by one task into one file.
    """
    (df.select(*group_cols, line_col).repartition(*group_cols)
     .write.mode("errorifexists").partitionBy(*group_cols).text(path))
