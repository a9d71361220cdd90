"""Sharding by several metadata columns at once, along a Hilbert curve.

Each column is cut into ranges that hold about equally many rows. The ranges
are coordinates in a cube, and a Hilbert curve visits the cube's cells so that
neighbours on the curve are neighbours in the cube. Runs of the curve are the
shards: each holds few ranges of every column, so a filter on any of them skips
most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4
SPREAD = 256


def curve(dims: int, bits: int) -> list[int]:
    """The place of each cell on the Hilbert curve; a cell's number holds ``bits`` bits of each coordinate in turn."""
    places = []
    for cell in range(1 << dims * bits):
        x = [cell >> bits * (dims - 1 - d) & (1 << bits) - 1 for d in range(dims)]
        for b in reversed(range(1, bits)):  # undo the turns of the larger cubes around the cell
            low = (1 << b) - 1
            for d in range(dims):
                if x[d] >> b & 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0] ^= swap
                    x[d] ^= swap
        for d in range(1, dims):
            x[d] ^= x[d - 1]
        flip = 0
        for b in range(1, bits):
            if x[-1] >> b & 1:
                flip ^= (1 << b) - 1
        place = 0
        for b in reversed(range(bits)):
            for v in x:
                place = place << 1 | (v ^ flip) >> b & 1
        places.append(place)
    return places


def _with_range(rows: DataFrame, name: str, bits: int) -> DataFrame:
    """``rows`` with the range of column ``name`` that each value falls into, as ``name``_range.

    The window sees one row per distinct value, so the columns should be
    metadata: names, codes and rounded numbers, not free text.
    """
    order = Window.orderBy(F.col("value").asc_nulls_last())
    values = rows.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    values = values.select("value", F.floor(
        (F.sum("n").over(order) - F.col("n")) * (1 << bits) / F.sum("n").over(Window.partitionBy())).cast("int").alias(f"{name}_range"))
    return rows.join(values, F.col(name).eqNullSafe(F.col("value"))).drop("value")


def shard(docs: DataFrame, columns: dict[str, Column], shards: int = 8) -> DataFrame:
    """``docs`` with curve, shard and slot: equal runs of rows along the curve of ``columns``.

    ``columns`` names the dimensions and says how to compute them. Shards
    hold equally many rows, at most one apart; slots count from 0 in each.
    Null values are a range of their own or part of the last. Ties on the
    curve are ordered by a hash of doc_id, then doc_id; reruns agree except
    between rows that share a doc_id. A null doc_id is one like others.
    Columns of ``docs`` may have any names; those called curve, shard or slot
    are replaced.
    """
    # The rows' own columns travel as one, so that no name among them can clash with those used here.
    names = [f"`{c}`" for c in docs.columns if c not in ("curve", "shard", "slot")]
    rows = docs.select(F.struct(*names).alias("row"), "doc_id", *(c.alias(f"by_{n}") for n, c in enumerate(columns.values())))
    columns = [f"by_{n}" for n in range(len(columns))]
    for name in columns:
        rows = _with_range(rows, name, BITS)
    cell = sum((F.col(f"{name}_range") * (1 << BITS * (len(columns) - 1 - d)) for d, name in enumerate(columns)), F.lit(0))
    places = F.lit(curve(len(columns), BITS))
    rows = rows.withColumn("curve", F.get(places, cell)).withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))

    # Row numbers over all rows, from counts of small parts: no task needs a whole cell, and the curve has a fixed number of cells.
    parts = rows.groupBy("curve", "spread").agg(F.count("*").alias("n"))
    cells = parts.groupBy("curve").agg(F.sum("n").alias("all")).select(
        "curve", (F.sum("all").over(Window.orderBy("curve")) - F.col("all")).alias("base"), F.sum("all").over(Window.partitionBy()).alias("total"))
    parts = parts.join(cells, "curve").select(
        "curve", "spread", "total", (F.col("base") + F.sum("n").over(Window.partitionBy("curve").orderBy("spread")) - F.col("n")).alias("base"))
    number = F.col("base") + F.row_number().over(Window.partitionBy("curve", "spread").orderBy("doc_id")) - 1
    rows = rows.join(parts, ["curve", "spread"]).withColumn("number", number)
    rows = rows.withColumn("shard", F.expr(f"number * {shards} div total").cast("int"))
    slot = F.col("number") - F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return rows.select("row.*", "curve", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, columns: dict[str, Column], shards: int = 8) -> None:
    """Write ``docs`` to one folder per shard, its files in curve order, so that file statistics are narrow."""
    places = shard(docs.select("doc_id", *(c.alias(f"_{n}") for n, c in columns.items())), {n: F.col(f"_{n}") for n in columns}, shards)
    (docs.join(places.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
