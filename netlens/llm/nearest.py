"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and rows are packed into blocks. Each tile multiplies one group of
query blocks with one group of row blocks in 8-bit integers. What rounding to
integers can change about a product is bounded by the lengths of the rounding
errors, so a pair that cannot be among the nearest is known from its tile.
Only the others are computed again, from the original numbers in double
precision, and heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
BLOCK = 2048
_USABLE = """embedding is not null and vec_id is not null and exists(embedding, x -> x <> 0)
             and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def _pack(copies: int):
    """Blocks of vectors of one length. Of equal vectors, only the ``copies`` smallest ids can matter."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch.column("embedding")
            ids = batch.column("vec_id").to_numpy()
            at = vectors.offsets.to_numpy()
            values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
            out: dict[str, list] = {"dim": [], "first": [], "ids": [], "vectors": []}
            for dim in np.unique(np.diff(at)).tolist():
                rows = np.flatnonzero(np.diff(at) == dim)
                own = values[at[rows][:, None] + np.arange(dim)] + 0.0
                order = np.arange(len(rows))
                if copies:
                    _, kind = np.unique(own.view(f"V{8 * dim}").ravel(), return_inverse=True)
                    order = np.lexsort((ids[rows], kind))
                    starts = np.flatnonzero(np.diff(kind[order], prepend=-1))
                    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
                    order = order[rank < copies]
                for k in range(0, len(order), BLOCK):
                    some = order[k:k + BLOCK]
                    for name, value in zip(out, (dim, int(ids[rows[some[0]]]), ids[rows[some]].tobytes(), own[some].tobytes())):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("dim", pa.int32()), ("first", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return pack


class _Rounded:
    """Vectors as 8-bit integers times a scale, with the lengths needed to bound the error."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        whole = np.rint(vectors / self.scale[:, None])
        self.length = np.linalg.norm(vectors, axis=1)
        self.error = np.linalg.norm(vectors - whole * self.scale[:, None], axis=1)
        # Products of up to 1,040 such integers are exact in single precision, where matrix products are fastest.
        self.whole = whole.astype(np.float32 if vectors.shape[1] <= 1_040 else np.float64)


def _multiply(k: int):
    """The ``k`` nearest rows of each tile for each of its queries."""

    def tiles(batches: Batches) -> Batches:
        names = ("tile", "part", "dim", "kind", "ids", "vectors")
        rows = chain.from_iterable(zip(*(b.column(n).to_pylist() for n in names)) for b in batches)
        for (_, _, dim), blocks in groupby(rows, itemgetter(0, 1, 2)):
            ids, queries, near = [], [], []
            for *_, kind, own_ids, own in blocks:
                own_ids, own = np.frombuffer(own_ids, np.int64), np.frombuffer(own).reshape(-1, dim)
                if kind == 0:
                    ids.append(own_ids)
                    queries.append((own, _Rounded(own)))
                    near.append([[] for _ in own_ids])
                else:
                    block = _Rounded(own)
                    for q_ids, (q, rounded), best in zip(ids, queries, near):
                        _search(q_ids, q, rounded, best, own_ids, own, block, k)
            found = [(int(i), *hit) for q_ids, best in zip(ids, near) for i, hits in zip(q_ids, best) for hit in hits]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([-f[2] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.float64())], names=["query_id", "vec_id", "score"])

    return tiles


def _search(q_ids, q, rounded, best, ids, vectors, block, k) -> None:
    """Put what one block of rows adds into the heaps ``best`` of (score, -vec_id)."""
    about = (rounded.whole @ block.whole.T).astype(np.float64) * (rounded.scale[:, None] * block.scale)
    margin = 1.000001 * ((rounded.length + rounded.error)[:, None] * block.error + rounded.error[:, None] * block.length)
    # Both ways of computing a product round in double precision; tied rows must not fall on different sides of that.
    margin += 4 * (q.shape[1] + 4) * np.finfo(float).eps * rounded.length[:, None] * block.length
    about[q_ids[:, None] == ids] = -np.inf
    floor = np.array([b[0][0] if len(b) == k else -np.inf for b in best])
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(about - margin, len(ids) - k, axis=1)[:, len(ids) - k])
    hit, row = np.nonzero((about + margin >= floor[:, None]) & (about > -np.inf))
    for a in range(0, len(hit), 1 << 17):
        some, other = hit[a:a + (1 << 17)], row[a:a + (1 << 17)]
        scores = (q[some] * vectors[other]).sum(axis=1)
        for i, score, vec_id in zip(some.tolist(), scores.tolist(), ids[other].tolist()):
            heap, item = best[i], (score, -vec_id)
            if len(heap) < k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)


def _merge(k: int):
    """The ``k`` best of each query's tiles."""

    def merge(batches: Batches) -> Batches:
        rows = chain.from_iterable(zip(*(b.column(n).to_pylist() for n in ("query_id", "score", "vec_id"))) for b in batches)
        out: list[tuple] = []
        for query, hits in groupby(rows, itemgetter(0)):
            best = heapq.nsmallest(k, ((-score, vec_id) for _, score, vec_id in hits))
            out += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(best, 1)]
            if len(out) > 50_000:
                yield _table(out)
                out = []
        yield _table(out)

    return merge


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                      names=["query_id", "rank", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tile_queries: int = 8 * BLOCK, part_rows: int = 8 * BLOCK) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row of ``vectors`` (vec_id, embedding) that is a query.

    Returns query_id, rank (from 1), vec_id and score, ties by smaller
    vec_id. A query's own vec_id is not among its results. Vectors that are
    null, zero, or hold null or non-finite components take no part, and only
    vectors of the same length are compared. With fewer than ``k`` candidates
    all are returned. Rows that share a vec_id are searched and found one by
    one, and their results are merged. Other columns are ignored.
    The search is exact; ``tile_queries`` and ``part_rows`` only set how much
    work one task gets.
    """
    rows = vectors.where(_USABLE).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    tiles, parts = -(-size.queries // tile_queries) or 1, -(-size.rows // part_rows) or 1
    block = "dim int, first long, ids binary, vectors binary"
    left = (rows.where("is_query").mapInArrow(_pack(0), block)
            .withColumns({"tile": F.pmod(F.xxhash64("first"), F.lit(tiles)), "kind": F.lit(0)})
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    right = (rows.mapInArrow(_pack(k + 1), block)
             .withColumns({"part": F.pmod(F.xxhash64("first"), F.lit(parts)), "kind": F.lit(1)})
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
    keys = ["tile", "part", "dim"]
    near = (left.select(*keys, "kind", "ids", "vectors").union(right.select(*keys, "kind", "ids", "vectors"))
            .repartition(*keys).sortWithinPartitions(*keys, "kind")
            .mapInArrow(_multiply(k), "query_id long, vec_id long, score double"))
    return near.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _merge(k), "query_id long, rank int, vec_id long, score double")
