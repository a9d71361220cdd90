"""How document filters overlap: what each would remove, whichever runs first.

Every document gets a mask of the filters it fails. Per part of the corpus,
the masks form a decision diagram with one filter on each level: a node has a
branch for documents that fail its filter and one for those that pass, and
carries their counts. Exchanging two neighbouring levels gives the diagram of
another order of the filters, so that all orders come from one diagram. In
each, the path of the documents that pass tells what every step removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.arrays import pieces
from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]
#: The filters: too few words, too few different words, many capitals, code-like signs, copy of another document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(128, 192))
SIGNS = b"#$%&*|"
Weight = tuple[int, ...]


def failed(text: bytes) -> int:
    """The filters that a text fails by itself, as bits in the order of FILTERS."""
    n, seen = 0, set()
    for piece in pieces(text):
        words = piece.split()
        n += len(words)
        seen.update(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUATION))
    signs = len(text.translate(None, SIGNS)) < len(text)
    return (n < 100) | (100 * len(seen) < 80 * n) << 1 | (100 * capitals > 10 * points) << 2 | signs << 3


def _masks(batches: Batches) -> Batches:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(map(failed, texts), pa.int32()),
             pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
            names=["doc_id", "part", "mask", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and mask of failed filters.

    The last filter fails all documents of equal text but the one with the
    smallest doc_id. Groups of copies are never brought together for that:
    each group's first document is counted as passing, all others as failing.
    """
    masks = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(_masks, "doc_id long, part string, mask int, digest binary"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(t)
                                           for c, t in (("quality", "good"), ("toxic", "toxic"))])
    rows = stored(masks.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "masks")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")

    def count(df: DataFrame, copy: int, sign: int) -> DataFrame:
        return df.groupBy("part", (F.col("mask") + copy).alias("mask")).agg(
            *[(sign * F.sum(c)).alias(n) for c, n in ((F.lit(1), "n"), ("good", "good"), ("toxic", "toxic"))])

    return (count(rows, COPY, 1).union(count(first, COPY, -1)).union(count(first, 0, 1))
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))


def _node(failing: tuple, passing: tuple) -> tuple:
    """A node of the diagram: its two branches and the weight of both. Leaves are only a weight."""
    return failing, passing, tuple(map(add, failing[-1], passing[-1]))


def diagram(counts: dict[int, Weight], n_filters: int, zero: Weight = (0, 0, 0), mask: int = 0, level: int = 0) -> tuple:
    """The diagram of masks' weights, with the lowest bit's filter on top."""
    if level == n_filters:
        return (counts.get(mask, zero),)
    return _node(*(diagram(counts, n_filters, zero, m, level + 1) for m in (mask | 1 << level, mask)))


def exchange(node: tuple, level: int) -> tuple:
    """The diagram with filters ``level`` and ``level + 1`` exchanged."""
    if level:
        return _node(exchange(node[0], level - 1), exchange(node[1], level - 1))
    (both, upper, _), (lower, neither, _), _ = node
    return _node(_node(both, lower), _node(upper, neither))


def exchanges(n: int) -> Iterator[int]:
    """Neighbours to exchange, one pair after another, to pass through all orders of ``n`` things.

    The last one wanders from end to end; whenever it arrives, the others take one step of theirs.
    """
    if n < 2:
        return
    to_left = True
    for other in [*exchanges(n - 1), None]:
        yield from reversed(range(n - 1)) if to_left else range(n - 1)
        if other is not None:
            yield other + to_left
        to_left = not to_left


def steps(node: tuple) -> Iterator[tuple[Weight, Weight]]:
    """What each level removes from, and leaves of, the documents that passed the levels above."""
    while len(node) > 1:
        yield node[0][-1], node[1][-1]
        node = node[1]


def orders(counts: dict[int, Weight], filters: str = FILTERS) -> Iterator[tuple[str, list[tuple[Weight, Weight]]]]:
    """Every order of the filters, with its steps."""
    node, order = diagram(counts, len(filters)), list(filters)
    yield filters, list(steps(node))
    for k in exchanges(len(filters)):
        node = exchange(node, k)
        order[k:k + 2] = order[k + 1], order[k]
        yield "".join(order), list(steps(node))


def _report(part: str, counts: dict[int, Weight]) -> Iterable[tuple]:
    found = list(orders(counts))
    failing, only, shapley = {}, {}, dict.fromkeys(FILTERS, 0)
    for order, path in found:
        failing[order[0]], only[order[-1]] = path[0][0][0], path[-1][0][0]
        for f, (removed, _) in zip(order, path):
            shapley[f] += removed[0]
    for order, path in found:
        for step, (f, (removed, kept)) in enumerate(zip(order, path), 1):
            yield part, order, step, kept[0], removed[0], failing[f] - removed[0], only[f], removed[1], removed[2], shapley[f]


REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _reports(batches: Batches) -> Batches:
    names = [c.split()[0] for c in REPORT.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
    for batch in batches:
        for part, masks in zip(*(batch.column(c).to_pylist() for c in ("part", "masks"))):
            rows = _report(part, {m["mask"]: (m["n"], m["good"], m["toxic"]) for m in masks})
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs`` (doc_id, text, lang), for every order of the filters.

    One row per part (lang; null is ''), order and step: documents kept after
    it and removed by it; ``redundant``, failing its filter but removed
    before; ``unique_fails``, failing no other filter; removed ones labelled
    good and toxic in ``labels`` (doc_id, quality, toxic); and ``shapley``,
    what its filter removes, summed over all orders. Null text is empty, and
    so a copy of other empty texts. A null doc_id is the smallest. Among rows
    that repeat doc_id and text, one is not a copy. A document labelled more
    than once is good or toxic if one of its labels says so. An empty table
    has no parts. Other columns are ignored.
    """
    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return parts.mapInArrow(_reports, REPORT)
