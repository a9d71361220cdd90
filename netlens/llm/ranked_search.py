"""Ranked search: the best documents for every item of a set, by products of dense tiles.

Items are few against the documents. Their terms form a compact vocabulary,
and each document is reduced to its counts of those terms. Tiles of items by
terms, holding the terms' weights, are multiplied with tiles of terms by
documents, holding each term's impact. Both are whole numbers in double
precision, and a tile is only so wide that its sums stay below 2^53: the
scores are exact, and equal scores are ties in every run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.arrays import pieces
from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]
#: No term has a larger impact on a document: counts raise it towards this limit.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53
ITEMS, DOCS, TERMS = 32, 2048, 4096


def _term_bytes() -> bytes:
    """Each byte as it stands in a term: letters in lower case, digits and all beyond ASCII; others become spaces."""
    return bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


_IN_TERM = _term_bytes()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in parts."""
    for piece in pieces(text.translate(_IN_TERM)):
        yield piece.split()


def _count(vocabulary):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""

    def count(batches: Batches) -> Batches:
        number = {t: k for k, t in enumerate(vocabulary.value)}
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column("text"):
                n, found = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    found.update(map(number.get, part))
                found.pop(None, None)
                sizes.append(n)
                held.append(np.fromiter(found, np.int32, len(found)).tobytes())
                times.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", "n", "held", "times"])

    return count


def _frequencies(size: int):
    """How many documents of a task hold each term."""

    def frequencies(batches: Batches) -> Batches:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch.column("held").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(df[held], pa.int64())], names=["term", "df"])

    return frequencies


class Tile(NamedTuple):
    """Some items, and the weights of some of their terms."""

    first: int
    column: np.ndarray  # the tile's column of each term in the vocabulary, or -1
    weights: np.ndarray  # items by columns


def tiles(items: list[np.ndarray], weights: np.ndarray) -> Iterator[list[Tile]]:
    """For every ``ITEMS`` items (their terms' numbers), tiles that hold all their terms; sums over one stay exact."""
    width = int(min(TERMS, EXACT // (MOST_IMPACT * max(1, int(weights.max(initial=1))))))
    for first in range(0, len(items), ITEMS):
        some = items[first:first + ITEMS]
        used = np.unique(np.concatenate(some))
        out = []
        for k in range(0, len(used), width):
            column = np.full(len(weights), -1, np.int32)
            column[used[k:k + width]] = np.arange(len(used[k:k + width]))
            table = np.zeros((len(some), len(used[k:k + width])))
            for row, held in zip(table, some):
                own = held[column[held] >= 0]
                row[column[own]] = weights[own]
            out.append(Tile(first, column, table))
        yield out


class Best:
    """The ``k`` highest scores of each item so far, of equal ones those with the smallest doc_id."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        #: What a document must reach to be among an item's best.
        self.floor = np.ones(n_items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(p) for p in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order, item = order[rank < self._k], item[rank < self._k]
        self.item, self.score, self.doc = item, score[order], doc[order]
        full = rank[rank < self._k] == self._k - 1
        self.floor[item[full]] = self.score[full]


def _multiply(search, k: int):
    """Each item's ``k`` best documents of a task."""

    def multiply(batches: Batches) -> Batches:
        ids, items, weights, n_docs, n_terms = search.value
        groups, best = list(tiles(items, weights)), Best(len(items), k)
        for batch in batches:
            for start in range(0, len(batch), DOCS):
                some = batch.slice(start, DOCS)
                docs, n = (some.column(c).to_numpy() for c in ("doc_id", "n"))
                held, times = some.column("held").to_pylist(), some.column("times").to_pylist()
                row = np.repeat(np.arange(len(docs)), [len(h) // 4 for h in held])
                term, tf = (np.frombuffer(b"".join(x), np.int32) for x in (held, times))
                length = 50 + 50 * n * n_docs // n_terms
                impact = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * length[row])
                found = [_search(group, row, term, impact, len(docs), k, best.floor) for group in groups]
                item, doc, score = (np.concatenate(x) for x in zip(*found))
                best.add(item, score, docs[doc])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.item]), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])

    return multiply


def _search(group: list[Tile], row, term, impact, n_docs: int, k: int, floor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, row and score of the documents of a block that can be among the items' ``k`` best."""
    scores = np.zeros((len(group[0].weights), n_docs), np.int64)
    for _, column, weights in group:
        at = column[term]
        own = at >= 0
        block = np.zeros((n_docs, weights.shape[1]))
        block[row[own], at[own]] = impact[own]
        scores += (weights @ block.T).astype(np.int64)
    first = group[0].first
    least = floor[first:first + len(scores)]
    if n_docs > k:
        least = np.maximum(least, np.partition(scores, n_docs - k, axis=1)[:, n_docs - k])
    item, doc = np.nonzero(scores >= least[:, None])
    return first + item, doc, scores[item, doc]


def search(docs: DataFrame, items: DataFrame, k: int = 50, group_bytes: int = 2 << 20) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score: highest scores first,
    equal ones by ascending doc_id; documents without any of an item's terms
    are left out. A term is a run of ASCII letters, digits and characters
    beyond ASCII; only A to Z are lower-cased. An item's repeated terms count
    once, and rows that share an item_id are one item. Null text has no
    terms, rows without an id take no part, and repeated documents are ranked
    one by one. Other columns are ignored.

    Items are searched in groups of about ``group_bytes`` of text, so what
    every task holds doesn't grow with their number; each group reads the
    documents once.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = -(-size // group_bytes) or 1
    found = None
    for group in range(groups):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        hits = _search_group(spark, docs, some, k)
        found = hits if found is None else found.union(hits)
    # Tasks find the same items' best: halves are merged by document first, so that no item's hits all meet at once.
    for keys in (["item_id", F.pmod("doc_id", F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def _search_group(spark, docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The hits of a bounded group of items, at least ``k`` for each that has so many."""
    by_item: dict[int, set[bytes]] = {}
    for item_id, text in zip(items.column("item_id").to_pylist(), items.column("text").to_pylist()):
        by_item.setdefault(item_id, set()).update(*terms(text))
    by_item = {i: held for i, held in by_item.items() if held}
    if not by_item:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    vocabulary = sorted(set().union(*by_item.values()))
    counted = stored(docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
                     .mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, held binary, times binary")
                     .where("n > 0"), "term-counts")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for r in counted.select("held").mapInArrow(_frequencies(len(vocabulary)), "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r.term] = r.df
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    number = {t: n for n, t in enumerate(vocabulary)}
    sets = [np.array(sorted(map(number.__getitem__, held)), np.int64) for held in by_item.values()]
    plan = spark.sparkContext.broadcast((np.array(list(by_item), np.int64), sets, weights, total.docs, total.terms))
    return counted.where(F.octet_length("held") > 0).mapInArrow(_multiply(plan, k), "item_id long, doc_id long, score long")
