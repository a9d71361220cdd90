"""Removing passages that stand elsewhere too, by sorting the suffixes around sampled positions.

Every window of ``length`` bytes is represented by one position in it: the
smallest hash among its short grams. Equal windows choose the same position,
so a repeated window always shows as two positions with equal grams, and only
one position in about 75 bytes has to leave its document. Positions whose
surroundings are equal throughout need no comparison. Where they differ, the
bytes to the right and, reversed, to the left are sorted as suffixes, and the
common prefixes say how far each repeat reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.arrays import Prefixes, runs, utf8
from netlens.llm.suffix_order import common, order
from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]


def _reach(length: int) -> int:
    """Bytes before a position that a window it represents can begin."""
    return length - length // 4


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n, step = len(values) - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def sampled(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that represent the windows of ``length`` bytes inside each text, and their grams' hashes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = Prefixes(data).grams(length // 4)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    best = _smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), _reach(length) + 1)
    inside = np.ones(len(best), bool)
    for start, end in zip(at[:-1], at[1:]):
        inside[max(start, end - length + 1):end] = False
    chosen = np.zeros(len(data), bool)
    chosen[(best[inside] & low).astype(np.int64)] = True
    found = np.flatnonzero(chosen)
    return found, grams[found]


def _positions(length: int):
    reach = _reach(length)

    def find(batches: Batches) -> Batches:
        for batch in batches:
            data, at = utf8(batch.column(1))
            ids = batch.column(0)
            for first, last in runs(at):
                base = at[first]
                part, own = data[base:at[last]], at[first:last + 1] - base
                found, grams = sampled(part, own, length)
                text = np.searchsorted(own, found, "right") - 1
                place = found - own[text]
                left = np.minimum(place, reach)
                right = np.minimum(own[text + 1] - found, length)
                whole = part.tobytes()
                around = [xxhash.xxh3_64_intdigest(whole[a:b], c) for a, b, c in
                          zip((found - left).tolist(), (found + right).tolist(), left.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64)),
                     ids.take(pa.array(text + first)), pa.array(place.astype(np.int32)),
                     pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32))],
                    names=["gram", "around", "doc_id", "at", "left", "right"])

    return find


def _surroundings(batches: Batches) -> Batches:
    """The bytes before (reversed) and after the wanted positions of each text."""
    for batch in batches:
        out: dict[str, list] = {"gram": [], "around": [], "n": [], "before": [], "after": []}
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = text.as_buffer().to_pybytes()
            for w in wanted.as_py():
                at = w["at"]
                out["gram"].append(w["gram"])
                out["around"].append(w["around"])
                out["n"].append(w["n"])
                out["before"].append(data[at - w["left"]:at][::-1])
                out["after"].append(data[at:at + w["right"]])
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("gram", pa.int64()), ("around", pa.int64()), ("n", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]))


def farthest(these: list[bytes], those: list[bytes], length: int) -> list[int]:
    """How far each of ``these`` agrees with another whose counterpart in ``those`` makes up the rest of ``length``.

    Neighbours in suffix order share the longest prefixes; the runs of
    neighbours that share at least so many bytes nest. Each run is divided by
    what still lacks on the other side. Zero where there is no such other.
    """
    ranks = order(these)
    shared = [common(these[a], these[b]) for a, b in zip(ranks, ranks[1:])] + [-1]
    best = [0] * len(these)
    open_runs: list[tuple[int, int]] = []
    for k, depth in enumerate(shared):
        start = k
        while open_runs and open_runs[-1][1] > depth:
            start, deep = open_runs.pop()
            lacking = max(0, length - deep)
            seen: dict[bytes, int] = {}
            for i in ranks[start:k + 1]:
                rest = those[i][:lacking]
                if len(rest) == lacking:
                    other = seen.setdefault(rest, i)
                    if other != i:
                        best[i], best[other] = max(best[i], deep), max(best[other], deep)
        if not open_runs or open_runs[-1][1] < depth:
            open_runs.append((start, depth))
    return best


def _repeats(length: int):
    """How far the bytes around each position that is unlike all others still repeat, by gram."""

    def compare(batches: Batches) -> Batches:
        rows = chain.from_iterable(zip(*(batch.column(k).to_pylist() for k in range(5))) for batch in batches)
        found: list[tuple[int, int, int, int]] = []
        for gram, group in groupby(rows, itemgetter(0)):
            _, around, n, before, after = zip(*group)
            if len(n) == 2:
                backward, forward = common(*before), common(*after)
                reached = [(backward, forward) if backward + forward >= length else (0, 0)] * 2
            else:
                reached = list(zip(farthest(before, after, length), farthest(after, before, length)))
            found += [(gram, a, b, f) for a, k, (b, f) in zip(around, n, reached) if k == 1 and f]
            if len(found) > 50_000:
                yield _extents(found)
                found = []
        yield _extents(found)

    return compare


def _extents(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    table = np.array(rows, np.int64).reshape(-1, 4)
    return pa.RecordBatch.from_arrays([pa.array(table[:, k], pa.int64()) for k in range(4)], names=["gram", "around", "back", "ahead"])


def _windows(length: int):
    """A fingerprint of every window that holds each position."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            out: list[tuple[int, int, int, int, bytes]] = []
            for gram, around, n, before, after in zip(*(batch.column(k).to_pylist() for k in range(5))):
                whole = before[::-1] + after
                out += [(gram, around, n, len(before) - s, xxhash.xxh3_128_digest(whole[s:s + length]))
                        for s in range(min(len(before), len(whole) - length) + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], pa.int64() if k < 4 else pa.binary()) for k in range(5)],
                names=["gram", "around", "n", "back", "window"])

    return count


def _cut(batches: Batches) -> Batches:
    """Each text without its repeated spans."""
    for batch in batches:
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, reached, removed, n = [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > reached or not n:
                    kept.append(data[reached:start])
                    n += 1
                    reached = start
                removed += max(0, end - reached)
                reached = max(reached, end)
            kept.append(data[reached:])
            for k, v in zip(out, (len(data), removed, n, b"".join(kept))):
                out[k].append(v)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in out.items())],
            names=["doc_id", *out])


def remove_repeats(docs: DataFrame, length: int = 200, group_limit: int = 100_000) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (binary, the remaining bytes). Strings are judged on the input, in
    the same document or another, overlapping or not. Null text is empty;
    texts shorter than ``length`` stay as they are. Rows that repeat a
    doc_id with the same text are copies of each other; rows without a doc_id
    pass unchanged. Other columns are ignored.

    Up to ``group_limit`` different surroundings of one gram are sorted in one
    task; beyond it, all windows of that gram are counted by fingerprint,
    which finds the same repeats with any number of tasks.
    """
    docs = docs.select("doc_id", "text")
    unnamed, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    key = ["gram", "around"]
    at = stored(docs.mapInArrow(
        _positions(length), "gram long, around long, doc_id long, at int, left int, right int"), "positions")
    # Written first, so that the join is free to split a gram that very many positions share.
    again = stored(at.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    at = stored(at.join(again, "gram"), "repeated-positions")

    kinds = at.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "left", "right")).alias("one"))
    alike = kinds.where(f"n > 1 and one.left + one.right >= {length}").select(
        *key, F.col("one.left").cast("long").alias("back"), F.col("one.right").cast("long").alias("ahead"))
    unlike = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")

    def surroundings(grams: DataFrame) -> DataFrame:
        wanted = kinds.join(grams, "gram").groupBy("one.doc_id").agg(
            F.collect_list(F.struct("gram", "around", "n", "one.at", "one.left", "one.right")).alias("wanted"))
        return docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
            _surroundings, "gram long, around long, n long, before binary, after binary")

    partly = (surroundings(unlike.where(f"kinds <= {group_limit}")).repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(_repeats(length), "gram long, around long, back long, ahead long"))
    windows = surroundings(unlike.where(f"kinds > {group_limit}")).mapInArrow(
        _windows(length), "gram long, around long, n long, back long, window binary")
    same = ["gram", "back", "window"]
    crowded = (windows.join(windows.groupBy(*same).agg(F.sum("n").alias("all")).where("all > 1"), same).where("n = 1")
               .groupBy(*key).agg(F.max("back").alias("back"), (length - F.min("back")).alias("ahead")))
    partly = partly.unionByName(crowded)
    spans = (at.join(alike.unionByName(partly), key)
             .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("at") - F.col("back")).alias("start"),
                                                            (F.col("at") + F.col("ahead")).alias("end"))).alias("spans")))
    # Both joins with the texts see them alike, so that Spark shuffles them once.
    whole = unnamed.withColumn("spans", F.lit(None).cast("array<struct<start: long, end: long>>"))
    return docs.join(spans, "doc_id", "left").union(whole).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
