"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation and grouping.

A document is the set of its shingles. In a SuperMinHash signature every
shingle takes the slots in an order of its own, and its k-th slot gets a value
between k and k+1. A slot keeps the smallest value offered. The values of one
shingle depend on each other, which lowers the estimate's variance against
independent hashes, and a document is done as soon as no slot is above the
next rank: two or three ranks for most texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.arrays import LOWER, Prefixes, mix, runs, utf8, words
from netlens.llm.groups import components
from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]
#: The first BANDED slots find candidates; all of them tell which candidates are worth comparing.
SLOTS = 512
BANDED = 128
#: Length of a set's parity bitmap.
BITS = 1024


def band_rows(percent: int) -> int:
    """Slots to a band, four at most, so that the bands miss a pair of this similarity once in ten million times or less."""
    for rows in (4, 3, 2, 1):
        if (1 - (percent / 100) ** rows) ** (BANDED // rows) <= 1e-7:
            return rows
    raise ValueError(f"similarities of {percent} % are too low to be found by {BANDED} slots")


def shingles(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, with their text numbers.

    A text of fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    data = LOWER[data]
    starts, ends, text = words(data, at)
    word = Prefixes(data).spans(starts, ends)
    n = np.bincount(text, minlength=len(at) - 1)
    first = np.concatenate(([0], np.cumsum(n)))
    hashed = np.zeros(len(word), np.uint64)
    for k in range(size):
        hashed[:len(word) - k] = mix(hashed[:len(word) - k] * np.uint64(31) + word[k:])
    keep = first[text + 1] - np.arange(len(word)) >= size
    few = np.flatnonzero((n > 0) & (n < size))
    for t in few:
        value = np.zeros(1, np.uint64)
        for w in word[first[t]:first[t + 1]]:
            value = mix(value * np.uint64(31) + w)
        hashed[first[t]], keep[first[t]] = mix(value + np.uint64(n[t]))[0], True
    hashed, text = hashed[keep], text[keep]
    order = np.argsort(hashed, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    hashed, text = hashed[order], text[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], text[new]


def _slot(shingle: np.ndarray, rank: int) -> np.ndarray:
    """The slot that each shingle takes at this rank: a permutation of all slots, chosen by the shingle's bits."""
    x = np.full(len(shingle), rank, np.uint64)
    for shift in (0, 14, 28):
        bits = shingle >> np.uint64(shift)
        x = (x * (bits | np.uint64(1)) + (bits >> np.uint64(7))) & np.uint64(SLOTS - 1)
        x ^= x >> np.uint64(3)
    return x.astype(np.int64)


def signatures(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One row of slots per text; each value is rank * 2^32 plus a 32-bit fraction."""
    out = np.full((texts, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    for rank in range(SLOTS):
        fraction = mix(shingle + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(32)
        np.minimum.at(flat, text * SLOTS + _slot(shingle, rank), fraction | np.uint64(rank << 32))
        unfinished = out.max(axis=1) >= np.uint64((rank + 1) << 32)
        left = unfinished[text]
        shingle, text = shingle[left], text[left]
        if not len(text):
            break
    return out


def sketch(slots: np.ndarray) -> np.ndarray:
    """Two bits of each slot, 32 slots to a 64-bit number."""
    bits = (slots & np.uint64(3)).reshape(len(slots), SLOTS // 32, 32) << (2 * np.arange(32, dtype=np.uint64))
    return np.bitwise_or.reduce(bits, axis=2)


def _ones(name: str, bits: str) -> str:
    """SQL for the number of ones in ``bits`` over both rows' lists ``name``, with d for where two numbers differ.

    A lambda keeps the join's compiled code small; sixteen terms written out are too long for the JVM to optimise.
    """
    return f"aggregate(zip_with({name}_1, {name}_2, (x, y) -> x ^ y), 0, (n, d) -> n + bit_count({bits}))"


def most_different(percent: int) -> int:
    """Slots in which the sketches of texts of this similarity differ at most, but for one pair in ten million.

    Two bits of a slot agree by the texts' similarity or, one time in four, by
    chance. At 80 % that is 85 % of the slots, with a standard deviation of 8.
    """
    differ = 0.75 * (1 - percent / 100)
    return math.ceil(SLOTS * differ + 5.2 * math.sqrt(SLOTS * differ * (1 - differ)))


def _may_be_similar(percent: int) -> Column:
    """Whether two sketches agree in as many slots as those of similar texts do."""
    return F.expr(_ones("sketch", f"(d | shiftright(d, 1)) & {0x5555555555555555}")) <= most_different(percent)


def parities(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, whether an odd number of its shingles falls on each of BITS bits, 64 to a number.

    Shingles that two texts share cancel out in the exclusive or of their
    bitmaps, so it has at most as many ones as shingles stand in only one.
    """
    bit = (shingle >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    odd = np.bincount(text * BITS + bit, minlength=texts * BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(texts, BITS // 64)


def _few_differ(percent: int) -> Column:
    """Whether parity bitmaps leave room for a similarity of ``percent``. This never rules out a similar pair."""
    return (100 + percent) * F.expr(_ones("parity", "d")) <= (100 - percent) * (F.col("n_shingles_1") + F.col("n_shingles_2"))


def _lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists of longs."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1).view(np.int64))


def _sign(size: int, percent: int = 80):
    """Set size, set fingerprint, band hashes, sketch and parity bitmap of each text."""
    rows = band_rows(percent)
    bands = BANDED // rows

    def sign(batches: Batches) -> Batches:
        for batch in batches:
            data, at = utf8(batch.column(1))
            for a, b in runs(at):
                own = at[a:b + 1] - at[a]
                shingle, text = shingles(data[at[a]:at[b]], own, size)
                n = np.bincount(text, minlength=b - a)
                sums = [np.zeros(b - a, np.uint64) for _ in range(2)]
                for k, total in enumerate(sums):
                    np.add.at(total, text, mix(shingle + np.uint64(k + 1)))
                flat = signatures(shingle, text, b - a)
                slots = flat[:, :bands * rows].reshape(b - a, bands, rows)
                band = np.arange(bands, dtype=np.uint64)[None, :].repeat(b - a, 0)
                for k in range(rows):
                    band = mix(band * np.uint64(31) + slots[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n, pa.int64()),
                     *(pa.array(x.view(np.int64)) for x in sums), _lists(band), _lists(sketch(flat)), _lists(parities(shingle, text, b - a))],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "sketch", "parity"])

    return sign


SIGNED = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch array<long>, parity array<long>"


def _confirm(size: int, percent: int):
    """Links among pairs: rows of one key follow the row with its own text."""

    def confirm(batches: Batches) -> Batches:
        own_id, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            data, at = utf8(batch.column("text"))
            pairs: list[tuple[int, int]] = []
            ids, others = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            for first, last in runs(at):
                shingle, text = shingles(data[at[first]:at[last]], at[first:last + 1] - at[first], size)
                cuts = np.searchsorted(text, np.arange(last - first + 1))
                for k in range(first, last):
                    one = shingle[cuts[k - first]:cuts[k - first + 1]]
                    if ids[k] == others[k]:
                        own_id, own = ids[k], one
                    elif own_id == ids[k]:
                        place = np.minimum(np.searchsorted(own, one), len(own) - 1)
                        both = int(np.count_nonzero(own[place] == one))
                        if 100 * both >= percent * (len(own) + len(one) - both):
                            pairs.append((ids[k], others[k]))
            table = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])

    return confirm


def linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int, split: int = 2_000) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The texts of all ``b`` pass by the text of their ``a``, which is held
    alone. An ``a`` with many partners is repeated once per ``split`` of them,
    so that its pairs spread over several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / split).cast("int").alias("parts"))
    heads = parts.join(texts.withColumnRenamed("doc_id", "a"), "a").select(
        "a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "text")
    rows = (pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts").cast("int"))
            .join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "b", "part", "text"))
    return (heads.union(rows).repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
            .mapInArrow(_confirm(size, percent), "a long, b long"))


def _across(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket but different groups that sizes, parities and sketches don't rule out."""
    names = ("component", "n_shingles", "sketch", "parity", "node")
    one = some.select("band", *(F.col(n).alias(f"{n}_1") for n in names))
    two = others.select("band", *(F.col(n).alias(f"{n}_2") for n in names))
    near = f"component_1 < component_2 and 100 * least(n_shingles_1, n_shingles_2) >= {percent} * greatest(n_shingles_1, n_shingles_2)"
    return (one.join(two, "band").where(near).where(_few_differ(percent)).where(_may_be_similar(percent))
            .selectExpr("least(node_1, node_2) as a", "greatest(node_1, node_2) as b").distinct())


def _compare(percent: int):
    """Pairs of one tile but different groups that sizes, parities and sketches don't rule out."""

    def compare(batches: Batches) -> Batches:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(n).to_numpy() for n in ("tile", "part", "component", "node", "n_shingles")]
                new += [batch.column(n).flatten().to_numpy().view(np.uint64).reshape(len(batch), -1) for n in ("parity", "sketch")]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][0] - 1))
            ends = np.append(starts[1:], len(held[0]))
            if batch is not None:  # the last tile may go on
                starts, ends = starts[:-1], ends[:-1]
            pairs = [np.zeros((0, 2), np.int64), *(_tile_pairs([x[a:b] for x in held[1:]], percent) for a, b in zip(starts, ends))]
            held = [x[ends[-1] if len(ends) else 0:] for x in held]
            table = np.sort(np.concatenate(pairs), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])

    return compare


def _tile_pairs(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs within a tile of one part of a bucket, or between its two parts."""
    part, component, node, n, parity, sketched = rows
    middle = int(np.searchsorted(part, part[-1]))
    found = [np.zeros((0, 2), np.int64)]
    for i in range(middle or len(part)):
        after = max(i + 1, middle)
        differ = np.bitwise_count(parity[after:] ^ parity[i]).sum(axis=1, dtype=np.int64)
        near = after + np.flatnonzero(
            (component[after:] != component[i]) & ((100 + percent) * differ <= (100 - percent) * (n[after:] + n[i]))
            & (100 * np.minimum(n[after:], n[i]) >= percent * np.maximum(n[after:], n[i])))
        if len(near):
            x = sketched[near] ^ sketched[i]
            slots = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1)
            near = near[slots <= most_different(percent)]
            found.append(np.column_stack((np.full(len(near), node[i]), node[near])))
    return np.concatenate(found)


def _between_groups(mixed: DataFrame, percent: int, most: int = 2_000) -> DataFrame:
    """Like _across, for all rows of each band's bucket with its number of ``members``.

    A bucket is cut into parts of about ``most`` rows, and each tile compares two of them.
    """
    rows = (mixed.withColumn("parts", F.ceil(F.col("members") / most))
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("tile", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))))
    return (rows.select("tile", "part", "component", "node", "n_shingles", "parity", "sketch")
            .repartition("tile").sortWithinPartitions("tile", "part").mapInArrow(_compare(percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more over ``size``-word shingles.

    ``docs`` has doc_id and text; A-Z are lower-cased, words end at ASCII
    white space. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (true for that one). Documents
    without words, null texts included, are linked with nothing. Rows that
    repeat a doc_id come back as often as they went in, as one document.
    Other columns are ignored.

    32 bands of 4 slots miss a pair at 0.8 with probability 5e-8. Lower
    similarities get more and shorter bands; those under 12 % are refused.
    Equal sets count once. In each band's bucket all members are first
    compared with one of them. Where a bucket still holds several groups, the
    others are compared with one member of the first group, with another one
    each time, as long as that links more than one text in a thousand. This
    keeps large groups that belong together from being paired member by
    member when, at last, all members of such buckets are compared across
    groups, in tiles of bounded size.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign(size, percent), SIGNED), "signatures")
    whole = ["n_shingles", "set_1", "set_2"]
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*whole)
                  .agg(F.min("doc_id").alias("first"), *(F.first(n).alias(n) for n in ("bands", "sketch", "parity"))), "sets")
    members = sets.select("first", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    buckets = stored(members.join(shared, "band").select("band", "a", F.col("first").alias("b")), "buckets")
    texts = stored(docs.join(buckets.select(F.col("b").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"]), "candidates")

    tried = stored(buckets.where("a <> b").select("a", "b").distinct(), "pairs")
    links = stored(linked(tried, texts, size, percent), "links")
    groups = components(links)

    rivals = buckets.select("band", F.col("b").alias("node")).join(
        sets.select(F.col("first").alias("node"), "n_shingles", "sketch", "parity"), "node")
    few = texts.count() / 1_000
    for wave in count():
        apart = stored(rivals.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "rivals")
        leads = apart.groupBy("band").agg(F.min(F.struct("component", F.xxhash64("node", F.lit(wave)), "node", "n_shingles", "sketch", "parity")).alias("lead"),
                                          F.max("component").alias("last"), F.count("*").alias("members")).where("lead.component <> last").select("band", "members", "lead.*")
        if wave and found <= few:
            break
        across = stored(_across(leads.select(*apart.columns), apart, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
        more = stored(linked(across, texts, size, percent), "links")
        tried, found = tried.union(across), more.count()
        if found:
            links = links.union(more)
            groups = components(links)
    mixed = apart.join(leads.select("band", "members"), "band")
    more = stored(linked(stored(_between_groups(mixed, percent).join(tried, ["a", "b"], "left_anti"), "pairs"), texts, size, percent), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    grouped = sets.join(groups.toDF("first", "component"), "first", "left").select(
        *whole, F.coalesce("component", "first").alias("component"))
    return signed.join(grouped, whole, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
