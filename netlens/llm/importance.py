"""Choosing documents that read like good ones, by importance resampling.

Two generative models count hashed words and word pairs: one over documents
labelled good, one over the whole corpus. A document's weight is the mean log
ratio of the two over its n-grams. Adding Gumbel noise to log weights and
taking the k largest draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.arrays import LOWER, SPACE, Prefixes, mix, runs, utf8
from netlens.llm.tables import stored

Batches = Iterator[pa.RecordBatch]
BUCKETS = 1 << 15
#: White space, letters and digits (all of non-ASCII too), signs: a token is a run of one kind.
KIND = np.full(256, 2, np.uint8)
KIND[128:] = 1
KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
KIND[SPACE] = 0


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every token and every pair of neighbouring tokens.

    All pairs that repeat one word share a bucket: what they say about a
    text is the repetition.
    """
    kind = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    text = np.searchsorted(at, starts, "right") - 1
    token = Prefixes(LOWER[data]).spans(starts, ends)
    pair = np.where(token[1:] == token[:-1], np.uint64(0), mix(token[:-1] * np.uint64(31) + token[1:]))
    both = text[1:] == text[:-1]
    buckets = np.concatenate((token, pair[both])) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate((text, text[1:][both]))


def _count(good: np.ndarray):
    """How often each bucket occurs in all texts and in the good ones."""

    def count(batches: Batches) -> Batches:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            data, at = utf8(batch.column("text"))
            liked = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), good)
            for a, b in runs(at):
                bucket, text = ngrams(data[at[a]:at[b]], at[a:b + 1] - at[a])
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[liked[a:b][text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)], names=["bucket", "raw", "target"])

    return count


def _weigh(ratios: np.ndarray):
    """The mean log ratio of each text's n-grams; null without any."""

    def weigh(batches: Batches) -> Batches:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for a, b in runs(at):
                bucket, text = ngrams(data[at[a]:at[b]], at[a:b + 1] - at[a])
                n = np.bincount(text, minlength=b - a)
                mean = np.bincount(text, ratios[bucket], minlength=b - a) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(mean, mask=n == 0)], names=["doc_id", "log_weight"])

    return weigh


def _kth_largest(keys: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th largest value of the column key, by ever finer histograms."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        step = (high - low) / 1_000
        inside = keys.where(F.col("key").between(low, high))
        bins = inside.groupBy(F.least(F.lit(999), F.floor((F.col("key") - low) / step) if step > 0 else F.lit(0)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b.n:
                low, high = b.low, b.high
                break
            k -= b.n
        if low == high:
            return low
        if b.n <= few:
            return sorted((r.key for r in keys.where(F.col("key").between(low, high)).select("key").collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, labels: DataFrame, sample: int = 50_000, temperature: float = 0.01, seed: int = 0) -> DataFrame:
    """Which of ``docs`` (doc_id, text) a sample of good documents takes.

    ``labels`` has doc_id and quality (1 good, 0 bad). Up to ``sample`` of
    its rows, chosen by a hash of doc_id, fit the target model and the cut
    between good and bad weights; the raw model counts all of ``docs``. As
    many documents are drawn as have a weight above the cut. ``temperature``
    is the noise's scale in log weight: only documents near the cut are
    drawn by chance.

    Returns doc_id, log_weight, key (with noise) and kept. Documents without
    any token, null texts included, have null log_weight and are not kept.
    Without good labels, all others are kept. Equal keys stand or fall
    together; reruns agree. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    good = chosen.where("quality = 1").select("doc_id").toPandas().doc_id.to_numpy(np.int64)
    totals = docs.mapInArrow(_count(good), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.ones((BUCKETS, 2))
    for bucket, raw, target in totals.collect():
        counts[bucket] += raw, target
    raw, target = (counts / counts.sum(axis=0)).T
    ratios = np.log(target / raw) if len(good) else np.zeros(BUCKETS)

    weighed = stored(docs.mapInArrow(_weigh(ratios), "doc_id long, log_weight double")
                     .withColumn("key", F.col("log_weight") - temperature * F.log(-F.log(
                         (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))), "weights")
    cut = _best_cut(weighed.join(chosen, "doc_id").where("log_weight is not null").select("log_weight", "quality").toPandas())
    k = weighed.where(F.col("log_weight") >= cut).count()
    least = _kth_largest(weighed.where("key is not null"), k) if k else float("inf")
    return weighed.withColumn("kept", F.coalesce(F.col("key") >= least, F.lit(False)))


def _best_cut(known) -> float:
    """The weight that best divides good from bad: both kinds count alike, whatever their shares."""
    known = known.sort_values("log_weight")
    good = (known.quality == 1).to_numpy()
    if good.all() or not good.any():
        return float("-inf")
    lost = np.concatenate(([0], np.cumsum(good))) / good.sum()
    caught = np.concatenate(([0], np.cumsum(~good))) / (~good).sum()
    at = int(np.argmax(caught - lost))
    weights = known.log_weight.to_numpy()
    return float((weights[at - 1] + weights[min(at, len(weights) - 1)]) / 2) if at else float("-inf")
