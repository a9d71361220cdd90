"""Nearest neighbours against all products, and held-out accuracy of importance resampling."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from netlens.llm.importance import resample
from netlens.llm.nearest import nearest
from netlens.llm.tables import read


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 12)).astype(np.float32).tolist()
    vectors[100:400] = [vectors[100]] * 300  # made-up copies, to have ties
    vectors[5:10] = [None, [0.0] * 12, [None] + [1.0] * 11, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11]
    vectors[20] = [1.0, 2.0]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    usable = [i for i in range(700) if i not in range(5, 10) and i != 20]
    table = np.array([vectors[i] for i in usable])
    want = []
    for q in usable:
        if q % 20 == 0:
            scores = (table * np.array(vectors[q])).sum(axis=1)
            best = sorted((-s, i) for s, i in zip(scores.tolist(), usable) if i != q)[:20]
            want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    for sizes in ((10_000, 10_000), (7, 90)):
        rows = sorted(map(tuple, nearest(docs, F.col("vec_id") % 20 == 0, 20, *sizes).collect()))
        assert [r[:3] for r in rows] == [w[:3] for w in want] and np.allclose([r[3] for r in rows], [w[3] for w in want], rtol=1e-12)
    assert nearest(docs.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_ties_of_plain_numbers_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(5)
    vectors = rng.choice([-1.0, 1.0], size=(400, 16))
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>").repartition(7)
    scores = vectors @ vectors.T
    want = [(q, k, i) for q in range(0, 400, 20) for k, i in enumerate(sorted(set(range(400)) - {q}, key=lambda i: (-scores[q, i], i))[:20], 1)]
    for sizes in ((10_000, 10_000), (7, 90)):
        assert sorted(tuple(r)[:3] for r in nearest(docs, F.col("vec_id") % 20 == 0, 20, *sizes).collect()) == want


def test_rows_that_share_a_vector_id(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (1, [0.0, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in sorted(nearest(docs, F.col("vec_id") == 0, 2).collect())] == [(0, 1, 1, 3.0), (0, 2, 1, 2.0)]


def test_resampling_keeps_good_documents_it_was_not_shown(spark, data_dir):
    docs, labels = (read(spark, os.path.join(data_dir, "sf0.1"), t) for t in ("documents", "labels"))
    shown = labels.where("doc_id % 2 = 0")
    rows = resample(docs, shown).join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in rows}
    assert n[1, True] > 0.98 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] > 0.95 * (n[0, False] + n.get((0, True), 0))


def test_resampling_odd_tables(spark):
    rng = random.Random(1)
    rows = [(0, None, 1), (1, "", 1), (2, " \n", 1)] + [(i, " ".join(rng.choice("abcdef") for _ in range(9)), 1) for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in resample(docs, none).collect()}
    assert len(found) == 60 and [i for i, k in found.items() if not k] == [0, 1, 2]
    assert resample(docs.limit(0), none).count() == 0
