"""Ranked search against a plain scoring of every pair of item and document."""

import math
import random
import re
from collections import Counter

from netlens.llm import ranked_search
from netlens.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(_terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def _texts(rng, n):
    words = ["Ab", "ab", "cd", "é9", "É9", "x_y", "1", "z-z", "ß", "long" * 30, "a b", "\u2003", "İ"]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    docs = list(enumerate(_texts(rng, 400), 1000)) + [(5, None), (6, ""), (7, "ab " * 5000)]
    docs += [(k, "cd ab 1") for k in range(200, 300)]  # copies, so that scores tie
    items = list(enumerate(_texts(rng, 40))) + [(90, None), (91, ""), (92, "word of no document")]
    frames = (spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(5),
              spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int"))
    want = _plain(docs, items, 20)
    assert sorted(map(tuple, search(*frames, k=20).collect())) == want
    assert sorted(map(tuple, search(*frames, k=20, group_bytes=500).collect())) == want


def test_narrow_tiles_give_the_same_scores(monkeypatch):
    import numpy as np

    weights = np.arange(1, 101)
    items = [np.array([3, 50, 99]), np.arange(100)]
    monkeypatch.setattr(ranked_search, "TERMS", 7)
    (group,) = ranked_search.tiles(items, weights)
    assert len(group) == 15 and sum(t.weights[1].sum() for t in group) == weights.sum()
    assert sum(t.weights[0].sum() for t in group) == weights[[3, 50, 99]].sum()


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "b")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(search(docs, items).collect())] == [(1, 1, 2), (1, 2, 1), (1, 3, 1)]
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
