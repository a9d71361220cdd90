"""Removed passages against a count of every window, on made-up texts."""

import random
from collections import Counter

import pytest

from netlens.llm.suffix_dedup import remove_repeats
from netlens.llm.suffix_order import order


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    say = lambda n: " ".join(word() for _ in range(n))
    passages = [say(n) for n in (20, 30, 60, 90, 8)]
    texts = [None, "", "a", "x" * 700, "x" * 350 + "y" + "x" * 260, "ab " * 300]
    for _ in range(60):
        parts = [say(rng.randint(0, 40)) for _ in range(3)] + rng.sample(passages, rng.randint(0, 3))
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    for t in texts[10:20]:
        texts += [t, t[:150] + "Q" + t[150:], t[40:]]
    return texts


@pytest.mark.parametrize("limit", [100_000, 2])
@pytest.mark.parametrize("length", [40, 200])
def test_every_repeated_window_goes(spark, length, limit):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, at int, gram string")
    rows = sorted(remove_repeats(docs, length, limit).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute(texts, length)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_is_byte_order():
    rng = random.Random(5)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    strings += [b"a" * 90 + s for s in strings]
    assert [strings[i] for i in order(strings)] == sorted(strings)
    assert sorted(order(strings)) == list(range(len(strings)))
