"""Near-duplicate groups against all pairs, on made-up texts."""

import random
import re

from netlens.llm.groups import components
from netlens.llm.near_duplicates import SIGNED, _between_groups, _sign, band_rows, most_different, near_duplicates


def brute(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    say = lambda n: [rng.choice("the of tree River stone é cloud and was".split()) + str(rng.randint(0, 9)) for _ in range(n)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two\n", "a a a a a", "a a a a"]
    for n in (3, 6, 12, 40, 200, 900):
        for _ in range(4):
            base = say(n)
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, n // 12))):
                    copy[rng.randrange(len(copy))] = "x" + str(rng.randint(0, 99))
                texts.append(" ".join(copy))
    texts.append("word " * 30_000)
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(texts)], "doc_id long, text string, component long, a long")
    for size in (2, 5):
        rows = sorted(near_duplicates(docs, size).collect())
        assert [(r.n_shingles, r.component_id) for r in rows] == brute(texts, size, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_lower_similarities_lose_no_links(spark):
    texts = []
    for k in range(300):  # made-up pairs that share 52 of 100 words
        shared = [f"s{k}x{i}" for i in range(52)]
        texts += [" ".join(shared + [f"{side}{k}x{i}" for i in range(24)]) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.component_id == r.doc_id // 2 * 2 for r in near_duplicates(docs, 1, 50).collect())
    assert (band_rows(80), most_different(80)) == (4, 119)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 400)
    links = [(names[i], names[i + 1]) for i in range(150)] + [(names[200], names[i]) for i in range(201, 399)]
    found = dict(components(spark.createDataFrame(links, "x long, y long").repartition(40)).collect())
    assert found == {**{n: min(names[:151]) for n in names[:151]}, **{n: min(names[200:399]) for n in names[200:399]}}


def test_tiles_of_a_bucket_find_the_same_pairs(spark):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(80)]
    texts = []
    for k in range(40):
        words = list(base)
        for at in rng.sample(range(80), rng.randrange(8)):
            words[at] = f"x{rng.randrange(1000)}"
        texts.append((k, " ".join(words)))
    signed = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(_sign(1), SIGNED)
    rows = signed.selectExpr("1L as band", "doc_id as node", "doc_id as component", "n_shingles", "parity", "sketch", "40L as members")
    found = [{(r.a, r.b) for r in _between_groups(rows, 80, most).collect()} for most in (7, 1000)]
    sets = {k: set(text.split()) for k, text in texts}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert found[0] == found[1] >= similar
