"""Rule counts, mixing, licence scans and shards against plain Python, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from netlens.llm.common_lines import judge, without_common_lines
from netlens.llm.hilbert_shards import curve, shard
from netlens.llm.license_scan import scan
from netlens.llm.source_mix import mix, whole_draws

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs(n=400):
    rng = random.Random(9)
    say = lambda k: " ".join(rng.choice("The a of river 12 é# $x stone,  tree &".split(" ")) + rng.choice(["", "", "s", "ed"]) for _ in range(k))
    rows = [(0, None, None), (1, "", "a"), (2, " \n\t ", "a"), (3, "ok " * 5000, "b"), (4, "x", None)]
    for i in range(5, n):
        lines = [say(rng.randint(0, 12)) for _ in range(rng.randint(1, 8))]
        if i % 3:
            lines.insert(0, f"Read more {i % 7}")
        if i % 5 == 0:
            lines += lines[:2]
        rows.append((i, "\n".join(lines), "abcdefg"[min(6, i % 13)]))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, n long, line int")


def test_rule_counts(spark):
    rows = made_up_docs()
    found = {r.doc_id: r for r in judge(table(spark, rows), least=10, share=0.2).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r.common_words == 3 * sum(x.startswith("Read more") for x in lines)
        assert r.kept == (not r.base_failed and not (r.common_words and len(words) - r.common_words < max(10, 0.3 * len(words))))
    texts = without_common_lines(table(spark, rows), least=10, share=0.2).where("text like '%Read more%'")
    assert texts.count() == 0
    assert judge(table(spark, rows).limit(0)).count() == 0


def test_footers_go_from_sources_of_any_size(spark):
    say = lambda i, k: " ".join(f"{w}{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i // 100]}" for w in "one two three four five six seven eight nine ten eleven twelve".split()[:k])
    footer = "Contact us by letter or by telephone on working days"
    rows = []
    for source, size in (("tiny", 5), ("small", 60), ("large", 600)):
        for i in range(size):  # a footer on each page, and every tenth page has little else
            rows.append((len(rows), say(i, 2 if i % 10 == 0 else 12) + "\n" + footer, source))
    copies = [(len(rows) + i, say(i if i > 2 else 0, 12), "copies") for i in range(20)]
    found = {r.doc_id: r for r in judge(table(spark, rows + copies)).collect()}
    assert all(found[i].common_words == 10 and found[i].kept == (len(text.split()) == 22) for i, text, _ in rows)
    assert all(found[i].common_words == 0 and found[i].kept for i, _, _ in copies)
    assert without_common_lines(table(spark, rows)).where("text like '%Contact%'").count() == 0


def test_mix_meets_targets(spark):
    rows = made_up_docs(900)
    for block in (1_000_000, 300):
        found = mix(table(spark, rows), block_words=block).collect()
        assert sorted(found) == sorted(mix(table(spark, rows).repartition(7), block_words=block).collect())
        draws = Counter(r.doc_id for r in whole_draws(mix(table(spark, rows), block_words=block)).collect() if 0 <= r.shard < 8)
        assert all(abs(draws[r.doc_id] * r.size - r.taken) <= r.size / 2 for r in found)
        size, taken, target = Counter(), Counter(), {}
        source = {r[0]: r[2] for r in rows}
        for r in found:
            assert r.size == len(WORD.findall(next(t for i, t, _ in rows if i == r.doc_id) or "")) and r.taken <= 3 * r.size
            assert len(r.shards) * r.size >= r.taken
            size[source[r.doc_id]] += r.size
            taken[source[r.doc_id]] += r.taken
            target[source[r.doc_id]] = r.target
        names = sorted(size, key=lambda s: (s is None, s or ""))
        weight = {s: k % 3 + 1 for k, s in enumerate(names)}
        left, want = sum(size.values()), {}
        while free := [s for s in names if s not in want]:
            level = left / sum(weight[s] for s in free)
            full = [s for s in free if level * weight[s] > 3 * size[s]]
            want.update({s: 3 * size[s] for s in full} if full else {s: level * weight[s] for s in free})
            left -= sum(3 * size[s] for s in full)
        assert all(abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 1 for s in names)
    assert mix(table(spark, rows).limit(0)).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = [None, "", "mit", "Under the MIT License. x Under the MIT\nLicense", "CC BY-NC-4 and cc  by nc", "apache license, version 2.0!",
             "under the mIt licenſe", "under the KMIT license", "éa under the mit license",
             "Permission is hereby given, free of charge, to any person obtaining a copy of this software and its associated documentation "
             "files, to deal in the software without restriction", "this software and associated things", "word " * 20_000 + "cc by nc"]
    rows = [r.asDict() for r in scan(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, at int")).orderBy("doc_id").collect()]
    pick = lambda *names: [tuple(r[n] for n in names) for r in rows]
    assert pick("n_base", "first_word", "last_word", "base_labels") == [
        (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (2, 0, 5, "mit"), (2, 0, 5, "cc-by-nc"), (1, 0, 0, "apache-2"),
        (0, None, None, ""), (0, None, None, ""), (1, 1, 1, "mit"), (0, None, None, ""), (0, None, None, ""), (1, 20_000, 20_000, "cc-by-nc")]
    assert [r["labels"] for r in rows][8:] == ["mit", "mit", "", "cc-by-nc"] and 0.6 < rows[9]["score"] < 1
    assert [r["n_words"] for r in rows][:6] == [0, 0, 1, 9, 8, 5]


def test_related_licences_are_told_apart(spark):
    creative = "This page is licensed under a Creative Commons {} International License."
    gnu = "This program is licensed under the GNU {}."
    terms = "Redistribute it under the terms of {} as published by the Free Software Foundation{}."
    texts = {
        creative.format("Attribution 4.0"): "cc-by",
        creative.format("Attribution-ShareAlike 4.0"): "cc-by-sa",
        creative.format("Attribution-Share Alike 4.0"): "cc-by-sa",
        creative.format("Attribution-NonCommercial 4.0"): "cc-by-nc",
        creative.format("Attribution-NonCommercial-ShareAlike 4.0"): "cc-by-nc",
        creative.format("Attribution-NoDerivatives 4.0"): "",
        gnu.format("General Public License version 2"): "gpl-2",
        gnu.format("General Public License, version 2, not version 3"): "gpl-2",
        gnu.format("General Public License version 2 or version 3"): "gpl-2,gpl-3",
        gnu.format("General Public License, version 3"): "gpl-3",
        gnu.format("General Public License (GPL) v3.0"): "gpl-3",
        gnu.format("Lesser General Public License version 3"): "lgpl",
        terms.format("the GNU General Public License", ", either version 2 of the License, or any later version"): "gpl-2",
        terms.format("the GNU General Public License", ", either version 3 of the License, or any later version"): "gpl-3",
        terms.format("version 3 of the GNU General Public License", ""): "gpl-3",
        terms.format("the GNU Lesser General Public License", ", either version 3 of the License, or any later version"): "lgpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "This Source Code Form is subject to the terms of the Common Public License, v. 1.0.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {list(texts)[r.doc_id]: r.labels for r in scan(docs).collect()} == texts


def test_licences_of_rows_with_repeated_and_missing_ids(spark):
    rows = [(1, "under the mit license"), (1, "nothing here at all"), (1, "under the mit license"), (None, "so cc by nc"), (None, "nothing"), (None, None)]
    found = scan(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "base_labels", "n_base").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, "mit", 1), (1, "", 0), (1, "mit", 1), (None, "cc-by-nc", 1), (None, "", 0), (None, "", 0)]))


def test_curve_goes_from_neighbour_to_neighbour():
    for dims, bits in ((2, 3), (3, 3), (3, 4)):
        places = curve(dims, bits)
        assert sorted(places) == list(range(1 << dims * bits))
        cells = sorted(range(len(places)), key=places.__getitem__)
        xs = [[c >> bits * d & (1 << bits) - 1 for d in range(dims)] for c in cells]
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(xs, xs[1:]))


def test_shards_are_equal_runs_of_the_curve(spark):
    docs = table(spark, made_up_docs(803))
    rows = shard(docs, {"by_source": F.col("source"), "by_size": F.length("text")}, 8).collect()
    slots, runs = defaultdict(list), defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        runs[r.shard].append(r.curve)
    assert len(slots) == 8 and {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(runs[k]) <= min(runs[k + 1]) for k in range(7))
    assert shard(docs.limit(0), {"by_source": F.col("source")}).count() == 0


def test_shards_of_rows_with_any_column_names(spark):
    names = ["total", "value", "base", "number", "spread", "curve", "row", "by_0", "n", "slot", "a.b"]
    rows = [(i if i % 9 else None, "abc"[i % 3], *range(i, i + len(names))) for i in range(90)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "source string", *(f"`{n}` long" for n in names)]))
    found = shard(docs, {"source": F.col("source"), "total": F.col("total")}, 4)
    kept = [n for n in names if n not in ("curve", "slot")]
    assert found.columns == ["doc_id", "source", *kept, "curve", "shard", "slot"]
    assert sorted(tuple(r[n] for n in kept) for r in found.collect()) == sorted(tuple(r[2 + names.index(n)] for n in kept) for r in rows)
