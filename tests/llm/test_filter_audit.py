"""The report on filters against running them one after another in every order."""

import random
import re
from itertools import permutations

from netlens.llm.filter_audit import audit, exchanges

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(docs, labels):
    first, fails = {}, {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = WORD.findall(text)
        fails[i] = {f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first.setdefault(text, i) != i)) if bad}
    out = []
    for part in {p or "" for _, _, p in docs}:
        own = [i for i, _, p in docs if (p or "") == part]
        rows, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                shapley[f] += len(removed)
                rows.append([part, "".join(order), step, len(left), len(removed), sum(f in fails[i] for i in own) - len(removed),
                             sum(fails[i] == {f} for i in own), sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                             sum(labels.get(i, (0, 0))[1] == 1 for i in removed)])
        out += [(*r, shapley[r[1][r[2] - 1]]) for r in rows]
    return sorted(out)


def test_exchanges_pass_through_all_orders():
    order, seen = list("ABCDE"), {"ABCDE"}
    for k in exchanges(5):
        order[k:k + 2] = order[k + 1], order[k]
        assert "".join(order) not in seen
        seen.add("".join(order))
    assert len(seen) == 120


def test_equals_running_the_filters(spark):
    rng = random.Random(5)
    docs = [(0, None, "en"), (1, "", None), (2, "", ""), (3, "é " * 3_000_000, "de")]
    for i in range(4, 200):
        n = rng.choice([5, 99, 100, 130])
        words = [f"{rng.choice(['w', 'W', 'WW'])}{k if rng.random() < rng.choice([.7, 1]) else 0}" for k in range(n)]
        docs.append((i, rng.choice([" ", "\n", "\x0b"]).join(words) + rng.choice(["", " #"]), rng.choice(["en", "de", None])))
    docs += [(i + 500, docs[rng.randrange(4, 40)][1], "en") for i in range(60)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if i % 2}
    rows = audit(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, mask int"),
                 spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int")).collect()
    assert sorted(map(tuple, rows)) == _plain(docs, labels)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(docs.limit(0), labels).count() == 0
    last = audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.removed, last.kept) == (2, 1)
