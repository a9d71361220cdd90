"""The draw of importance resampling: chance decides in proportion to the weights."""

import random

import numpy as np

from netlens.llm.importance import resample


def test_documents_are_drawn_in_proportion_to_their_weights(spark):
    rng = random.Random(4)
    good, bad = ([f"{c}{k}" for k in range(40)] for c in "gb")
    texts = [(k, " ".join(rng.choice(good if rng.random() < rng.choice((.4, .5, .6)) else bad) for _ in range(30))) for k in range(8000)]
    texts += [(8000, None), (8001, "")]
    labels = [(k, int(sum(w[0] == "g" for w in t.split()) > 15)) for k, t in texts[:400]]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    rows = resample(docs, spark.createDataFrame(labels, "doc_id long, quality int"), temperature=1.0).orderBy("doc_id").toPandas()
    assert rows.log_weight.isna().to_numpy().nonzero()[0].tolist() == [8000, 8001] and not rows.kept[8000:].any()

    rows = rows[:8000]
    by_key, by_weight = (set(rows.nlargest(int(rows.kept.sum()), c).doc_id) for c in ("key", "log_weight"))
    assert set(rows.doc_id[rows.kept]) == by_key != by_weight
    assert rows.log_weight[rows.kept].mean() > rows.log_weight[~rows.kept].mean()

    # Of two documents of which one weighs three times as much, that one must win three draws in four.
    noise = (rows.key - rows.log_weight).to_numpy()
    for ratio in (1, 3, 9):
        won = np.mean(noise[::2] + np.log(ratio) > noise[1::2])
        assert abs(won - ratio / (ratio + 1)) < .03
