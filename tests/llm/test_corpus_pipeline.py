"""The corpus pipeline stage by stage over a small table."""

import os

from corpus_pipeline import STAGES
from netlens.llm.tables import read, stored


def test_each_stage_passes_documents_on(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read(spark, root, "documents")
    columns = docs.columns
    for name, stage in STAGES:
        assert docs.columns == columns
        before, docs = docs.count(), stored(stage(spark, docs, root), "stage")
        assert 0 < docs.count() <= (3 * before if name == "source mix" else before)
    assert docs.where("n_tokens = 0 or text = ''").count() == 0


def test_stages_take_odd_rows_and_names(spark, data_dir):
    rows = [(i, f"{'some words that stand here only once '}{i} " * (i % 4) + "\ufffd é", "en", "ab"[i % 2], 9) for i in range(40)]
    rows += [(50, None, None, None, None), (51, "", "en", "a", 0), (None, "text without an id", "en", "a", 18), (3, rows[3][1], "en", "b", 9)]
    passage = "a passage that stands in two documents, é after é, " * 6
    rows += [(60, "begin ning \ufffd " + passage, "en", "a", 1), (61, "other start " + passage, "en", "b", 1)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, "
                                 "copies int, cut_id int, left_text int")
    for name, stage in STAGES:
        found = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert stage(spark, docs.limit(0), os.path.join(data_dir, "sf0.001")).count() == 0
        if name != "token ids":
            assert found.columns == docs.columns
        known = {r.doc_id: r.text for r in found.collect()}
        assert set(known) <= {r[0] for r in rows}
        if name == "repeated passages":
            assert known[60] == "begin ning \ufffd" and known[50] is None
