"""Stages of the corpus pipeline on documents with missing and repeated ids. All texts are made up for the tests."""

import corpus_pipeline


def test_one_of_each_text_stays_whatever_its_id(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"}
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "a"), (None, "d"), (None, "e"), (None, "a"), (9, "f"), (8, "f")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    want = [(1, "a"), (2, "b"), (3, "c"), (8, "f"), (None, "d"), (None, "e")]
    assert sorted((r.text[0], r.doc_id) for r in found) == sorted((name, i) for i, name in want)
