"""The corpus pipeline: every stage's decisions take effect, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_given_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, medium).cache()
        assert after.columns == docs.columns, name
        assert 0.8 * before.count() < after.count() < before.count(), name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, medium)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_odd_rows(spark, medium):
    # Made up for the test: nulls in every column, and repeated rows and doc_ids.
    text = "the of and with some plain words that make a line"
    rows = [(None, None, None), (1, text, "en"), (1, text, "en"), (1, "other text", None), (2, None, "en"), (3, text, "en"),
            (None, "unnamed words", "en"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, some, medium).count()
    kept = corpus_pipeline.distinct_documents(spark, docs.where("doc_id is null or text is null or lang = 'en'"), medium)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 0, 1, 2]


def test_leaking_documents_without_a_doc_id_go(spark, medium):
    passage = spark.read.parquet(f"{medium}/benchmark.parquet").first().text
    # Made up for the test: a passage in documents with and without a doc_id.
    rows = [(None, f"some words {passage} and more"), (None, "some other words"), (None, None), (1, passage), (2, "some words")]
    kept = corpus_pipeline.clean_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), medium).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "some other words"), (2, "some words")]
