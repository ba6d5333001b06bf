"""The corpus pipeline keeps clean documents and carries out each stage's decisions."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import no_documents, odd_documents


def test_stages_on_odd_rows(spark, small_dir):
    docs = odd_documents(spark)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language"](spark, docs, small_dir)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 6, 7, 9, 9]
    single = stages["near_duplicates"](spark, kept, small_dir)
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 1, 6, 7, 9, 9]
    clean = stages["decontamination"](spark, single, small_dir)
    redacted = stages["personal_data"](spark, clean, small_dir)
    assert redacted.columns == docs.columns and redacted.count() == 6
    assert redacted.filter(F.length("text") != F.col("n_chars")).count() == 0
    assert stages["packing"](spark, redacted, small_dir).select("doc_id").distinct().count() == 5


def test_documents_without_any_stated_language_stay(spark, small_dir):
    docs = odd_documents(spark)
    stage = dict(corpus_pipeline.STAGES)["language"]
    ids = lambda kept: sorted(r.doc_id or 0 for r in kept.collect())
    assert ids(stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), small_dir)) == ids(stage(spark, docs, small_dir))


def test_empty_corpus(spark, small_dir):
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0
        docs = no_documents(spark)
