"""The pipeline keeps the columns of documents up to packing and passes on what each stage kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_rules_keep_a_column_named_like_their_verdict(spark, documents):
    docs = documents.withColumnRenamed("kept", "rejected_by")
    after = corpus_pipeline.pass_quality_rules(spark, docs, "")
    assert after.columns == docs.columns and after.count() > 0 and after.where("rejected_by <> 'x'").isEmpty() and after.where("rejected_by is null").isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, documents, no_documents):
    docs = documents.drop("kept", "stop")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents.drop("kept", "stop"), "").count() == 0, name
        after = stage(spark, docs, "")
        if name != "packing":
            assert after.columns == docs.columns
        docs = after.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert docs.selectExpr("count(*) = count(distinct sequence_id)").first()[0]
