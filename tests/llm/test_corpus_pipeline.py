"""Stages of the document pipeline on odd, repeated and empty tables."""

import pytest

import corpus_pipeline
from vaultforge.llm.tables import stored

FILTERS = [stage for name, stage in corpus_pipeline.STAGES if name in ("language", "quality", "near_duplicates")]


@pytest.mark.parametrize("stage", FILTERS)
def test_filters_keep_the_columns_of_any_table(spark, odd_documents, stage):
    docs = odd_documents.withColumnsRenamed({"score": "found", "kept": "verdict", "region": "row"})
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    allowed = {tuple(r) for r in docs.drop("lang").collect()}
    assert {tuple(r) for r in kept.drop("lang").collect()} <= allowed
    assert stage(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, text), (1, text), (1, "another text under the same id"), (2, text + " end"), (None, text), (3, None), (3, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "made-up-documents")
    kept = [r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str)[:2] == [None, None] and len(kept) == 4
    assert "another text under the same id" in kept


def test_dropped_copies_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
