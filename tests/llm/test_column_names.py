"""Columns of the input that share a name with one an operator adds or uses; all rows are made up."""

import pytest

import corpus_pipeline
from plantledger.llm import passages, quality_classifier

TEXT = "The river walks slowly past seven old houses, and nobody in the town knows who built the first of them or why it stands alone. "


@pytest.fixture
def crowded(spark):
    names = ["quality", "keep", "removed", "owner", "owned_runs", "row_key", "component_id", "text_key", "document_column_0"]
    rows = [(i, TEXT + f"House number {i * 7919} has a green door and a bell. " * (i + 1), *([f"own {i}"] * len(names))) for i in range(4)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


def test_pipeline_stages_keep_clashing_columns(spark, crowded, tmp_path):
    spark.createDataFrame([(1, "a question that no document holds at all")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, crowded, str(tmp_path))
        assert out.columns == crowded.columns, name
        assert all(set(tuple(r)[2:]) == {f"own {r.doc_id}"} for r in out.collect()), name


def test_operators_replace_columns_they_return(crowded):
    cut = passages.remove_repeats(crowded, "doc_id", "text", least_words=20)
    assert cut.columns.count("removed") == 1 and [r.owner for r in cut.orderBy("doc_id").collect()] == [f"own {i}" for i in range(4)]
    scored = quality_classifier.score_quality(crowded, "text")
    assert {type(r.keep) for r in scored.collect()} == {bool}
