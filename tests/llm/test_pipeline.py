"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm.jobs import read_table
from panelspark.llm.secrets import find_secret_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage_to_sample_data(spark, medium_dir, tmp_path):
    pieces_df = corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    docs_df = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    filtered_df, deduplicated_df, redacted_df, mixed_df = stage_dfs
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)

    retention_by_label = dict(
        labels_df.join(filtered_df, "doc_id", "left")
        .groupBy("quality")
        .agg(F.count("text") / F.count("*"))
        .collect()
    )
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.99
    assert (
        deduplicated_df.select("text").distinct().count()
        == deduplicated_df.count()
        < filtered_df.select("text").distinct().count()
    )

    has_secret = F.size(find_secret_spans("text")) > 0
    assert (
        deduplicated_df.filter(has_secret).count()
        == redacted_df.subtract(deduplicated_df).count()
        > 0
    )
    assert (
        redacted_df.filter(has_secret | (F.length("text") != F.col("n_chars"))).count()
        == 0
    )
    assert (
        mixed_df.subtract(redacted_df).count() == 0
        and 0.4 < mixed_df.count() / redacted_df.count() < 0.6
    )
    assert sorted(pieces_df.select("doc_id").distinct().collect()) == sorted(
        mixed_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_prose(1, 5_000)]], ids=["empty", "odd"]
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, small_dir, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        table(
            spark, SCHEMA, [*rows, *rows[:1], *((None, *row[1:]) for row in rows[:1])]
        )
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, small_dir)
        assert (
            result_df.dtypes == docs_df.dtypes
            and len(result_df.collect()) <= docs_df.count()
        )
    assert pack_stage(spark, docs_df, small_dir).select(
        "doc_id"
    ).distinct().count() == len(texts)
