"""Tests for raking (iterative proportional fitting) against hand-computed tables, and sampling at the fitted rates."""

import pytest
from pyspark.sql import functions as F

from panelspark.llm import jobs
from panelspark.llm.mixing import Dimension, calibrate_mixture, lexical_topic
from panelspark.llm.tokenizing import token_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, n long"
UNIFORM_DIMENSIONS = [
    Dimension("source", "source", exponent=0),
    Dimension("lang", "lang", exponent=0),
]


def collect_rates(mixture) -> dict:
    return {tuple(cell.levels): cell.rate for cell in mixture.cells.collect()}


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    # The odds ratio is 4, so uniform marginals over 300 tokens give cell totals of 100, 50, 50 and 100.
    docs = table(
        spark,
        SCHEMA,
        [
            (1, "a", "x", 800),
            (2, "a", "y", 200),
            (3, None, "x", 100),
            (4, None, "y", 100),
        ],
    )
    expected = {
        ("a", "x"): 1 / 8,
        ("a", "y"): 1 / 4,
        (None, "x"): 1 / 2,
        (None, "y"): 1,
    }
    assert collect_rates(
        calibrate_mixture(docs, UNIFORM_DIMENSIONS, "n", budget=0.25, max_rate=2)
    ) == pytest.approx(expected, rel=1e-4)


def test_distributed_raking_matches_local_raking(spark):
    rows = [
        (1, "a", "x", 800),
        (2, "a", "y", 200),
        (3, None, "x", 100),
        (4, None, "y", 90),
        (5, "c", "y", None),
    ]
    dimensions = [
        Dimension("source", "source", {"a": 3, None: 1, "absent": 9}),
        Dimension("lang", "lang"),
    ]
    local, distributed = (
        calibrate_mixture(
            table(spark, SCHEMA, rows),
            dimensions,
            "n",
            tolerance=0.01,
            max_local_cells=limit,
        )
        for limit in (10, 0)
    )
    assert collect_rates(distributed) == pytest.approx(collect_rates(local))


def test_sample_matches_three_marginals_with_skewed_source(spark):
    docs = spark.range(60_000).selectExpr(
        "id doc_id",
        "if(id % 3 = 0, 0, id % 7) source",
        "id % 5 < 3 lang",
        "id % 11 % 4 topic",
        "id % 90 n",
    )
    shares = {"0": 0.4, "1": 0.3, "2": 0.2, "3": 0.1}
    mixture = calibrate_mixture(
        docs,
        [*UNIFORM_DIMENSIONS, Dimension("topic", "topic", shares)],
        "n",
        budget=0.3,
    )
    for level in mixture.marginals().collect():
        assert level.expected == pytest.approx(level.target, rel=1e-4)

    sample = mixture.sample(docs).toPandas()
    budget = 0.3 * 60_000 * 44.5
    for name, expected in {
        "source": [1 / 7] * 7,
        "lang": [0.5] * 2,
        "topic": list(shares.values()),
    }.items():
        assert list(sample.groupby(name)["n"].sum() / budget) == pytest.approx(
            expected, abs=0.012
        )
    assert set(mixture.sample(docs.repartition(5)).toPandas()["doc_id"]) == set(
        sample["doc_id"]
    )


@pytest.mark.parametrize(("max_rate", "small_rate"), [(1, 1), (100, 25)])
def test_small_level_is_fully_sampled_or_upsampled(spark, max_rate, small_rate):
    docs = with_conflicting_columns(
        table(spark, SCHEMA, [(1, "big", "x", 990), (2, "small", "x", 10)])
    )
    mixture = calibrate_mixture(docs, UNIFORM_DIMENSIONS[:1], "n", max_rate=max_rate)
    assert collect_rates(mixture) == pytest.approx(
        {("big",): 250 / 990, ("small",): small_rate}
    )
    assert (
        mixture.sample(docs).where("doc_id = 2").collect()
        == docs.where("doc_id = 2").collect() * small_rate
    )


def test_edge_case_rows_have_defined_sampling_rate(spark):
    rows = [
        (1, "a", "x", 10),
        (1, "a", "x", 10),
        (None, "a", "x", None),
        (3, "a", "x", -5),
        (4, "unwanted", "x", 20),
    ]
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    mixture = calibrate_mixture(docs, [Dimension("source", "source", {"a": 1})], "n")
    result_df = mixture.draw(
        docs.union(docs.limit(1).withColumn("source", F.lit("unseen")))
    )
    expected = [("a", 1, 1)] * 4 + [("unseen", 0, 0), ("unwanted", 0, 0)]
    assert sorted(result_df.select("source", "rate", "copies").collect()) == expected
    assert (
        calibrate_mixture(docs.limit(0), UNIFORM_DIMENSIONS, "n").sample(docs).count()
        == 0
    )


def test_raises_when_raking_does_not_converge(spark):
    docs = table(
        spark, SCHEMA, [(1, "a", "x", 800), (2, "a", "y", 200), (3, "b", "x", 100)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        calibrate_mixture(docs, UNIFORM_DIMENSIONS, "n", budget=0.1, max_sweeps=2)


def test_topics_and_token_counts_for_edge_case_texts(spark, byte_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "Volcano " * 30_000 + "harbour",
        "a volcano, the VOLCANO.",
    ]
    count_col = token_count(
        spark, F.col("text"), jobs.vocabulary_path(jobs.BYTE_TOKENIZER)
    )
    rows = (
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select(lexical_topic("text", 1_000), count_col)
        .collect()
    )
    topics, counts = zip(*rows)
    assert topics[:4] == (0, 0, 0, 0) and topics[-1] == topics[-2] != 0
    assert list(counts) == [
        len(byte_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_job_rates_yield_half_of_tokens_in_expectation(spark, small_dir):
    docs = jobs.source_mixture(spark, small_dir).toPandas()
    assert (
        len(docs)
        == docs["doc_id"].nunique()
        == jobs.read_table(spark, small_dir, "documents").count()
    )
    assert docs["rate"] @ docs["n_tokens"] == pytest.approx(
        docs["n_tokens"].sum() / 2, rel=0.05
    )
