"""Tests for solver convergence and the quality classifier's accuracy on held-out rows."""

import zlib

import numpy as np
import pytest

from panelspark.llm import jobs, quality
from panelspark.llm.quality import dual_coordinate_descent, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def generate_sample_text(seed: int) -> str:
    """Return prose for even seeds and synthetic low-quality text for odd seeds."""
    text = generate_prose(seed, 3 + seed % 11)
    low_quality_texts = {
        1: text.upper().replace(" ", "!! "),
        3: " ".join(word for word in text.split()[:5] for _ in range(12)),
    }
    return low_quality_texts.get(seed % 4, text)


def labels(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id long, quality int", rows))


def score_texts(spark, model, texts: list) -> list[float]:
    return [
        score
        for (score,) in documents(spark, enumerate(texts))
        .select(model.score(spark, "text"))
        .collect()
    ]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 12)) < 0.4
    scales = rng.normal(size=12)
    signs = np.where(feature_mask @ scales + rng.normal(size=80) > 0, 1.0, -1.0)
    features = np.column_stack([feature_mask * scales, np.ones(80)])

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(0, 1 - signs * (features @ weights)).sum()
        )

    solution = dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask],
        signs,
        scales,
        0.5,
        tolerance=1e-7,
    )
    assert all(
        compute_loss(solution) <= compute_loss(solution + delta) + 1e-6
        for delta in rng.normal(size=(2_000, 13)) * 0.01
    )


@pytest.mark.parametrize("shard_entries", [4 << 20, 5_000])
def test_model_classifies_unseen_texts_correctly(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(quality, "_ENTRIES_PER_SHARD", shard_entries)
    docs_df = documents(
        spark,
        [
            *((i, generate_sample_text(i)) for i in range(300)),
            (0, generate_sample_text(0)),
            (300, None),
            (None, "x"),
        ],
    )
    edge_case_labels = [(0, 1), (2, 0), (300, None), (None, 1), (999, 0), (4, 7)]
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(200)] + edge_case_labels)
    model = train_quality_model(docs_df, labels_df, max_examples=150)

    held_out_df = docs_df.filter("doc_id between 200 and 299")
    assert sorted(model.keep(held_out_df).collect()) == sorted(
        held_out_df.filter("doc_id % 2 = 0").collect()
    )
    scores = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, generate_prose(5_000, 8_000), "spam " * 100_000],
    )
    assert (
        scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores)
        and scores[-2] > 0.5 > scores[-1]
    )


@pytest.mark.parametrize(
    ("given", "side"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1), ([(1, 0), (1, 1)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, given, side):
    model = train_quality_model(documents(spark, [(1, "text")]), labels(spark, given))
    assert [
        np.sign(score - 0.5) for score in score_texts(spark, model, ["any", None])
    ] == [side] * 2


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        train_quality_model(docs_df, labels(spark, [(1, 1)])).keep(docs_df).count() == 0
    )


def test_job_meets_accuracy_targets_on_held_out_sample_data(spark, medium_dir):
    rows = (
        jobs.quality_scores(spark, medium_dir)
        .join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )
