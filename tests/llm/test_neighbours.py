"""Tests for cross-polytope LSH and nearest-neighbour search, checked against brute force."""

from functools import reduce

import numpy as np
import pytest

from panelspark.llm import jobs
from panelspark.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from panelspark.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.corpora import table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Validate scores, ranks and tie-breaking, then return the mean recall@k."""
    recalls = []
    for query_id in {row.query_id for row in results}:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [(row.rank, row.score) for row in ranked] == [
            (i + 1, scores[ranked[i].vec_id]) for i in range(k)
        ]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        recalls.append(len({row.vec_id for row in ranked} & set(expected_ids)) / k)
    return np.mean(recalls)


def test_fast_transform_matches_hadamard_matrix():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]]) / 2**0.5] * 4)
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("bits", [1, 4, 7])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(bits):
    tables = CrossPolytopeTables(6, tables=3, bits=bits, seed=0)
    vectors = np.random.default_rng(0).normal(size=(9, 6))
    probes = tables.probes(vectors, 1_000)
    assert (np.sort(probes.reshape(9, -1)) == np.arange(3 << bits)).all()
    assert (probes[:, :, :1] == tables.probes(vectors, 1)).all() and (
        probes[:, :, :2] == tables.probes(vectors, 2)
    ).all()


def test_recall_with_varying_norms_duplicate_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.01 * rng.normal(size=(500, 24))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        10,
        SearchSettings(6, 64, tile_rows=200),
    ).collect()
    assert len(results) == 150 * 10 and recall(results, vectors, 10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [-2.0]),
        (4, [0.0, 3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id != 2 and vec_id != 4"),
        20,
        SearchSettings(1, 1, recall=0.1),
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 1.0),
        (1, 2, 4, 0.0),
        (1, 3, 3, -2.0),
        (3, 1, 4, 0.0),
        (3, 2, 1, -2.0),
        (3, 3, 2, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 5
        ).count()
        == 0
    )


def test_job_meets_recall_target_on_sample_data(spark, large_dir):
    embeddings = (
        jobs.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    )
    results = jobs.embedding_neighbours(spark, large_dir).collect()
    assert {row.query_id for row in results} == set(range(0, len(embeddings), 20))
    assert recall(results, np.array([row.embedding for row in embeddings]), 20) >= 0.9
