"""Tests for weighted MinHash and near-duplicate clustering, checked against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from panelspark.llm import jobs, near_duplicates, shingle_weights
from panelspark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from panelspark.llm.shingle_weights import build_weighted_vectors
from panelspark.llm.weighted_minhash import WeightedMinHashSampler
from panelspark.llm.workers import WorkerSingleton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
)


def apply_random_edits(base: list[str], seed: int, num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base)), num_edits),
            generate_words(10**6 + seed, num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(base)]


def cluster_by_brute_force(rows: list[tuple]) -> dict[int, int]:
    tf_by_text = {}
    for text in {text or "" for _, text in rows}:
        words = text.lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        tf_by_text[text] = {
            shingle: 1 + math.log(count) for shingle, count in counts.items()
        }
    doc_frequency = Counter(shingle for tf in tf_by_text.values() for shingle in tf)
    n = len(tf_by_text)
    idf = {
        shingle: 1 + math.log((1 + n) / (1 + count)) / math.log(1 + n)
        for shingle, count in doc_frequency.items()
    }
    total_weight = {
        text: sum(weight * idf[shingle] for shingle, weight in tf.items())
        for text, tf in tf_by_text.items()
    }

    clusters = {
        text: {doc_id for doc_id, doc_text in rows if (doc_text or "") == text}
        for text in tf_by_text
    }
    for a, b in combinations(tf_by_text, 2):
        overlap = sum(
            min(tf_by_text[a][s], tf_by_text[b][s]) * idf[s]
            for s in tf_by_text[a].keys() & tf_by_text[b].keys()
        )
        if overlap / (total_weight[a] + total_weight[b] - overlap) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters = {
                text: merged if ids <= merged else ids for text, ids in clusters.items()
            }
    return {doc_id: min(clusters[text or ""]) for doc_id, text in rows}


@pytest.mark.parametrize("size", [5, 300, 5_000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=200, rows_per_band=5, seed=0)
    shingles = rng.integers(0, 2**64, size, np.uint64)
    left, right = rng.uniform(1, 8, (2, size))
    match_rate = np.mean(
        sampler.signature(shingles, left) == sampler.signature(shingles, right)
    )
    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.05
    )


@pytest.mark.parametrize("sizes", [[], [1], [5_000], [1, 8, 3, 1, 8, 200] * 50])
def test_shingle_counts_round_trip(sizes):
    rng, sizes, ids = (
        np.random.default_rng(0),
        np.array(sizes, np.int64),
        np.arange(len(sizes)),
    )
    doc_shingles = [np.sort(rng.integers(0, 2**64, size, np.uint64)) for size in sizes]
    shingles = np.concatenate([np.empty(0, np.uint64), *doc_shingles])
    counts = rng.integers(1, 2**40, sizes.sum())
    unpacked = shingle_weights._unpack_shingle_counts(
        shingle_weights._pack_shingle_counts(ids, ids, sizes, shingles, counts)
    )
    assert [array.tolist() for array in unpacked] == [
        shingles.tolist(),
        counts.tolist(),
        sizes.tolist(),
    ]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_bytes=20_000, tile_rows=4)]
)
def test_clusters_match_brute_force(spark, likeness):
    texts = [
        apply_random_edits(generate_words(1, 200), seed, seed % 7) for seed in range(60)
    ]
    edit_chain = [generate_words(2, 200)]
    for seed in range(100, 125):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    suffix_variants = [
        apply_random_edits(
            generate_words(3, 150) + generate_words(4 + seed % 2, 25), seed, 1
        )
        for seed in range(200, 230)
    ]
    long_texts = [
        apply_random_edits(generate_words(6, 30_000), seed, 50) for seed in (300, 301)
    ]
    repetitive_or_short = [
        generate_words(7, 6) * 20,
        generate_words(7, 6) * 19,
        generate_words(7, 6) * 9,
        ["Two", "Words"],
        ["two", "words"],
        ["two"],
    ]
    # Texts built only from shared fragments: many pairs fall just below the threshold, so pivots prune few candidates.
    composite_texts = [
        generate_words(8, 50)
        + generate_words(20 + i % 7, 2 + i % 7)
        + generate_words(30 + i % 11, 2 + i % 11)
        for i in range(77)
    ]
    texts = [
        *map(
            " ".join,
            texts
            + composite_texts
            + edit_chain
            + suffix_variants
            + long_texts
            + repetitive_or_short,
        ),
        *EDGE_CASE_TEXTS[:6],
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))

    actual = find_duplicate_clusters(
        documents(spark, [*rows, rows[0], (None, texts[0])]), likeness
    ).collect()
    assert dict(actual) == cluster_by_brute_force(rows) and len(actual) == len(rows)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    rows = [
        (i, " ".join(apply_random_edits(generate_words(1, 200), i, i % 3)))
        for i in range(1_500)
    ]
    assert (
        find_duplicate_clusters(documents(spark, rows)).filter("class_id = 0").count()
        == 1_500
    )
    assert sum(pair_counts) < 5 * 1_500


def test_text_shuffle_is_reused_across_both_passes(spark, small_dir, setting):
    setting("spark.sql.adaptive.enabled", "false")
    docs_df = jobs.read_table(spark, small_dir, "documents")
    selected_df = docs_df.selectExpr("doc_id", "n_chars AS bytes")
    plan = get_executed_plan(
        build_weighted_vectors(
            docs_df,
            selected_df,
            WorkerSingleton(spark, WeightedMinHashSampler, 2, 2, 0),
            5,
            0.8,
            100_000,
        )
    )
    assert plan.count("ReusedExchange") == 1 and "hashpartitioning" not in plan, plan


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    base = generate_words(1, 100)
    rows = [(3, " ".join(base))] * 2 + [
        (9, " ".join(apply_random_edits(base, 1, 1))),
        (5, None),
        (6, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id in (3, 5)").distinct().collect()
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    rows = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.near_duplicates(spark, small_dir).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(rows)
    assert 0 < sum(not row.keep for row in actual) < len(rows) / 3
