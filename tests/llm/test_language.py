"""Tests for language identification: the forward algorithm against brute-force enumeration, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import jobs
from panelspark.llm.language import train_language_model
from panelspark.llm.segmentation import Lattice, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

PIECES = [b"a", b"b", b"\0", b"ab", b"ba", b"aa", b"abab", b"bbb"]
WORDS = [b"a", b"ababab", b"bbbbaab", b"aa\0aa"]
LETTERS = {"one": "aeiklmnt", "two": "aeibdgrz", "three": "αβγδεζ中文"}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefix_ids = [index for index, piece in enumerate(PIECES) if word.startswith(piece)]
    return (
        [
            [index, *rest]
            for index in prefix_ids
            for rest in enumerate_segmentations(word[len(PIECES[index]) :])
        ]
        if word
        else [[]]
    )


def train_model(spark, rows: list[tuple]):
    docs = with_conflicting_columns(table(spark, "lang string, text string", rows))
    return train_language_model(docs, jobs.vocabulary_path(jobs.PIECE_VOCABULARY))


def predict_languages(spark, model, texts: list) -> list:
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.identify(spark, "text"))
        .collect()
    ]


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(WORDS, Vocabulary(PIECES))
    frequencies = np.array([1, 2, 3, 4])
    likelihoods = np.exp(lattice.log_likelihoods(np.log(probabilities)))
    counts = lattice.expected_counts(np.log(probabilities), frequencies)
    for language, piece_probs in enumerate(probabilities.T):
        expected = Counter()
        for index, word in enumerate(WORDS):
            paths = [
                (path, math.prod(piece_probs[path]))
                for path in enumerate_segmentations(word)
            ]
            total = sum(path_prob for _, path_prob in paths)
            assert likelihoods[index, language] == pytest.approx(total)
            for path, path_prob in paths:
                for piece in path:
                    expected[piece] += frequencies[index] * path_prob / total
        assert counts[:, language] == pytest.approx(
            [expected[piece] for piece in range(len(PIECES))]
        )


def test_long_word_does_not_underflow():
    # With P("a") = 1/4 and P("aa") = 1/8, each extra "a" halves the likelihood, which tends to 2/3 * (1/2)**n.
    log_likelihoods = Lattice(
        [b"a" * 5_000], Vocabulary([b"a", b"aa"])
    ).log_likelihoods(np.log([[1 / 4], [1 / 8]]))
    assert log_likelihoods[0, 0] == pytest.approx(math.log(2 / 3) - 5_000 * math.log(2))


def test_predicts_language_for_unseen_and_edge_case_texts(spark):
    rows = [
        (lang, generate_prose(seed, 10, letters))
        for lang, letters in LETTERS.items()
        for seed in range(10)
    ]
    model = train_model(
        spark, [*rows, rows[0], (None, "no language"), ("mute", None), ("mute", "12 !")]
    )
    assert model.languages == ["one", "three", "two"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)

    mixed_text = (
        generate_prose(1, 50, LETTERS["one"])
        + " "
        + generate_prose(2, 5_000, LETTERS["two"])
    )
    texts = [
        *(generate_prose(99, 2, letters) for letters in LETTERS.values()),
        mixed_text,
        "kil" * 3_000,
        *EDGE_CASE_TEXTS,
    ]
    predictions = predict_languages(spark, model, texts)
    assert [pred.lang for pred in predictions[:5]] == [*LETTERS, "two", "one"]
    assert [pred == ("und", 0) for pred in predictions[5:]] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert all(0 <= pred.score <= 1 for pred in predictions)


def test_tie_resolves_to_first_language_alphabetically(spark):
    assert predict_languages(
        spark, train_model(spark, [("b", "same"), ("a", "same")]), ["same"]
    ) == [("a", 0.5)]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = train_model(spark, [])
    assert (
        predict_languages(spark, model, ["text"]) == [("und", 0)]
        and predict_languages(spark, model, []) == []
    )


def test_job_meets_accuracy_threshold_on_held_out_split(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents")
    rows = (
        jobs.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
