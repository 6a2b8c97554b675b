"""Tests for closed syncmer extraction, fingerprinting and positional matching."""

import re

import pytest
from pyspark.sql import functions as F

from panelspark.llm.syncmers import (
    extract_anchors,
    format_fingerprint,
    compute_fingerprints,
    jaccard_similarity,
    find_positional_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    table,
)


@pytest.mark.parametrize(("k", "s"), [(20, 5), (6, 2), (2, 1)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20), "a" * 40, "ab" * 30]
    encoded_texts = [(text or "").encode() for text in texts]
    substrings = {
        utf8[i : i + n]
        for utf8 in encoded_texts
        for i in range(len(utf8) + 1)
        for n in (k, s)
    }
    hashes = {
        bytes(substring): h
        for substring, h in table(spark, "x binary", zip(substrings))
        .select("x", F.hash("x"))
        .collect()
    }
    expected = []
    for doc_id, utf8 in enumerate(encoded_texts):
        for pos in range(max(len(utf8) - k, 0) + 1):
            smer_hashes = [
                hashes[utf8[pos + i : pos + i + s]] for i in range(k - s + 1)
            ]
            if pos == 0 or min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
                expected.append((doc_id, pos, hashes[utf8[pos : pos + k]], "extra"))
    anchors_df = extract_anchors(documents(spark, enumerate(texts)), k=k, s=s).select(
        "doc_id", "position", "hash", "`a.b`"
    )
    assert sorted(anchors_df.collect()) == expected


def test_anchor_gaps_are_bounded_in_long_text(spark):
    text = generate_prose(2, 8_000)
    positions = sorted(
        extract_anchors(documents(spark, [(1, text)])).toArrow()["position"].to_pylist()
    )
    assert max(b - a for a, b in zip(positions, [*positions[1:], len(text) - 20])) <= 15


def test_jaccard_similarity_reflects_text_overlap(spark):
    base = generate_prose(3, 60)
    unrelated = generate_prose(4, 60)
    prefix_length = 2 * len(base) // 3
    rows = [
        (0, base),
        (0, base),
        (1, base),
        (2, base[:prefix_length] + unrelated[: len(base) - prefix_length]),
        (3, unrelated),
        (None, None),
    ]
    fingerprints_df = compute_fingerprints(
        documents(spark, [*rows, (5, "")]), carry=["place"]
    )
    assert not re.search("Python|Arrow", get_executed_plan(fingerprints_df))
    base_fingerprint = (
        fingerprints_df.filter("doc_id = 0").select("fingerprint").scalar()
    )
    pairs_df = fingerprints_df.withColumn("first", base_fingerprint)
    result_df = pairs_df.select(
        "doc_id",
        jaccard_similarity(pairs_df["fingerprint"], pairs_df["first"]),
        format_fingerprint(pairs_df["fingerprint"]),
    )
    similarities, formatted = (
        {row[0]: row[column] for row in result_df.collect()} for column in (1, 2)
    )
    assert similarities == {
        0: 1,
        1: 1,
        2: pytest.approx(0.5, abs=0.07),
        3: 0,
        5: 0,
        None: 0,
    }
    assert (
        formatted[0] == formatted[1] != formatted[2]
        and formatted[None] == formatted[5] != ""
    )


def test_positional_match_reports_shift_and_span_of_moved_passage(spark):
    passage = generate_prose(5, 10)
    left_prefix = generate_prose(6, 3)
    right_prefix = generate_prose(7, 8)
    anchors_df = extract_anchors(
        documents(
            spark,
            [
                (1, left_prefix + passage + "x"),
                (2, right_prefix + passage),
                (3, generate_prose(8, 9)),
            ],
        )
    )
    pairs_df = table(
        spark, "left_id long, right_id long", [(1, 2), (1, 2), (1, 3), (None, 2)]
    )
    (match,) = find_positional_matches(anchors_df, pairs_df).collect()
    assert (match.left_id, match.right_id, match.shift) == (
        1,
        2,
        len(right_prefix) - len(left_prefix),
    )
    assert match.left_start == pytest.approx(len(left_prefix), abs=16)
    assert match.left_end == pytest.approx(len(left_prefix + passage), abs=16)


def test_skewed_document_id_uses_salted_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = generate_prose(9, 6)
    anchors_df = extract_anchors(
        documents(spark, [(shift, "#" * shift + passage) for shift in range(100)])
    )
    matches_df = find_positional_matches(
        anchors_df, spark.range(1, 120).selectExpr("id % 1 left_id", "id right_id")
    )
    assert re.search(r"Join \[left_id#\d+L, _salt", get_executed_plan(matches_df))
    assert sorted(matches_df.select("right_id", "shift").collect()) == [
        (shift, shift) for shift in range(1, 100)
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_fingerprints(documents(spark, [])).count() == 0
