"""Tests for the tokenizer wrapper, range partitioning by id and array expressions."""

from bisect import bisect_left
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from panelspark.llm import partitioning
from panelspark.llm.batches import WordCache, Words, iter_text_slices
from panelspark.llm.expressions import prefix_scan
from panelspark.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, vocabulary_path
from panelspark.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    table,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\u00a0\u2003.,'!sStaZé\u0301Σ9中😀", max_size=40
) | st.text(max_size=40)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request) -> Encoder:
    return Encoder(Path(vocabulary_path(request.param)).read_text(encoding="utf-8"))


def assert_matches_reference_encoding(encoder: Encoder, texts: list) -> None:
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_encoding(encoder, texts)


def test_edge_case_texts_match_reference_encoding(encoder):
    assert_matches_reference_encoding(
        encoder, [*EDGE_CASE_TEXTS, generate_prose(1, 50)]
    )


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_encoding(
        Encoder(tokenizer.to_str()), ["one, two.", *EDGE_CASE_TEXTS]
    )


def test_full_cache_resets_without_changing_results():
    cache_misses = []
    cache = WordCache(
        lambda missing: cache_misses.extend(missing.to_pylist())
        or pc.utf8_upper(missing),
        max_bytes=25,
    )
    results = [
        cache(pa.array(words)).to_pylist() for words in (["a", "b"], ["c", "b"], ["a"])
    ]
    assert results == [["A", "B"], ["C", "B"], ["A"]] and cache_misses == [
        "a",
        "b",
        "c",
        "a",
    ]


@pytest.mark.parametrize("next_byte", [b"a", b"\x80", b"\xff"])
def test_word_splitting_ignores_bytes_past_end_of_string(next_byte):
    offsets = pa.array([0, 5], pa.int32()).buffers()[1]
    texts = pa.StringArray.from_buffers(
        1, offsets, pa.py_buffer(b"w \n\t " + next_byte)
    )
    assert Words.of(texts).vocabulary.to_pylist() == ["w"]


def test_slices_preserve_text_boundaries_and_order():
    slices = [
        chunk.to_pylist()
        for chunk in iter_text_slices(
            pa.array(["aaaa", None, "b" * 30, "cc", "dd"]), max_bytes=8
        )
    ]
    assert len(slices) > 1 and sum(slices, []) == ["aaaa", "", "b" * 30, "cc", "dd"]


@pytest.mark.parametrize(
    "bounds", [[], [5], [-3, 0, 2**62, 2**62 + 1], list(range(0, 70, 10))]
)
def test_find_range_index_matches_bisect_left(spark, bounds):
    ids = [-(2**63), -3, 0, 1, 5, 60, 61, 2**62, 2**62 + 1, 2**63 - 1]
    rows = (
        table(spark, "doc_id long", zip(ids))
        .select(partitioning.find_range_index(F.col("doc_id"), bounds))
        .collect()
    )
    assert [index for (index,) in rows] == [
        bisect_left(bounds, doc_id) for doc_id in ids
    ]


def test_range_bounds_ignore_input_partitioning_and_widen_at_max_ranges(
    spark, monkeypatch
):
    texts_df = partitioning.select_id_and_text(
        documents(spark, [(i * i, "x" * 84) for i in range(4_000)]), "doc_id", "text"
    )
    bounds = partitioning.compute_range_bounds(texts_df, range_bytes=20_000)
    assert (
        14 < len(bounds) < 26
        and partitioning.compute_range_bounds(texts_df.repartition(5), 20_000) == bounds
    )
    monkeypatch.setattr(partitioning, "MAX_RANGES", 5)
    assert 2 < len(partitioning.compute_range_bounds(texts_df, 20_000)) < 8


def test_prefix_scan_carries_sum_and_max_across_blocks(spark):
    arrays = [
        [],
        [4],
        [i * 7 % 13 for i in range(128)],
        [i * i % 501 for i in range(400)],
    ]
    actual = table(spark, "x array<int>", zip(arrays))
    actual = actual.select(
        prefix_scan(F.col("x"), lambda a, b: a + b), prefix_scan(F.col("x"), F.greatest)
    ).collect()
    assert actual == [
        (list(accumulate(x, initial=0)), list(accumulate(x, max, initial=0)))
        for x in arrays
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_salted_and_broadcast_lookup_joins_preserve_skewed_key_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", broadcast_rows)
    skewed_df = table(
        spark,
        "key array<string>, n long",
        [*((["hot", None], n) for n in range(500)), (["cold"], 0)],
    )
    lookup_df = table(
        spark, "key array<string>, value int", [(["hot", None], 1), (["unused"], 2)]
    )
    joined_df = partitioning.join_lookup_table(
        skewed_df, lookup_df, "key", spread_by="n"
    )
    assert ("_salt" in get_executed_plan(joined_df)) == (broadcast_rows == 0)
    assert dict(joined_df.groupBy("value").count().collect()) == {1: 500, None: 1}
