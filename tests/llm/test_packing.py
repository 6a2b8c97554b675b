"""Tests for sequence packing: split optimality against brute force and lossless round trips."""

import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelspark.llm import jobs
from panelspark.llm.packing import (
    SEQUENCES_PER_RANGE,
    SplitConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, table


def pack_and_collect(docs_df, config: SplitConfig, **options) -> list:
    pieces_df = pack_documents(
        docs_df, jobs.vocabulary_path(jobs.BYTE_TOKENIZER), 1, config, **options
    )
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=25)
)
def test_optimal_split_cost_matches_brute_force(segments):
    positions, penalties, min_costs = [0], [0], [0]
    for length, penalty in segments:
        end = positions[-1] + length
        min_costs.append(
            penalty
            + min(
                cost + 10 - (end - pos)
                for pos, cost in zip(positions, min_costs)
                if end - pos <= 10
            )
        )
        positions.append(end)
        penalties.append(penalty)
    splits = find_optimal_splits(positions, penalties, 10)
    paddings = [10 - (stop - start) for start, stop in zip(splits, splits[1:])]
    assert (splits[0], splits[-1]) == (0, positions[-1]) and min(paddings) >= 0
    assert (
        sum(paddings) + sum(penalties[positions.index(split)] for split in splits)
        == min_costs[-1]
    )


def test_packing_preserves_tokens_and_order_regardless_of_partitioning(
    spark, byte_tokenizer
):
    rows = [(i, generate_prose(i, 1 + i % 9)) for i in range(150)] + [
        (200 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(300, "word " * 20_000), (301, "Twice."), (301, "Twice.")]
    docs_df = documents(spark, [(None, "no id"), *rows[::-1]])
    pieces = pack_and_collect(docs_df, SplitConfig(window=64), block_tokens=1_000)

    encoded = [
        byte_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    expected = [
        (row[0], pos, token, len(ids))
        for row, ids in zip(rows, encoded)
        for pos, token in enumerate(ids)
    ]
    assert [
        (p.doc_id, p.start + i, t, p.doc_tokens)
        for p in pieces
        for i, t in enumerate(p.tokens)
    ] == expected
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(piece.tokens)
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        min(sequence_lengths) == 0
        and max(sequence_lengths) > SEQUENCES_PER_RANGE
        and max(sequence_lengths.values()) <= 64
    )
    assert (
        pack_and_collect(
            docs_df.repartition(4), SplitConfig(window=64), block_tokens=1_000
        )
        == pieces
    )


@pytest.mark.parametrize(("penalty", "lengths"), [(1, [7, 3, 4, 7]), (50, [7, 7, 7])])
def test_splits_at_sentence_only_when_padding_saved_exceeds_penalty(
    spark, penalty, lengths
):
    docs_df = documents(spark, [(i, "Go home. Sit down.") for i in range(3)])
    assert [
        piece.length
        for piece in pack_and_collect(
            docs_df, SplitConfig(window=11, sentence_penalty=penalty)
        )
    ] == lengths


def test_empty_input_returns_no_pieces(spark):
    assert pack_and_collect(documents(spark, []), SplitConfig()) == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 11, 1, [7]), (0, 0, 10, 2, [5, 6]), (1, 0, 12, 4, [1, 2, 3, 4])]
    pieces_df = table(
        spark,
        "sequence_id long, offset long, doc_id long, length long, tokens array<int>",
        rows,
    )
    assert sorted(assemble_sequences(pieces_df, pad_id=0, window=6).collect()) == [
        (0, 3, [10, 11], [0, 2], [5, 6, 7, 0, 0, 0]),
        (1, 4, [12], [0], [1, 2, 3, 4]),
    ]


def test_job_packs_sample_data_with_low_padding_overhead(
    spark, small_dir, byte_tokenizer
):
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: byte_tokenizer.encode(doc.text, add_special_tokens=False).ids + [1]
        for doc in docs
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_tokens)
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})
    )
