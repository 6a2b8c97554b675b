"""Tests for seekable token files: lossless round trips, random access and corruption detection."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from panelspark.llm import jobs
from panelspark.llm.seekable import CorruptTokenFileError, TokenFile, write_frames
from panelspark.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, table

ROWS = [
    *((7 * i - 300, generate_prose(i, 4)) for i in range(200)),
    *((2_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (2**62, generate_prose(1, 8_000)),
    (5_000, "twice"),
    (5_000, "twice"),
    (5_000, "another"),
]


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int) -> bytes:
        self.bytes_read += size
        return super().read(size)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "token files"
    docs_df = documents(spark, [*ROWS[::-1], (None, "no id")]).repartition(3)
    write_token_files(
        docs_df,
        str(path),
        jobs.vocabulary_path(jobs.WORD_TOKENIZER),
        1,
        text_bytes_per_file=8_000,
    )
    return path


@pytest.fixture(scope="module")
def expected(word_tokenizer):
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in ROWS)
    tokens = [
        word_tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for _, text in sorted_rows
    ]
    return [
        (row[0], offset, ids)
        for row, offset, ids in zip(
            sorted_rows, accumulate(map(len, tokens), initial=0), tokens
        )
    ]


def make_small_file(id_bytes: int = 2) -> bytes:
    sink = io.BytesIO()
    write_frames(
        sink,
        [(i, np.arange(500) * (i + 1) ** (id_bytes - 1)) for i in range(100)],
        id_bytes,
        level=3,
    )
    return sink.getvalue()


def test_round_trip_preserves_tokens_and_offsets(spark, folder, expected):
    assert read_manifest(spark, str(folder)).count() > 2
    assert (
        sorted(map(tuple, read_token_files(spark, str(folder)).collect())) == expected
    )


def test_standard_zstd_decoder_reads_raw_token_ids(folder, expected):
    compressed = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, _, ids in expected for token in ids
    ]


def test_reads_requested_documents_and_ignores_files_from_failed_attempts(
    spark, folder, expected
):
    (folder / "tokens-00000-lost.zst").write_bytes(b"")
    requested_ids_df = table(
        spark, "x long", zip([-300, 400, 400, 5_000, 401, None, 2**63 - 1])
    )
    actual = sorted(
        map(tuple, read_token_files(spark, str(folder), requested_ids_df).collect())
    )
    assert actual == [row for row in expected if row[0] in (-300, 400, 5_000)]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_single_document_read_avoids_full_scan(id_bytes):
    content = make_small_file(id_bytes)
    source = CountingFile(content)
    assert (
        TokenFile(source).tokens(41).tolist()
        == (np.arange(500) * 42 ** (id_bytes - 1)).tolist()
    )
    assert source.bytes_read < len(content) / 15


def test_corruption_is_reported_for_affected_frame():
    # Deliberately corrupt the file's bytes.
    content = bytearray(make_small_file())
    content[200] ^= 1
    token_file = TokenFile(io.BytesIO(content))
    with pytest.raises(CorruptTokenFileError, match="document 0"):
        token_file.tokens(0)
    assert len(token_file.tokens(1)) == 500
    for corrupted in (content[:-1], b"", content[:-1_300] + b"\xff" + content[-1_299:]):
        with pytest.raises(CorruptTokenFileError):
            TokenFile(io.BytesIO(corrupted))


def test_empty_input_returns_no_documents(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        jobs.vocabulary_path(jobs.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_job_checksums_match_reference_tokenizer_on_sample_data(
    spark, small_dir, word_tokenizer
):
    offset, expected = 0, []
    for doc in (
        jobs.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = word_tokenizer.encode(doc.text, add_special_tokens=False).ids + [1]
        expected.append(
            (
                doc.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, small_dir).collect())) == expected
