"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.batches import (
    WordCache,
    encode_utf8,
    find_sorted,
    lengths_to_offsets,
    iter_text_slices,
)
from panelspark.llm.workers import WorkerSingleton

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = "^[ ,.]\n?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b',.!?;:*#$%&)"'))
_PROBE_TEXT = "It's  one, two... and\n three.com!? b*) \t élan, U.S.A.,x 3.14, don't.'s 中文 é. \u0301a ,.  "


class Encoder:
    """Encodes texts without adding special tokens.

    Most tokenizers never merge a word with the following space or punctuation. For those, texts are split at these
    boundaries and each distinct part is encoded once, which gives the same ids several times faster. If splitting
    changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's thread pool would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

        # Count visible bytes per token. In a byte-level vocabulary each character represents one byte,
        # and the two removed below represent a space and a line feed.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = (
            self.tokenizer.id_to_token(token) or ""
            for token in range(self.tokenizer.get_vocab_size())
        )
        self._ink = np.array(
            [
                len(token.removesuffix(suffix).replace("Ġ", "").replace("Ċ", ""))
                for token in tokens
            ]
        )

        self._cache = WordCache(self._encode_parts)
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_parts = self._encode_by_parts(probe).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a uint32 array of token ids for each text. Null or empty texts yield an empty array."""
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            encoded = (
                self._encode_by_parts(text_slice)
                if self._by_parts
                else self._encode_each(text_slice)
            )
            ids, offsets = encoded.values.to_numpy(), encoded.offsets.to_pylist()
            yield from (ids[start:stop] for start, stop in zip(offsets, offsets[1:]))

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's `doc_id` and the token ids of its `text`, with `end_id` appended."""
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), self.encode(batch["text"])
            ):
                yield doc_id, np.concatenate([ids, end_token])

    def _encode_by_parts(self, texts: pa.Array) -> pa.ListArray:
        utf8_texts = encode_utf8(texts)
        joined = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets(list(map(len, utf8_texts)))
        is_boundary = _word_boundary_mask(np.frombuffer(joined, np.uint8))
        is_boundary[text_offsets] = True
        part_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(joined)
        )
        parts = parts.dictionary_encode()
        encoded = self._cache(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(part_offsets, text_offsets)),
            encoded.values,
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(parts, _PLAIN_WORD_PATTERN)
        words = parts.filter(is_word)
        word_batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            self._encode_each(parts.filter(pc.invert(is_word))),
            *map(self._encode_words, word_batches),
        ]
        return pa.concat_arrays(encoded).take(pc.sort_indices(pc.sort_indices(is_word)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as one text for speed, then split the ids by word using visible byte counts."""
        utf8_words = encode_utf8(words)
        joined = b"".join(utf8_words)
        ids = self._encode_each(pa.array([joined], pa.string())).values
        word_ends = np.cumsum(np.frombuffer(joined, np.uint8) > 0x20)[
            np.cumsum(list(map(len, utf8_words))) - 1
        ]
        is_aligned, last_tokens = find_sorted(
            np.cumsum(self._ink[ids.to_numpy()]), word_ends
        )
        if not is_aligned.all() or last_tokens[-1] != len(ids) - 1:
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, last_tokens + 1), ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self.tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )


def token_column(offsets: np.ndarray, ids: np.ndarray, as_binary: bool) -> pa.Array:
    """Split `ids` at `offsets` into a list column, or a binary column of little-endian uint32 if `as_binary`."""
    ids = ids.astype("<u4", copy=False)
    if not as_binary:
        return pa.ListArray.from_arrays(offsets, ids.view("<i4"))
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def token_type(as_binary: bool) -> str:
    """Return the Spark type of `token_column`."""
    return "binary" if as_binary else "array<int>"


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> WorkerSingleton[Encoder]:
    """Create a per-worker encoder. The tokenizer file is read on the driver, so executors do not need a copy."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Return the number of tokens in a text, or 0 if it is null or empty."""
    encoder = shared_encoder(spark, tokenizer_file)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) for ids in encoder.get().encode(texts)], pa.int64())

    return count_tokens(text)


def _word_boundary_mask(utf8: np.ndarray) -> np.ndarray:
    """Mark the positions where a space follows a visible character or word-ending punctuation follows a letter."""
    previous, current = utf8[:-1], utf8[1:]
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    follows_visible[1:] |= (utf8[:-2] >= 0xC3) & (utf8[:-2] <= 0xDF)
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = (
        follows_visible & (current == ord(" "))
        | follows_letter & _IS_WORD_TERMINATOR[current]
    )
    return is_boundary
