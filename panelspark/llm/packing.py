"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream in id order. Dynamic programming splits it into windows at document
and sentence boundaries, minimising padding plus a penalty for each split inside a document. Each block of a few
million tokens is solved optimally and independently, at the cost of one partially filled sequence per block.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.batches import lengths_to_offsets, positions_within_runs
from panelspark.llm.partitioning import partition_and_sort_by_id, select_id_and_text
from panelspark.llm.tokenizing import shared_encoder, token_column, token_type

SEQUENCES_PER_RANGE = 1 << 32

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"
_SENTENCE_END_PATTERN = re.compile(r"[.!?…][\"'”’)\]]*$")
_UNAMBIGUOUS_END_PATTERN = re.compile(r"[\n。！？]$")
_FALLBACK_STRIDE = 16

Document = tuple[int, np.ndarray]


@dataclass(frozen=True)
class SplitConfig:
    """Allowed split points for sequences of at most `window` tokens, with penalties measured in padding tokens.

    Splitting is free at a document boundary and costs `sentence_penalty` at a sentence boundary. A span with neither
    boundary that exceeds `long_sentence` or `window` tokens may also be split every few tokens for `fragment_penalty`.
    """

    window: int = 2048
    sentence_penalty: int = 16
    fragment_penalty: int = 64
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: SplitConfig = SplitConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = 2 << 20,
    as_binary: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    A piece holds `length` `tokens` from position `start` of document `doc_id`, whose length including the trailing
    `eos_id` is `doc_tokens`. It is placed at `offset` in sequence `sequence_id`. Sequence ids increase in document
    order, with gaps between partitions so that no task depends on another's counts. For `as_binary`, see `token_column`.

    Null or empty text is encoded as just `eos_id`, and long text spans multiple sequences. Rows with duplicate ids are
    all packed, ordered by text. Rows with a null id cannot be ordered and are dropped. Ties between splits go to the
    later one. Other columns are ignored, and empty input returns no rows.
    """
    if config.window < 1:
        raise ValueError("a window must hold at least one token")
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)
    detector = _SentenceBoundaryDetector(Tokenizer.from_file(tokenizer_file), eos_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        next_sequence_id = first_batch["range"][0].as_py() * SEQUENCES_PER_RANGE
        for block in _iter_blocks(
            encoder.get().documents(chain([first_batch], batches), eos_id), block_tokens
        ):
            pieces = _pack_block(block, detector, config, as_binary)
            pieces["sequence_id"] += next_sequence_id
            next_sequence_id = pieces["sequence_id"][-1] + 1
            yield pa.record_batch(pieces)

    sorted_docs = partition_and_sort_by_id(
        select_id_and_text(docs, id_col, text_col), range_bytes=8 * block_tokens
    )
    return sorted_docs.mapInArrow(
        pack_partition, f"{_PIECES_SCHEMA}, tokens {token_type(as_binary)}"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into `tokens` for each `sequence_id`, along with the pieces' `doc_ids` and `offsets`.

    Sequences are padded to `window` with `pad_id`, unless `length` is a power of two and can be batched as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    padding = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(window - F.col("length"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.flatten("pieces.tokens"), F.array_repeat(F.lit(pad_id), padding)
        ).alias("tokens"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the splits among ascending `positions`, including both ends, that minimise padding plus penalties.

    Total padding is `window` times the number of windows, minus the constant token count. The cost of a split is
    therefore `window` plus its penalty plus the minimum cost within the preceding window. A monotonic queue provides
    this sliding-window minimum in constant time.
    """
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        best = queue[0]
        cost = best[0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))

    splits, node = [], queue[-1]
    while node:
        _, position, node = node
        splits.append(position)
    return splits[::-1]


class _SentenceBoundaryDetector:
    """Detects sentence boundaries in token ids: a line break, or terminal punctuation followed by whitespace."""

    def __init__(self, tokenizer: Tokenizer, eos_id: int) -> None:
        vocab_size = max(tokenizer.get_vocab_size(), eos_id + 1)
        token_texts = [tokenizer.decode([token]) for token in range(vocab_size)]
        self._certain = np.array(
            [bool(_UNAMBIGUOUS_END_PATTERN.search(text)) for text in token_texts]
        )
        self._closes = np.array(
            [
                bool(_SENTENCE_END_PATTERN.search(text.removesuffix("</w>")))
                for text in token_texts
            ]
        )
        has_leading_space = np.array([text[:1].isspace() for text in token_texts])
        self._opens = (
            has_leading_space
            if tokenizer.encode("a b").ids != tokenizer.encode("a  b").ids
            else np.ones(vocab_size, bool)
        )

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        prev_tokens, next_tokens = tokens[:-1], tokens[1:]
        return (
            np.flatnonzero(
                self._certain[prev_tokens]
                | self._closes[prev_tokens] & self._opens[next_tokens]
            )
            + 1
        )


def _iter_blocks(
    documents: Iterable[Document], block_tokens: int
) -> Iterator[list[Document]]:
    block, n_tokens = [], 0
    for document in documents:
        if n_tokens >= block_tokens:
            yield block
            block, n_tokens = [], 0
        block.append(document)
        n_tokens += len(document[1])
    yield block


def _pack_block(
    block: list[Document],
    detector: _SentenceBoundaryDetector,
    config: SplitConfig,
    as_binary: bool,
) -> dict:
    doc_ids, documents = zip(*block)
    tokens = np.concatenate(documents)
    doc_offsets = lengths_to_offsets([len(document) for document in documents])
    positions, penalties = _find_candidate_splits(doc_offsets, detector(tokens), config)
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), config.window)
    )

    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_offsets, splits)
    )
    return {
        "doc_id": np.array(doc_ids)[doc_indices],
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": sequence_indices,
        "offset": starts - splits[sequence_indices],
        "tokens": token_column(piece_offsets, tokens, as_binary),
    }


def _find_candidate_splits(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: SplitConfig
) -> tuple[np.ndarray, np.ndarray]:
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = config.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    stride = min(_FALLBACK_STRIDE, config.window)
    n_fallbacks = np.where(
        lengths > min(config.long_sentence, config.window), (lengths - 1) // stride, 0
    )
    penalties[
        np.repeat(boundaries[:-1], n_fallbacks)
        + (positions_within_runs(n_fallbacks) + 1) * stride
    ] = config.fragment_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
