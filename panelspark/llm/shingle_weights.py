"""Exact shingle document frequencies for a corpus, used to build each document's TF-IDF vector and LSH bands.

Documents are hash-partitioned by id into blocks. Each block's distinct shingles and counts are then shuffled by hash
range. Each range sums the counts and returns totals only for shingles that occur in multiple documents.
A hot shingle therefore costs one entry per block, and unique shingles, the vast majority, are shuffled only once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.llm.batches import (
    encode_utf8,
    find_sorted,
    lengths_to_offsets,
    iter_text_slices,
    value_counts,
)
from panelspark.llm.partitioning import MAX_RANGES
from panelspark.llm.weighted_minhash import (
    WeightedMinHashSampler,
    inverse_document_frequency,
    count_shingles,
)
from panelspark.llm.workers import WorkerSingleton

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "range": pa.int32(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)
_VECTORS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


def build_weighted_vectors(
    texts: DataFrame,
    selected_docs: DataFrame,
    sampler: WorkerSingleton[WeightedMinHashSampler],
    shingle_words: int,
    min_shared: float,
    block_bytes: int,
) -> DataFrame:
    """Build the `Vector` and LSH `bands` for `selected_docs` (`doc_id`, `bytes`) from `texts` (`doc_id`, `text`).

    A shingle that occurs `n` times in a document has weight `1 + log(n)` times its `inverse_document_frequency`.
    `shared` is the weight of the shingles that also occur in another selected document. `shared / total` is an upper
    bound on a document's similarity, so documents below `min_shared` are dropped before signatures are computed.
    """
    n_texts, n_bytes = selected_docs.agg(
        F.count("*"), F.sum(F.col("bytes") + 64)
    ).first()
    n_blocks = max(1, math.ceil((n_bytes or 0) / block_bytes))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")

    def iter_doc_shingles(
        docs: pa.Table, metadata: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        docs = (
            docs.filter(pc.is_in(docs["doc_id"], metadata["doc_id"]))
            .group_by(["doc_id", "text"])
            .aggregate([])
        )
        doc_ids = iter(docs["doc_id"].to_pylist())
        for text_slice in iter_text_slices(docs["text"].combine_chunks()):
            yield from (
                (next(doc_ids), *shingle_counts)
                for shingle_counts in count_shingles(text_slice, shingle_words)
            )

    def count_block_shingles(
        key: tuple, docs: pa.Table, metadata: pa.Table
    ) -> pa.Table:
        doc_shingles = [
            shingles for _, shingles, _ in iter_doc_shingles(docs, metadata)
        ]
        shingles, counts = value_counts(
            np.concatenate([np.empty(0, np.uint64), *doc_shingles])
        )
        ranges, sizes = value_counts((shingles >> 32) * n_blocks >> 32)
        return _pack_shingle_counts(
            np.full(len(ranges), key[0].as_py()), ranges, sizes, shingles, counts
        )

    def build_block_vectors(docs: pa.Table, metadata: pa.Table) -> pa.Table:
        shared_shingles, shared_freqs, _ = _unpack_shingle_counts(
            metadata.filter(pc.is_valid(metadata["range"])).sort_by("range")
        )
        rows = []
        for doc_id, shingles, term_freqs in iter_doc_shingles(docs, metadata):
            is_shared, indices = find_sorted(shared_shingles, shingles)
            doc_freqs = np.ones(len(shingles))
            doc_freqs[is_shared] = shared_freqs[indices]
            weights = (
                (1 + np.log(term_freqs))
                * inverse_document_frequency(doc_freqs, n_texts)
            ).astype(np.float32)
            total_weight = weights.sum(dtype=np.float64)
            shared_weight = weights[is_shared].sum(dtype=np.float64)
            if shared_weight >= min_shared * total_weight:
                vector = shingles[is_shared].tobytes(), weights[is_shared].tobytes()
                bands = sampler.get().band_keys(shingles, weights)
                rows.append(
                    dict(
                        zip(
                            _VECTORS_SCHEMA.names,
                            (doc_id, total_weight, shared_weight, *vector, bands),
                        )
                    )
                )
        return pa.Table.from_pylist(rows, _VECTORS_SCHEMA)

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(min(n_blocks, MAX_RANGES), partition_col).groupBy(
            partition_col
        )

    blocks = repartition_and_group(texts.select(block, "doc_id", "text"), "block")
    ids = selected_docs.select(block, "doc_id")
    partial_counts = blocks.cogroup(repartition_and_group(ids, "block")).applyInArrow(
        count_block_shingles, from_arrow_schema(_COUNTS_SCHEMA)
    )
    global_counts = repartition_and_group(partial_counts, "range").applyInArrow(
        _aggregate_document_frequencies, from_arrow_schema(_COUNTS_SCHEMA)
    )
    metadata = ids.unionByName(global_counts, allowMissingColumns=True)
    return blocks.cogroup(repartition_and_group(metadata, "block")).applyInArrow(
        build_block_vectors, from_arrow_schema(_VECTORS_SCHEMA)
    )


def _aggregate_document_frequencies(reports: pa.Table) -> pa.Table:
    """Sum one hash range's partial counts and return, per block, the totals of shingles found in multiple documents."""
    shingles, counts, sizes = _unpack_shingle_counts(reports)
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    is_shared = totals > 1
    sizes = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
    blocks, ranges = (
        reports[name].to_numpy()[sizes > 0] for name in ("block", "range")
    )
    return _pack_shingle_counts(
        blocks, ranges, sizes[sizes > 0], shingles[is_shared], totals[is_shared]
    )


def _pack_shingle_counts(
    blocks: np.ndarray,
    ranges: np.ndarray,
    sizes: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack each run of ascending shingles and their counts into one row. Runs must be contiguous and non-empty.

    Shingles are delta-encoded. Deltas and counts are small, so their byte planes compress well in the shuffle.
    """
    run_offsets = lengths_to_offsets(sizes)
    deltas = np.diff(shingles, prepend=np.uint64(0))
    deltas[run_offsets[:-1]] = shingles[run_offsets[:-1]]
    byte_offsets = pa.py_buffer((run_offsets * 8).astype(np.int32))
    planes = (
        pa.py_buffer(
            _transpose_byte_planes(values.astype("<u8"), sizes, into_planes=True)
        )
        for values in (deltas, counts)
    )
    columns = (
        pa.Array.from_buffers(pa.binary(), len(sizes), [None, byte_offsets, data])
        for data in planes
    )
    return pa.table(
        [blocks.astype(np.int32), ranges.astype(np.int32), *columns],
        schema=_COUNTS_SCHEMA,
    )


def _unpack_shingle_counts(
    packed: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode `_pack_shingle_counts` rows into concatenated shingles and counts, plus the size of each row."""
    sizes = pc.binary_length(packed["shingles"]).to_numpy().astype(np.int64) // 8
    deltas, counts = (
        _transpose_byte_planes(
            np.frombuffer(b"".join(encode_utf8(packed[name])), "<u8"),
            sizes,
            into_planes=False,
        )
        for name in ("shingles", "counts")
    )
    # A single cumulative sum spans all rows and wraps on overflow. Each row subtracts the sum of the preceding rows.
    prefix_sums = np.cumsum(deltas)
    starts = lengths_to_offsets(sizes)[:-1]
    return (
        prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], sizes),
        counts,
        sizes,
    )


def _transpose_byte_planes(
    values: np.ndarray, sizes: np.ndarray, into_planes: bool
) -> np.ndarray:
    """Transpose each run of 64-bit values into its eight byte planes, or back.

    Runs get shorter and more numerous as a corpus grows, so runs of equal size are transposed in one batch.
    """
    transposed = np.empty_like(values)
    starts = lengths_to_offsets(sizes)[:-1]
    for size in np.unique(sizes):
        indices = starts[sizes == size, None] + np.arange(size)
        runs = (
            values[indices]
            .view(np.uint8)
            .reshape((-1, size, 8) if into_planes else (-1, 8, size))
        )
        transposed[indices] = runs.swapaxes(1, 2).reshape(len(indices), -1).view("<u8")
    return transposed
