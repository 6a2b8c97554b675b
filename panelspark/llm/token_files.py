"""Store a corpus as files of token ids, so that readers decompress only the requested documents.

Each task encodes one id range into one `seekable` file. Every task attempt writes to a unique file name, and Spark
commits a manifest of the successful attempts. Readers only use files in the manifest, so a lost executor
leaves at most an orphaned file behind.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.batches import lengths_to_offsets
from panelspark.llm.partitioning import (
    partition_and_sort_by_id,
    select_id_and_text,
    find_range_index,
)
from panelspark.llm.seekable import TokenFile, write_frames
from panelspark.llm.tokenizing import shared_encoder, token_column, token_type
from panelspark.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_file: int = 16 << 20,
    level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write the documents to a new `folder` in ascending id order.

    The folder must be accessible to executors through PyArrow: a shared mount, HDFS, S3 or GCS. A null or empty text is
    written as just `end_id`, and long texts are not split across frames. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id cannot be looked up and are dropped. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)
    uri = Folder(docs.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = (
            f"tokens-{first_batch['range'][0].as_py():05d}-{uuid.uuid4().hex[:12]}.zst"
        )
        id_bytes = (
            2
            if max(encoder.get().tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else 4
        )
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as sink:
            summary = write_frames(
                sink,
                encoder.get().documents(chain([first_batch], batches), end_id),
                id_bytes,
                level,
            )
        yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])

    sorted_docs = partition_and_sort_by_id(
        select_id_and_text(docs, id_col, text_col), text_bytes_per_file
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file (at most about `MAX_RANGES`) with its `shard`, id range and `start` token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{Folder(spark, folder).uri}/manifest"
    )
    window = Window.orderBy("first_id")
    start = F.sum("n_tokens").over(window) - F.col("n_tokens")
    return manifest.withColumns(
        {"shard": F.row_number().over(window) - 1, "start": start}
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    as_binary: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `tokens` and `start` (its token offset in the corpus), verifying checksums.

    If `requested_ids`, a single-column DataFrame, is given, only the files and frames containing those ids are read.
    Null, unknown and duplicate ids in it are ignored. For `as_binary`, see `token_column`.
    """
    uri = Folder(spark, folder).uri
    manifest = read_manifest(spark, folder)
    last_ids = sorted(last_id for (last_id,) in manifest.select("last_id").collect())
    if requested_ids is not None:
        doc_id = F.col("doc_id").cast("bigint")
        by_shard = requested_ids.toDF("doc_id").select(
            doc_id, find_range_index(doc_id, last_ids).alias("shard")
        )
        by_shard = by_shard.filter(F.col("shard") < len(last_ids)).groupBy("shard")
        manifest = manifest.join(
            by_shard.agg(F.collect_set("doc_id").alias("wanted")), "shard"
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as source:
                yield from _read_documents(
                    TokenFile(source), shard["start"], shard.get("wanted"), as_binary
                )

    schema = f"doc_id long, start long, tokens {token_type(as_binary)}"
    return manifest.repartitionById(max(len(last_ids), 1), "shard").mapInArrow(
        read_shards, schema
    )


def _read_documents(
    file: TokenFile, file_start: int, requested_ids: list[int] | None, as_binary: bool
) -> Iterator[pa.RecordBatch]:
    frames = (
        np.arange(len(file.doc_ids))
        if requested_ids is None
        else np.flatnonzero(np.isin(file.doc_ids, requested_ids))
    )
    for batch_frames in np.split(
        frames, np.flatnonzero(np.diff(file.starts[frames] // _TOKENS_PER_BATCH)) + 1
    ):
        if documents := [file.tokens(frame) for frame in batch_frames]:
            offsets = lengths_to_offsets([len(tokens) for tokens in documents])
            tokens = token_column(offsets, np.concatenate(documents), as_binary)
            starts = file_start + file.starts[batch_frames]
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids[batch_frames],
                    "start": starts,
                    "tokens": tokens,
                }
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which is unescaped and may use `s3a` or `s3n`."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
