"""Approximate maximum inner product search (MIPS) using cross-polytope LSH.

Row vectors are scaled into the unit ball and augmented with one coordinate that puts them on the unit sphere, reducing
MIPS to angular nearest neighbour search (Neyshabur and Srebro, 2015). Each row is shuffled to its bucket in every
table, and each query to the buckets it probes. Candidates in each bucket are ranked exactly on the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.llm.batches import positions_within_runs
from panelspark.llm.cross_polytope import CrossPolytopeTables
from panelspark.llm.partitioning import replicate_to_tiles, join_lookup_table
from panelspark.operators.joins import union_all
from panelspark.operators.ranking import top_k
from panelspark.sources.workspace import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_NEAREST_SCHEMA = "id long, nearest array<struct<distance:double,id:long>>"
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings: `tables` hash tables with about `bucket_rows` rows per bucket.

    Buckets larger than `tile_rows` are split, never truncated. The number of probes per table is tuned to reach
    `recall` against brute force on a hash-based sample of `trial_queries` queries. Every row is indexed and every
    query is answered regardless of the sample.
    """

    tables: int = 12
    bucket_rows: int = 256
    tile_rows: int = 2048
    recall: float = 0.96
    trial_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product (or all, if fewer), excluding the query's own id.

    The result has `query_id`, a 1-based `rank`, `vec_id` and a double-precision `score`; ties go to the smaller id.
    Vectors that are null, empty or all zero, contain a null or non-finite component, or have a null id are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other
    columns are ignored. Empty input produces no rows.
    """
    queries = materialize(_select_valid_vectors(queries, id_col, vector_col))
    # Among identical vectors, only the k + 1 with the smallest ids can ever be returned.
    rows = materialize(
        top_k(
            _select_valid_vectors(rows, id_col, vector_col), ["vector"], ["id"], k + 1
        ).drop("rank")
    )
    dimension = rows.union(queries).agg(F.max(F.size("vector"))).first()[0]
    n_rows, max_norm = rows.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), F.hypot))
    ).first()
    results = [rows.sparkSession.createDataFrame([], _RESULT_SCHEMA)]
    if not n_rows or queries.isEmpty():
        return results[0]

    hash_bits = max(1, round(math.log2(n_rows / settings.bucket_rows)))
    index = _LSHIndex(
        CrossPolytopeTables(dimension + 1, settings.tables, hash_bits, settings.seed),
        dimension,
        max_norm,
    )
    probes = _estimate_probe_count(rows, queries, index, k, settings)
    bucketed_rows = rows.withColumn(
        "bucket", F.explode(index.buckets("vector", probes=None))
    )
    while not queries.isEmpty():
        bucketed_queries = queries.withColumn(
            "bucket", F.explode(index.buckets("vector", probes))
        )
        neighbours = materialize(
            _search_buckets(bucketed_rows, bucketed_queries, dimension, k, settings)
        )
        if probes < index.tables.buckets:
            neighbours = neighbours.filter(F.size("nearest") == k)
        results.append(_rank_neighbours(neighbours))
        if probes >= index.tables.buckets:
            break
        # Retry queries in sparse regions with more probes until they have k neighbours or have probed every bucket.
        queries = materialize(queries.join(neighbours, "id", "left_anti"))
        probes = probes * 4
    return union_all(results)


@dataclass(frozen=True)
class _LSHIndex:
    """Hash tables for vectors with at most `dimension` components. Indexed rows have an L2 norm of at most `radius`."""

    tables: CrossPolytopeTables
    dimension: int
    radius: float

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self.tables.probes(np.column_stack([scaled, extra_coordinate]), 1)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        return self.tables.probes(
            vectors / np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True), n_probes
        )

    def buckets(self, vector_col: str, probes: int | None) -> Column:
        """Return the buckets to probe for a query or, if `probes` is None, the buckets that store a row."""

        def hash_batch(vectors: pa.Array) -> np.ndarray:
            matrix = _to_matrix(vectors, self.dimension)
            return (
                self.probes(matrix, probes) if probes else self.homes(matrix)
            ).reshape(len(matrix), -1)

        @F.arrow_udf("array<bigint>")
        def hash_buckets(vectors: pa.Array) -> pa.Array:
            starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
            bucket_ids = np.concatenate(
                [
                    hash_batch(vectors[start : start + _VECTOR_BATCH_SIZE])
                    for start in starts
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
            )

        return hash_buckets(vector_col)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        *alias_columns(id=F.col(id_col).cast("bigint"), vector=vector_col)
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _estimate_probe_count(
    rows: DataFrame,
    queries: DataFrame,
    index: _LSHIndex,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the number of probes per table needed to reach the target recall on a sample of queries."""
    sample = (
        queries.orderBy(F.xxhash64("id"), "id").limit(settings.trial_queries).toArrow()
    )
    sample_ids = sample["id"].to_numpy()
    sample_vectors = _to_matrix(sample["vector"].combine_chunks(), index.dimension)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], index.dimension)
            query_idx, row_idx, scores = _top_k_by_inner_product(
                sample_ids, sample_vectors, ids, vectors, k
            )
            yield pa.record_batch(
                {"query": query_idx, "id": ids[row_idx], "score": scores}
            )

    candidates = rows.mapInArrow(
        search_brute_force, "query long, id long, score double"
    )
    ground_truth = (
        F.broadcast(top_k(candidates, ["query"], [F.desc("score"), "id"], k))
        .join(rows, "id")
        .toArrow()
    )
    query_idx = ground_truth["query"].to_numpy()
    true_buckets = index.homes(
        _to_matrix(ground_truth["vector"].combine_chunks(), index.dimension)
    )
    n_probes = 1
    while len(query_idx):
        hits = (index.probes(sample_vectors, n_probes)[query_idx] == true_buckets).any(
            axis=1
        )
        recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall[-1] >= min(settings.recall, 1):
            return int(np.searchsorted(recall, settings.recall)) + 1
        n_probes *= 2
    return n_probes


def _search_buckets(
    bucketed_rows: DataFrame,
    bucketed_queries: DataFrame,
    dimension: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return up to `k` `nearest` rows for each query `id` from the buckets it probes."""

    def rank_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        row_ids = rows["id"].to_numpy()
        query_vectors, row_vectors = (
            _to_matrix(side["vector"].combine_chunks(), dimension)
            for side in (queries, rows)
        )
        query_idx, row_idx, scores = _top_k_by_inner_product(
            query_ids, query_vectors, row_ids, row_vectors, k
        )
        hits = pa.StructArray.from_arrays(
            [-scores, row_ids[row_idx]], ["distance", "id"]
        )
        nearest = pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(query_ids) + 1)), hits
        )
        return pa.table({"id": query_ids, "nearest": nearest})

    bucket_entries = bucketed_rows.select("bucket", F.lit(True).alias("stored")).union(
        bucketed_queries.select("bucket", F.lit(False))
    )
    bucket_sizes = bucket_entries.groupBy("bucket").agg(
        *alias_columns(rows=F.count_if("stored"), queries=F.count_if(~F.col("stored")))
    )
    skewed_buckets = materialize(
        bucket_sizes.filter(F.greatest("rows", "queries") > settings.tile_rows)
    )
    axes = [
        (
            f"{side}_chunk",
            F.greatest(F.ceil(F.col(side) / settings.tile_rows), F.lit(1)),
        )
        for side in ("rows", "queries")
    ]
    row_tiles, query_tiles = (
        replicate_to_tiles(
            join_lookup_table(side, skewed_buckets, "bucket", spread_by="id"),
            F.col("id"),
            *axis_order,
        ).groupBy("bucket", *dict(axes))
        for side, axis_order in ((bucketed_rows, axes), (bucketed_queries, axes[::-1]))
    )
    tile_results = row_tiles.cogroup(query_tiles).applyInArrow(
        rank_tile, _NEAREST_SCHEMA
    )

    # A query matches a row at most once per table, so the top k distinct rows are among the first k * tables.
    top_candidates = F.slice(
        F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k * settings.tables
    )
    return tile_results.groupBy("id").agg(
        F.slice(F.array_distinct(top_candidates), 1, k).alias("nearest")
    )


def _rank_neighbours(neighbours: DataFrame) -> DataFrame:
    hits = neighbours.select(
        F.col("id").alias("query_id"), F.posexplode("nearest").alias("place", "hit")
    )
    return hits.select(
        "query_id",
        *alias_columns(
            rank=F.col("place") + 1, vec_id="hit.id", score=0.0 - F.col("hit.distance")
        ),
    )


def _top_k_by_inner_product(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and inner products for each query's top `k` rows, sorted by query and rank.

    Matrix multiplication rounds differently across tiles, so it is only used to select candidates. These are rescored
    by summing components in a fixed order, so a pair gets the same score in every tile and identical vectors tie.
    """
    approx_scores = queries @ rows.T
    is_candidate = query_ids[:, None] != row_ids
    if len(rows) > k + 1:
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(rows).max()
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1] - tolerance)[
                :, None
            ]
        )
    query_idx, row_idx = np.nonzero(is_candidate)
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(queries.T.copy(), rows.T.copy()):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))[
        positions_within_runs(is_candidate.sum(axis=1)) < k
    ]
    return query_idx[order], row_idx[order], scores[order]


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
