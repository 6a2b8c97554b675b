"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first and count once towards document frequencies. Texts whose signatures match in an
LSH band share a bucket, and two texts in a bucket are joined by an edge if their exact weighted Jaccard similarity
meets the threshold. Clusters are the connected components of the resulting graph.

The pairs in a bucket are never materialized. Each member is compared with a single pivot, which resolves a group of
near-duplicates in linear time. Members still in different clusters are then compared in size-bounded tiles, unless an
exact bound prunes the comparison. Each tile emits at most one edge per cluster, and no connectivity within a bucket
is lost.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.llm.partitioning import (
    replicate_to_tiles,
    materialize_and_release,
    select_id_and_text,
)
from panelspark.llm.shingle_weights import build_weighted_vectors
from panelspark.llm.weighted_minhash import (
    InvertedIndex,
    Vector,
    WeightedMinHashSampler,
)
from panelspark.llm.workers import WorkerSingleton
from panelspark.operators.components import connected_components
from panelspark.operators.joins import salted_join, with_group_aggregates
from panelspark.sources.workspace import materialize

_ROUNDING_TOLERANCE = 1e-9
_MIN_CHUNKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default banding misses 1 in 20,000 pairs exactly at the threshold.

    `block_bytes` and `tile_rows` control the size of each unit of work and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    seed: int = 0
    block_bytes: int = 8 << 20
    tile_rows: int = 1024


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`: the smallest id in its cluster, or its own id if it is unique.

    Full texts are compared after lowercasing and splitting on whitespace. Null, empty and blank texts form one cluster.
    A text shorter than a shingle only matches texts with the same words. Rows that share an id are treated as one
    document, which gets the smallest `class_id` among its texts. Rows with a null id are dropped and other columns are
    ignored. Empty input produces no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    digests = materialize(
        texts.select(
            "doc_id",
            *alias_columns(digest=F.sha2("text", 256), bytes=F.octet_length("text"))
        )
    )
    doc_to_canonical = with_group_aggregates(
        digests, ["digest"], F.min("doc_id").alias("original"), spread_by="doc_id"
    )
    doc_to_canonical = materialize(
        doc_to_canonical.select("doc_id", "original", "bytes")
    )
    canonical_docs = doc_to_canonical.groupBy(F.col("original").alias("doc_id")).agg(
        F.sum("bytes").alias("bytes")
    )

    sampler = WorkerSingleton(
        docs.sparkSession,
        WeightedMinHashSampler,
        config.bands,
        config.rows_per_band,
        config.seed,
    )
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    vectors = build_weighted_vectors(
        texts,
        canonical_docs,
        sampler,
        config.shingle_words,
        min_similarity,
        config.block_bytes,
    )
    clusters = _cluster_similar_documents(
        materialize_and_release(vectors), config
    ).toDF("original", "class_id")

    members = salted_join(doc_to_canonical, clusters, "original", spread_by="doc_id")
    return members.groupBy("doc_id").agg(
        F.min(F.coalesce("class_id", "original")).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep one unchanged row per cluster from `find_duplicate_clusters`: the one with the smallest id.

    Rows with a null id are dropped.
    """
    clusters = find_duplicate_clusters(docs, config, id_col=id_col, text_col=text_col)
    representatives = clusters.filter(F.col("doc_id") == F.col("class_id"))
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    return (
        rows.join(representatives, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def _cluster_similar_documents(
    vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `class_id` for documents with at least one near-duplicate."""
    n_bytes = (
        vectors.agg(F.sum(F.length("shingles") + F.length("weights"))).first()[0] or 0
    )
    n_chunks = max(_MIN_CHUNKS, math.ceil(n_bytes / config.block_bytes))

    # Use the member with the smallest fraction of unique weight as the pivot: the others most likely derive from it.
    pivot = F.min(
        F.struct((1 - F.col("shared") / F.col("total")).alias("own"), "doc_id")
    )["doc_id"].alias("pivot")
    doc_bands = vectors.select(
        "doc_id", "total", "shared", F.explode("bands").alias("band")
    )
    pivot_pairs = with_group_aggregates(
        doc_bands, ["band"], pivot, spread_by="doc_id"
    ).select("doc_id", "pivot")
    pivot_scores = materialize(
        _verified(
            pivot_pairs.filter(F.col("doc_id") != F.col("pivot")), vectors, n_chunks
        )
    )
    clusters = _assign_components(
        pivot_scores.filter(
            F.col("similarity") >= config.threshold - _ROUNDING_TOLERANCE
        ).drop("similarity")
    )

    cross_edges = materialize(
        _find_cross_cluster_edges(pivot_scores, clusters, vectors, config)
    )
    return (
        clusters
        if cross_edges.isEmpty()
        else _assign_components(clusters.union(cross_edges))
    )


def _find_cross_cluster_edges(
    pivot_scores: DataFrame,
    classes: DataFrame,
    vectors: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find edges between the clusters of documents that share a pivot.

    At least one document in each pair is outside the pivot's cluster. Jaccard distance satisfies the triangle
    inequality, so the similarities of two near-duplicates to the pivot differ by at most `max_gap`.
    """
    pivot_scores = pivot_scores.toDF("doc_id", "pivot", "similarity")
    members = (
        salted_join(
            pivot_scores,
            classes.toDF("pivot", "pivot_class"),
            "pivot",
            spread_by="doc_id",
        )
        .join(classes, "doc_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
        .withColumn("outside", F.col("class_id") != F.coalesce("pivot_class", "pivot"))
        .join(vectors.select("doc_id", F.length("shingles").alias("bytes")), "doc_id")
    )
    is_outside = F.col("outside")
    similarity = F.col("similarity")
    max_gap = 1 - config.threshold + 2 * _ROUNDING_TOLERANCE
    tile_fraction = F.greatest(
        F.col("bytes") / config.block_bytes, F.lit(1 / config.tile_rows)
    )
    aggregates = alias_columns(
        rows=F.ceil(F.sum(F.when(is_outside, tile_fraction))),
        columns=F.ceil(F.sum(tile_fraction)),
        nearest_outside=F.max(F.when(is_outside, similarity)),
        farthest_inside=F.min(F.when(~is_outside, similarity)),
        several_outside=F.min(F.when(is_outside, F.col("class_id")))
        != F.max(F.when(is_outside, F.col("class_id"))),
    )
    is_candidate = F.when(
        is_outside,
        F.col("several_outside") | (similarity >= F.col("farthest_inside") - max_gap),
    )
    is_candidate = is_candidate.otherwise(
        similarity <= F.col("nearest_outside") + max_gap
    )
    candidates = with_group_aggregates(
        materialize(members), ["pivot"], *aggregates, spread_by="doc_id"
    ).filter(is_candidate)

    row_axis = ("row", F.col("rows"))
    column_axis = ("column", F.col("columns"))
    query_tiles = replicate_to_tiles(
        candidates.filter(is_outside), F.col("doc_id"), row_axis, column_axis
    ).withColumn("asks", F.lit(True))
    candidate_tiles = replicate_to_tiles(
        candidates, F.col("doc_id"), column_axis, row_axis
    ).withColumn("asks", F.lit(False))
    tiles = query_tiles.unionByName(candidate_tiles).select(
        "pivot", "row", "column", "asks", "doc_id", "class_id", "similarity"
    )
    by_tile = tiles.join(vectors.drop("bands"), "doc_id").groupBy(
        "pivot", "row", "column"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            tile.filter(tile["asks"]),
            tile.filter(pc.invert(tile["asks"])),
            config.threshold,
        )

    return by_tile.applyInArrow(find_tile_edges, "left long, right long")


def _find_spanning_edges(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> pa.Table:
    """Return the edges of a spanning forest over the clusters connected by a matching query-candidate pair."""
    index = InvertedIndex(_deserialize_vectors(candidates))
    min_similarity = threshold - _ROUNDING_TOLERANCE
    shared_weights, total_weights, pivot_similarities = (
        candidates[name].to_numpy() for name in ("shared", "total", "similarity")
    )
    labels = np.concatenate(
        [candidates["class_id"].to_numpy(), queries["class_id"].to_numpy()]
    )
    candidate_labels = labels[: len(candidates)]
    query_labels = labels[len(candidates) :]
    edges = []
    for i, (vector, row) in enumerate(
        zip(
            _deserialize_vectors(queries),
            queries.select(["shared", "similarity"]).to_pylist(),
        )
    ):
        max_overlap = np.minimum(shared_weights, row["shared"])
        can_match = (candidate_labels != query_labels[i]) & (
            max_overlap
            >= (min_similarity - _ROUNDING_TOLERANCE)
            * (total_weights + vector.total - max_overlap)
        )
        if (
            can_match
            & (
                np.abs(pivot_similarities - row["similarity"])
                <= 1 - min_similarity + _ROUNDING_TOLERANCE
            )
        ).any():
            matched_labels = np.unique(
                candidate_labels[
                    can_match & (index.similarities(vector) >= min_similarity)
                ]
            )
            edges += [(query_labels[i], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = query_labels[i]
    return pa.table(
        dict(zip(("left", "right"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _verified(pairs: DataFrame, vectors: DataFrame, chunks: int) -> DataFrame:
    """Compute the exact `similarity` for each distinct pair of document (`left`) and pivot (`right`).

    Pairs are hash-partitioned into `chunks` tiles by document, which has at most one pivot per band. Each vector is
    shuffled at most once per tile.
    """
    tile = F.pmod(F.xxhash64("left"), F.lit(chunks))
    tiled_pairs = pairs.toDF("left", "right").distinct().withColumn("tile", tile)
    doc_tiles = tiled_pairs.select(
        "tile", F.explode(F.array("left", "right")).alias("doc_id")
    )
    doc_tiles = doc_tiles.groupBy("doc_id").agg(F.collect_set("tile").alias("tiles"))
    tiled_vectors = doc_tiles.join(vectors, "doc_id")
    tiled_vectors = tiled_vectors.select(
        F.explode("tiles").alias("tile"), "doc_id", "total", "shingles", "weights"
    )
    by_tile = tiled_pairs.groupBy("tile").cogroup(tiled_vectors.groupBy("tile"))
    return by_tile.applyInArrow(
        _verify_tile, "left long, right long, similarity double"
    )


def _verify_tile(pairs: pa.Table, sent: pa.Table) -> pa.Table:
    vectors_by_id = defaultdict(list)
    for doc_id, vector in zip(sent["doc_id"].to_pylist(), _deserialize_vectors(sent)):
        vectors_by_id[doc_id].append(vector)
    similarities = [
        max(a.similarity(b) for a in vectors_by_id[left] for b in vectors_by_id[right])
        for left, right in zip(pairs["left"].to_pylist(), pairs["right"].to_pylist())
    ]
    return pairs.select(["left", "right"]).append_column(
        "similarity", pa.array(similarities, pa.float64())
    )


def _deserialize_vectors(rows: pa.Table) -> list[Vector]:
    return [
        Vector(
            np.frombuffer(row["shingles"], np.uint64),
            np.frombuffer(row["weights"], np.float32),
            row["total"],
        )
        for row in rows.select(["shingles", "weights", "total"]).to_pylist()
    ]


def _assign_components(id_pairs: DataFrame) -> DataFrame:
    """Assign each `doc_id` in an edge list the smallest id in its connected component as its `class_id`."""
    edges = id_pairs.select(
        F.lit(0), *(F.col(name).cast("string") for name in id_pairs.columns)
    ).toDF("group", "left", "right")
    labels = materialize(
        connected_components(edges).select(
            F.col("id").cast("bigint").alias("doc_id"), "component"
        )
    )
    clusters = with_group_aggregates(
        labels, ["component"], F.min("doc_id").alias("class_id"), spread_by="doc_id"
    )
    return materialize(clusters.select("doc_id", "class_id"))
