"""k-means that returns converged, non-empty clusters and is independent of input partitioning."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import array_literal
from panelspark.sources.workspace import materialize

_POINTS_PER_PARTITION = 100_000
_SHIFT_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300


def cluster_points(points: DataFrame, k: int) -> tuple[DataFrame, np.ndarray]:
    """Group points (`id`, `vector`) into `k` clusters, capped at the number of distinct vectors.

    Returns the points with their `cluster` and `distance` to its centroid, and the centroids. MLlib provides the
    initial centroids but may leave a cluster empty, so Lloyd's algorithm continues from there, reseeding each
    empty cluster with the point farthest from its centroid.
    """
    points = materialize(points)
    num_points, num_distinct = points.agg(
        F.count("*"), F.count_distinct("vector")
    ).first()
    if num_points == 0:
        return points.withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        ), np.empty((0, 0))
    k = min(k, num_distinct)

    centroids = _init_centroids(points, num_points, k)
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(points, centroids)
        new_centroids = _compute_centroids(assigned)
        if len(new_centroids) < k:
            farthest_point = (
                _assign_clusters(points, new_centroids)
                .orderBy(F.desc("distance"), "id")
                .first()
            )
            new_centroids = np.vstack([new_centroids, farthest_point["vector"]])
        elif (
            np.linalg.norm(new_centroids - centroids, axis=1).max() <= _SHIFT_TOLERANCE
        ):
            return (
                assigned.withColumn(
                    "distance",
                    _distance_to(F.get(_vectors_literal(new_centroids), "cluster")),
                ),
                new_centroids,
            )
        centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _init_centroids(points: DataFrame, num_points: int, k: int) -> np.ndarray:
    if k == 1:
        return _compute_centroids(points.withColumn("cluster", F.lit(0)))
    # MLlib's random sampling depends on partitioning and row order, so repartition and sort by ID for determinism.
    repartitioned = points.repartition(
        math.ceil(num_points / _POINTS_PER_PARTITION), "id"
    ).sortWithinPartitions("id")
    kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=_SHIFT_TOLERANCE / 2, seed=1)
    features = repartitioned.select(
        array_to_vector(F.col("vector")).alias(kmeans.getFeaturesCol())
    )
    return np.array(kmeans.fit(features).clusterCenters())


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        return F.struct(
            _distance_to(centroid).alias("distance"), cluster_id.alias("cluster")
        )

    nearest = F.array_min(F.transform(_vectors_literal(centroids), build_candidate))
    return points.withColumn("_best", nearest).select(
        *points.columns, "_best.cluster", "_best.distance"
    )


def _compute_centroids(assigned: DataFrame) -> np.ndarray:
    rows = (
        assigned.groupBy("cluster")
        .agg(Summarizer.mean(array_to_vector(F.col("vector"))))
        .collect()
    )
    return np.array(
        [mean.toArray() for _, mean in sorted(rows, key=lambda row: row["cluster"])]
    )


def _distance_to(centroid: Column) -> Column:
    squared_diffs = F.zip_with("vector", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _vectors_literal(vectors: np.ndarray) -> Column:
    return array_literal(vectors.tolist(), "array<double>")
