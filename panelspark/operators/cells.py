"""A spatial index that partitions vectors into a tree of cells, so that only nearby vectors are compared.

Points have a string `id`, a `vector` of doubles and a string `cell` ID. Oversized cells are split recursively around
a few centroids until every leaf is within the size limit. Centroids are stored in a DataFrame and joined on `cell`,
so nothing is collected or broadcast, and there is no limit to their number.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.functions.columns import alias_columns
from panelspark.operators.joins import union_all, with_group_aggregates
from panelspark.operators.ranking import top_k
from panelspark.operators.skew import find_hot_keys
from panelspark.sources.workspace import materialize

TILE_ROWS = 1_024
BRANCHING_FACTOR = 16

_DISTANCE_TOLERANCE = 1e-6

Comparison = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellTree:
    """A cell hierarchy with the points in their final cells (`leaves`), and `centres` and `splits` for each level.

    A split holds the points of oversized cells, each with its `child` cell and its `distance` to that child's centroid.
    """

    leaves: DataFrame
    splits: list[DataFrame]
    centres: list[DataFrame]
    tile_rows: int

    @classmethod
    def grow(cls, points: DataFrame, tile_rows: int = TILE_ROWS) -> "CellTree":
        """Build the tree by splitting cells until each leaf has at most `tile_rows` points. Vectors must be distinct."""
        points = materialize(points.select("id", "vector", "cell"))
        leaves = []
        splits = []
        centroids = []
        while not find_hot_keys(points, ["cell"], tile_rows).isEmpty():
            with_sizes = materialize(
                with_group_aggregates(
                    points, ["cell"], F.count("*").alias("size"), spread_by="id"
                )
            )
            leaves.append(with_sizes.filter(F.col("size") <= tile_rows).drop("size"))
            oversized = with_sizes.filter(F.col("size") > tile_rows).drop("size")
            centroids.append(materialize(_fit_centroids(oversized, tile_rows)))
            splits.append(
                materialize(_with_nearest_child(oversized, centroids[-1], tile_rows))
            )
            points = splits[-1].select("id", "vector", F.col("child").alias("cell"))
        return cls(union_all([*leaves, points]), splits, centroids, tile_rows)

    def visit(
        self,
        queries: DataFrame,
        spill_ratio: float = 1.0,
        ranks: DataFrame | None = None,
    ) -> DataFrame:
        """Route each query from its root `cell` to every leaf that may hold a point within its search radius, `reach`.

        Cells are pruned by their radius, or by the bisecting hyperplane with the query's nearest centroid. A
        `spill_ratio` below 1 searches only that fraction of `reach` across the hyperplane, so results are approximate.
        With `ranks` (`id`, `rank`), queries also need a `rank` and are routed only to cells with a point of greater rank.
        """
        leaf_queries = []
        for split, centroids in zip(self.splits, self.centres):
            bounds = [F.max("distance").alias("radius")]
            if ranks is not None:
                split = split.join(ranks, "id")
                bounds = [*bounds, F.max("rank").alias("rank")]
            children = centroids.join(
                split.groupBy(F.col("child").alias("id")).agg(*bounds), "id"
            )

            def route_tile(child_cells: pa.Table, tile_queries: pa.Table) -> pa.Table:
                return _route_to_children(child_cells, tile_queries, spill_ratio)

            schema = StructType(list(queries.schema.toNullable())).add(
                "moved", "boolean"
            )
            routed = materialize(
                compare_in_tiles(children, queries, route_tile, schema, self.tile_rows)
            )
            leaf_queries.append(routed.filter(~F.col("moved")).drop("moved"))
            queries = routed.filter("moved").drop("moved")
        return union_all([*leaf_queries, queries])


def fingerprint(vector_col: str) -> Column:
    """Hash a vector into a compact key. Equal vectors share a key; those sharing one differ by at most 1e-13 per element."""
    return F.sha2(
        F.to_json(
            F.transform(vector_col, lambda value: F.rint(value * 1e13).cast("bigint"))
        ),
        256,
    )


def compare_in_tiles(
    members: DataFrame,
    queries: DataFrame,
    compare: Comparison,
    schema: StructType | str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply `compare` to each cell's small set of members and its queries, salted into tiles of about `tile_rows`."""
    num_tiles = F.ceil(F.count("*") / tile_rows).alias("tiles")
    with_tile_counts = with_group_aggregates(
        queries, ["cell"], num_tiles, spread_by="id"
    )
    salted_queries = with_tile_counts.withColumn(
        "tile", F.pmod(F.xxhash64("id"), "tiles")
    ).drop("tiles")
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated_members = (
        members.join(queries.groupBy("cell").agg(num_tiles), "cell")
        .withColumn("tile", tile_ids)
        .drop("tiles")
    )

    def compare_tile(tile_members: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return compare(
            tile_members.drop_columns("tile"), tile_queries.drop_columns("tile")
        )

    # Both sides may share lineage, so re-alias their columns to avoid ambiguous references.
    sides = [
        side.toDF(*side.columns).groupBy("cell", "tile")
        for side in (replicated_members, salted_queries)
    ]
    return sides[0].cogroup(sides[1]).applyInArrow(compare_tile, schema)


def dot_products(queries: pa.Table, members: pa.Table) -> np.ndarray:
    """Return the dot product of each query (row) with each member (column) of a tile."""
    if not len(queries) or not len(members):
        return np.empty((len(queries), len(members)))
    return _to_matrix(queries) @ _to_matrix(members).T


def _fit_centroids(points: DataFrame, tile_rows: int) -> DataFrame:
    """Compute the child centroids of each `cell`, keyed by child `id`, with one k-means step from sampled seed points."""
    seeds = top_k(points, ["cell"], [F.xxhash64("id", "cell"), "id"], BRANCHING_FACTOR)
    seeds = seeds.select(
        "cell", "vector", F.sha2(F.concat_ws("/", "cell", "rank"), 224).alias("id")
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("vector")))).alias(
        "vector"
    )
    return (
        _with_nearest_child(points, seeds, tile_rows)
        .groupBy("cell", *alias_columns(id="child"))
        .agg(centroid)
    )


def _with_nearest_child(
    points: DataFrame, centroids: DataFrame, tile_rows: int
) -> DataFrame:
    def assign_nearest(children: pa.Table, tile_points: pa.Table) -> pa.Table:
        children = children.sort_by("id")
        distances = _pairwise_distances(tile_points, children)
        assigned = tile_points.append_column(
            "child", children["id"].take(distances.argmin(axis=1))
        )
        return assigned.append_column("distance", pa.array(distances.min(axis=1)))

    schema = (
        StructType(list(points.schema.toNullable()))
        .add("child", "string")
        .add("distance", "double")
    )
    return compare_in_tiles(centroids, points, assign_nearest, schema, tile_rows)


def _route_to_children(
    children: pa.Table, queries: pa.Table, spill_ratio: float
) -> pa.Table:
    """Return one row per query and candidate child of a cell. Queries at a leaf pass through with `moved` false."""
    if not len(children):
        return queries.append_column("moved", pa.array(np.zeros(len(queries), bool)))
    distances = _pairwise_distances(queries, children)
    search_radius = queries["reach"].to_numpy()[:, None]
    centroid_distances = _pairwise_distances(children, children)[
        distances.argmin(axis=1)
    ]
    is_candidate = (
        distances <= children["radius"].to_numpy() + search_radius + _DISTANCE_TOLERANCE
    )
    is_candidate &= (
        distances**2 - distances.min(axis=1)[:, None] ** 2
        <= 2 * spill_ratio * search_radius * centroid_distances + _DISTANCE_TOLERANCE**2
    )
    if "rank" in children.column_names:
        is_candidate &= (
            children["rank"].to_numpy() > queries["rank"].to_numpy()[:, None]
        )
    query_idx, child_idx = np.nonzero(is_candidate)
    routed = queries.take(query_idx).set_column(
        queries.column_names.index("cell"), "cell", children["id"].take(child_idx)
    )
    return routed.append_column("moved", pa.array(np.ones(len(query_idx), bool)))


def _pairwise_distances(points: pa.Table, centroids: pa.Table) -> np.ndarray:
    """Return point (row) to centroid (column) distances, using direct differences for precision on near-equal vectors."""
    if not len(points):
        return np.empty((0, len(centroids)))
    return np.linalg.norm(_to_matrix(points)[:, None] - _to_matrix(centroids), axis=2)


def _to_matrix(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["vector"]).to_numpy().reshape(len(points), -1)
