"""Exact single-linkage clustering of unit vectors, without materializing the full edge list.

Each tile emits a spanning forest with at most one edge per point, regardless of how many of its pairs are linked.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.operators.cells import (
    BRANCHING_FACTOR,
    TILE_ROWS,
    CellTree,
    compare_in_tiles,
    dot_products,
    fingerprint,
)
from panelspark.operators.components import connected_components, label_components
from panelspark.operators.joins import union_all, with_group_aggregates
from panelspark.operators.ranking import top_k
from panelspark.sources.workspace import materialize

# A dot product equal to the threshold may round to just below it. Distance error is the square root of that error.
_DOT_PRODUCT_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def linked_components(
    points: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign a `component` to each point (`group`, `id`, `vector`), linking pairs with dot product >= `threshold`.

    Only points in the same group can be linked. Identical vectors are linked regardless of the threshold, so they
    are deduplicated first and need no extra comparisons.
    """
    fingerprinted = materialize(
        points.select("group", "id", "vector", fingerprint("vector").alias("spot"))
    )
    distinct_points = materialize(
        top_k(fingerprinted, ["group", "spot"], ["id"], 1).drop("rank")
    )
    components = distinct_points.join(
        _components_of_distinct(distinct_points.drop("spot"), threshold, tile_rows),
        "id",
    )
    return fingerprinted.join(
        components.select("group", "spot", "component"), ["group", "spot"]
    ).select("id", "component")


def _components_of_distinct(
    points: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compute `linked_components` for distinct points in two passes over one cell tree per group.

    The first pass merges dense clusters by comparing each cell's points, at every level, with a small sample of them.
    The second makes the result exact. Any missing link connects a component to a larger one, so each point searches
    only the cells within its search radius that contain a larger component.
    """
    root_points = points.select("id", "vector", F.col("group").alias("cell"))
    tree = CellTree.grow(root_points, tile_rows)

    def build_forests(members: DataFrame, queries: DataFrame) -> DataFrame:
        def build_tile_forest(
            tile_members: pa.Table, tile_queries: pa.Table
        ) -> pa.Table:
            return _spanning_forest(
                tile_members, tile_queries, threshold - _DOT_PRODUCT_TOLERANCE
            )

        return compare_in_tiles(
            members, queries, build_tile_forest, "left string, right string", tile_rows
        )

    def assign_components(edges: DataFrame) -> DataFrame:
        grouped = edges.join(points.select("group", *alias_columns(left="id")), "left")
        joined = points.join(connected_components(grouped), "id", "left")
        return joined.select("id", F.coalesce("component", "id").alias("component"))

    if not tree.splits:
        return assign_components(build_forests(tree.leaves, tree.leaves))
    cell_points = union_all(
        level.select(*root_points.columns) for level in (*tree.splits, tree.leaves)
    )
    sampled_points = top_k(
        cell_points, ["cell"], [F.xxhash64("id", "cell"), "id"], BRANCHING_FACTOR
    ).drop("rank")
    initial_labels = materialize(
        assign_components(build_forests(sampled_points, cell_points))
    )

    with_sizes = with_group_aggregates(
        initial_labels, ["component"], F.count("*").alias("size"), spread_by="id"
    )
    ranks = materialize(
        with_sizes.select(
            "id", F.format_string("%019d %s", "size", "component").alias("rank")
        )
    )
    search_radius = math.sqrt(max(2 - 2 * threshold, 0)) + _DISTANCE_TOLERANCE
    queries = tree.visit(
        root_points.join(ranks, "id").withColumn("reach", F.lit(search_radius)),
        ranks=ranks,
    )
    return assign_components(build_forests(tree.leaves, queries).union(initial_labels))


def _spanning_forest(
    members: pa.Table, queries: pa.Table, threshold: float
) -> pa.Table:
    """Return an edge from each linked point in a tile to the root (first point) of its component in that tile."""
    rows, columns = np.nonzero(dot_products(queries, members) >= threshold)
    ids = pa.chunked_array(
        [*members["id"].chunks, *queries["id"].chunks], members["id"].type
    )
    roots = label_components(rows + len(members), columns, len(ids))
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"left": ids.take(non_roots), "right": ids.take(roots[non_roots])})
