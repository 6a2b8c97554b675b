"""Approximate nearest neighbour search over unit vectors, using a cell tree.

Each point searches its own leaf first. The distance to the farthest neighbour kept bounds the remaining search.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.operators.cells import (
    TILE_ROWS,
    CellTree,
    compare_in_tiles,
    dot_products,
    fingerprint,
)
from panelspark.operators.ranking import top_k
from panelspark.sources.workspace import materialize

_UNIT_SPHERE_DIAMETER = 2.0


def nearest_neighbours(
    points: DataFrame, k: int, radius_scale: float = 0.6, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each point's top `k` other points by dot product, as `id`, `neighbour`, `similarity` and `rank`.

    Similarities are exact, and so is the search when `radius_scale` is 1; see `CellTree.visit`. Neighbours rarely lie
    directly across a cell boundary, so the default gives near-complete recall while searching far fewer cells.
    """
    fingerprinted = materialize(
        points.select("id", "vector", fingerprint("vector").alias("spot"))
    )
    # Search each distinct vector once. Keep at most k + 1 copies, since any further duplicates could only tie.
    copies = top_k(fingerprinted, ["spot"], ["id"], k + 1)
    distinct_points = copies.filter(F.col("rank") == 1).select(
        F.col("spot").alias("id"), "vector", F.lit("").alias("cell")
    )
    nearest = _nearest_distinct_points(
        distinct_points, k + 1, radius_scale, tile_rows
    ).withColumnsRenamed({"id": "spot", "neighbour": "near"})

    candidates = nearest.join(
        copies.select(*alias_columns(near="spot", neighbour="id")), "near"
    )
    candidates = candidates.groupBy("spot").agg(
        F.collect_list(F.struct("neighbour", "similarity")).alias("offers")
    )
    pairs = fingerprinted.join(candidates, "spot").select("id", F.inline("offers"))
    return top_k(
        pairs.filter(F.col("id") != F.col("neighbour")),
        ["id"],
        [F.desc("similarity"), "neighbour"],
        k,
    )


def _nearest_distinct_points(
    points: DataFrame, k: int, radius_scale: float, tile_rows: int
) -> DataFrame:
    """Return the `k` nearest neighbours of each point, including itself. The points must be distinct."""
    tree = CellTree.grow(points, tile_rows)

    def search_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        similarity = dot_products(queries, members)
        columns = np.argsort(-similarity, axis=1)[:, :k]
        rows = np.repeat(np.arange(len(queries)), columns.shape[1])
        columns = columns.ravel()
        pairs = {
            "id": queries["id"].take(rows),
            "neighbour": members["id"].take(columns),
        }
        return pa.table({**pairs, "similarity": similarity[rows, columns]})

    def search_leaves(queries: DataFrame) -> DataFrame:
        schema = "id string, neighbour string, similarity double"
        candidates = compare_in_tiles(
            tree.leaves, queries, search_tile, schema, tile_rows
        )
        return top_k(candidates, ["id"], [F.desc("similarity"), "neighbour"], k)

    local_neighbours = search_leaves(tree.leaves)
    if not tree.splits:
        return local_neighbours
    distance = F.sqrt(F.greatest(2 - 2 * F.col("similarity"), F.lit(0.0)))
    radii = local_neighbours.filter(F.col("rank") == k).select(
        "id", distance.alias("reach")
    )
    return search_leaves(
        tree.visit(
            materialize(
                points.join(radii, "id", "left").fillna(
                    _UNIT_SPHERE_DIAMETER / radius_scale
                )
            ),
            radius_scale,
        )
    )
