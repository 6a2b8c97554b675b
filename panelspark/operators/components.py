"""Connected components of a graph partitioned into groups, with no edges between groups."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.operators.joins import salted_join
from panelspark.operators.skew import find_hot_keys
from panelspark.sources.workspace import materialize

MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each node `id` in `edges` (`group`, `left`, `right`) with its `component`, the ID of one member node.

    While any group has more than `max_local_edges` edges, each node is contracted into its minimum-hash neighbour.
    This shrinks any graph, including chains, by a constant fraction per iteration (Bögeholz, Brand and Todor, 2020).
    Each group's remaining edges are then processed in a single task. Label joins are salted to handle skew, since
    one node may be an endpoint of most edges and one component may contain most nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    for seed in count():
        if find_hot_keys(edges, ["group"], max_local_edges).isEmpty():
            break
        contractions.append(materialize(_min_hash_neighbours(edges, seed)))
        edges = materialize(_contract_edges(edges, contractions[-1]))

    labels = edges.groupBy("group").applyInArrow(
        _local_components, "id string, component string"
    )
    for contraction in reversed(contractions):
        labels = materialize(
            _relabel_nodes(contraction, "component", labels, spread_by="id")
        )
    return labels


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each of `num_nodes` nodes with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        labels_differ = labels[left] != labels[right]
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
    return labels


def _local_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["left"].chunks, *edges["right"].chunks]
    ).dictionary_encode()
    left, right = np.split(endpoints.indices.to_numpy(), 2)
    ids = endpoints.dictionary
    return pa.table(
        {"id": ids, "component": ids.take(label_components(left, right, len(ids)))}
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(
        left=F.least("left", "right"), right=F.greatest("left", "right")
    )
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select("group", *endpoints)
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("left", "right")
    min_endpoint = F.least(
        *(
            F.struct(*alias_columns(hash=F.xxhash64(col, F.lit(seed)), node=col))
            for col in endpoints
        )
    )
    candidates = edges.select(
        stack_rows({"id": col, "offer": min_endpoint} for col in endpoints)
    )
    return candidates.groupBy("id").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its component label and return the distinct edges between components."""
    hashed_edges = edges.withColumn("edge", F.xxhash64("left", "right"))
    left_relabelled = materialize(
        _relabel_nodes(hashed_edges, "left", labels, spread_by="edge")
    )
    return _deduplicate_edges(
        _relabel_nodes(left_relabelled, "right", labels, spread_by="edge")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the node IDs in `column` with their component labels, leaving unlabelled nodes unchanged."""
    joined = salted_join(
        df, labels.select("id", "component").toDF(column, "_label"), column, spread_by
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
