"""Partitioning helpers that avoid data skew regardless of how ids and keys are distributed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import array_literal
from panelspark.llm.expressions import uniform
from panelspark.operators.joins import salted_join
from panelspark.sources.workspace import materialize

MAX_RANGES = 65_536
MAX_BROADCAST_ROWS = 200_000

_SAMPLES_PER_RANGE = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return texts.filter(F.col("doc_id").isNotNull())


def compute_range_bounds(texts: DataFrame, range_bytes: int) -> list[int]:
    """Return inclusive upper id bounds that split `select_id_and_text` output into ranges of about `range_bytes`.

    Documents are sampled by id hash, with probability proportional to their size. Unlike the bounds of
    `repartitionByRange`, these are balanced by bytes and deterministic. If the corpus would exceed `MAX_RANGES`,
    the range size is scaled up to limit the data collected to the driver.
    """
    sample_key = uniform(F.col("doc_id")) / (F.octet_length("text") + 16)
    sampled = texts.select("doc_id", sample_key.alias("rarity")).filter(
        F.col("rarity") < _SAMPLES_PER_RANGE / range_bytes
    )
    sampled = materialize(sampled)
    scale = max(1.0, sampled.count() / (_SAMPLES_PER_RANGE * MAX_RANGES))
    sampled_ids = (
        sampled.filter(F.col("rarity") < _SAMPLES_PER_RANGE / (range_bytes * scale))
        .select("doc_id")
        .toArrow()
    )
    return sorted(set(sampled_ids["doc_id"].to_pylist()))[
        _SAMPLES_PER_RANGE - 1 : -1 : _SAMPLES_PER_RANGE
    ]


def find_range_index(doc_id: Column, bounds: Sequence[int]) -> Column:
    """Return the number of ascending `bounds` less than `doc_id`, using binary search."""
    bounds_array = array_literal(list(bounds), "bigint")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds_array, low + step - 1) < doc_id, low + step
        ).otherwise(low),
    )


def partition_and_sort_by_id(texts: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition `select_id_and_text` output by id and sort by id and text. `range` is the partition index."""
    bounds = compute_range_bounds(texts, range_bytes)
    with_range = texts.withColumn("range", find_range_index(F.col("doc_id"), bounds))
    return with_range.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "doc_id", "text"
    )


def replicate_to_tiles(
    df: DataFrame, key: Column, hash_axis: tuple[str, Column], other: tuple[str, Column]
) -> DataFrame:
    """Distribute one side of a pairwise comparison over a grid. Each axis is a (new column name, chunk count) pair.

    Each row is hashed by `key` to one chunk of `hash_axis` and replicated along the `other` axis, so it shares
    exactly one tile with each row from the opposite side.
    """
    bucketed = df.withColumn(
        hash_axis[0], F.pmod(F.xxhash64(key, F.lit(hash_axis[0])), hash_axis[1])
    )
    return bucketed.withColumn(
        other[0], F.explode(F.sequence(F.lit(0).cast("bigint"), other[1] - 1))
    )


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join a narrow, materialized table, by broadcast up to `MAX_BROADCAST_ROWS` and by `salted_join` otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    return salted_join(df, lookup, key, spread_by)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately rather than at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(with_cleanup)
