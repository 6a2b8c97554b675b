"""Ranking and row numbering without moving an entire table or hot group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, array_literal, alias_columns
from panelspark.operators.joins import join_null_safe
from panelspark.operators.sizing import estimate_num_partitions
from panelspark.sources.workspace import materialize

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark rewrites this filter as a per-group limit before the shuffle, so each task sends at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    index_col: str,
    start: int = 0,
    num_rows: int = 0,
) -> DataFrame:
    """Sort the DataFrame and prepend a sequential row index.

    The sorted data is materialized because range boundaries are sampled and could differ between passes. Each index
    is the row's position in its partition plus the sizes of all preceding partitions, so only one count per
    partition is collected. `num_rows` is an approximate row count used to choose the number of sort partitions.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    sorted_df = (
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
        if num_partitions
        else df.orderBy(*order_by)
    )
    materialized = materialize(sorted_df)
    sizes = dict(materialized.groupBy(F.spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
            initial=start,
        )
    )
    offset = F.get(array_literal(offsets, "bigint"), F.spark_partition_id())
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    return materialized.select((offset + row_in_partition).alias(index_col), "*")


def with_row_number_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    is_hot: Column | None,
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `following`, the next row's `value_col`.

    This is a skew-safe `row_number` and `lead`; `order_by` must be unique within each group. Groups matching
    `is_hot` (see `skew.build_hot_key_filter`) are range-partitioned, numbered within each partition and then
    adjusted across partition boundaries.
    """
    if is_hot is None:
        return _rank_and_lead_by_window(df, keys, order_by, value_col)
    cold_df = _rank_and_lead_by_window(df.filter(~is_hot), keys, order_by, value_col)
    return cold_df.unionByName(
        _rank_and_lead_by_ranges(df.filter(is_hot), keys, order_by, value_col)
    )


def _rank_and_lead_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    position = F.row_number().over(window).cast("bigint")
    return df.withColumns(
        {"position": position, "following": F.lead(value_col).over(window)}
    )


def _rank_and_lead_by_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_stats = partitioned.groupBy(*range_keys).agg(
        *alias_columns(
            _rows=F.count("*"), _opening=F.min_by(value_col, F.struct(*order_by))
        )
    )
    window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = range_stats.select(
        *range_keys,
        *alias_columns(
            _before=F.sum("_rows").over(window) - F.col("_rows"),
            _after=F.lead("_opening").over(window),
        ),
        "_rows",
    )
    joined = join_null_safe(
        _rank_and_lead_by_window(partitioned, range_keys, order_by, value_col),
        boundaries,
        range_keys,
    )
    is_last_in_range = F.col("position") == F.col("_rows")
    return joined.select(
        *df.columns,
        *alias_columns(
            position=F.col("_before") + F.col("position"),
            following=F.when(is_last_in_range, F.col("_after")).otherwise(
                F.col("following")
            ),
        ),
    )
