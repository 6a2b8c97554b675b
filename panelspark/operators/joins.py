"""Join and union helpers shared across the library."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.sizing import GroupSizes, get_rows_per_task

MAX_IN_LIST_KEYS = 1_000

_NUM_SALTS = 4_096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str | None = None,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, for groups of any size.

    A window would move an entire group into one task, so groups are aggregated map-side and joined back instead.
    If the keys may be skewed, pass a `spread_by` column to salt the join. A group's aggregates are replicated only
    for the salts that occur in that group.

    When `sizes` is given for a large table, only hot groups are joined. The rest are repartitioned into tasks of
    bounded size, where their rows are collected alongside the aggregates and then exploded.
    """

    def aggregate_without_join(partitioned: DataFrame) -> DataFrame:
        groups = partitioned.groupBy(*keys).agg(
            F.collect_list(F.struct(*df.columns)).alias("_rows"), *aggregates
        )
        return groups.select(F.inline("_rows"), *groups.columns[len(keys) + 1 :])

    if sizes is not None and sizes.rows > get_rows_per_task(df.sparkSession):
        return sizes.route(
            df,
            aggregate_without_join,
            lambda hot_df: with_group_aggregates(
                hot_df, keys, *aggregates, spread_by=spread_by
            ),
        )
    if spread_by is None:
        return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys, "left")
    salted = df.withColumn("_salt", F.xxhash64(spread_by).bitwiseAND(_NUM_SALTS - 1))
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.explode(F.collect_set("_salt")).alias("_salt")
    )
    return join_null_safe(salted, groups, [*keys, "_salt"], "left").drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed `df` to a lookup table with one row per `key`. Reads `df` twice.

    Rows are salted by `spread_by`, and each lookup row is replicated only for the salts that occur with its key.
    """
    salted = df.withColumn("_salt", F.xxhash64(spread_by).bitwiseAND(_NUM_SALTS - 1))
    salts = salted.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    replicated_lookup = salts.join(lookup, key).withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in other queries."""
    return df.agg(aggregate).scalar()


def distinct_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of `key`, hinted so that a semi or anti join never sorts the other side.

    The keys are counted eagerly and broadcast only if they are within the rows-per-task target.
    """
    keys = df.select(key).distinct()
    return keys.hint(
        "broadcast"
        if keys.count() <= get_rows_per_task(df.sparkSession)
        else "shuffle_hash"
    )


def filter_by_keys(
    df: DataFrame,
    key: str,
    keys_df: DataFrame,
    max_in_list_keys: int = MAX_IN_LIST_KEYS,
) -> DataFrame:
    """Return the rows whose `key` appears in the single-column `keys_df`.

    Up to `max_in_list_keys` keys use an IN filter, which is pushed down to skip row groups. Larger sets use a semi join.
    """
    key_values = [value for (value,) in keys_df.take(max_in_list_keys + 1)]
    if len(key_values) <= max_in_list_keys:
        return df.filter(F.col(key).isin(key_values))
    return df.join(keys_df.toDF(key), key, "left_semi").select(*df.columns)
