"""Deduplicate versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort first), plus `aggregates` over all rows for that key.

    Using `max` makes the selection independent of arrival order and duplicates, and combines map-side even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner"), *aggregates
    )
    return latest.select("*", "_winner.*").select(
        *df.columns, *latest.columns[len(keys) + 1 :]
    )
