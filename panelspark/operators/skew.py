"""Hot key detection, so that only groups too large for one task use a slower, skew-safe code path."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LISTED_GROUPS = 64


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys of groups with more than `max_rows` rows. Reads only the key columns and aggregates map-side."""
    return df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)


def build_hot_key_filter(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    max_listed_groups: int = MAX_LISTED_GROUPS,
) -> Column | None:
    """Eagerly find groups with more than `max_rows` rows and return a predicate matching them, or `None` if none exist.

    Up to `max_listed_groups` groups are listed explicitly, so predicate pushdown can skip row groups. Above that
    limit, the predicate matches every row.
    """
    hot_groups = (
        find_hot_keys(df, keys, max_rows).orderBy(*keys).take(max_listed_groups + 1)
    )
    if len(hot_groups) > max_listed_groups:
        return F.lit(True)
    conditions = [
        reduce(and_, (F.col(key).eqNullSafe(F.lit(group[key])) for key in keys))
        for group in hot_groups
    ]
    return reduce(or_, conditions) if conditions else None
