"""Size shuffle partitions by row count, so that per-task memory does not grow with the table.

Spark starts with a fixed number of partitions and coalesces them by compressed size. Daily series compress so well
that this leaves millions of rows for one task to sort or hash.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.panelspark.rowsPerTask"
ROWS_PER_TASK = 400_000

_NUM_BUCKETS = 1_024

Transform = Callable[[DataFrame], DataFrame]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task from the session's `ROWS_PER_TASK_SETTING`, defaulting to `ROWS_PER_TASK`."""
    rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    if rows < 1:
        raise ValueError(f"{ROWS_PER_TASK_SETTING} must be at least 1, got {rows}")
    return rows


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return enough partitions for `num_rows`, as a multiple of the core count; `None` defers to Spark if one suffices."""
    min_partitions = math.ceil(num_rows / get_rows_per_task(spark))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / cores) * cores if min_partitions > 1 else None


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by `keys` into enough partitions for about `num_rows` rows. Each group must fit in one task.

    Downstream windows and aggregations whose keys include `keys` need no additional shuffle.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    return df.repartition(num_partitions, *keys) if num_partitions else df


@dataclass(frozen=True)
class GroupSizes:
    """A table's row count and a predicate matching the groups by `keys` that are too large for one task, if any."""

    keys: Sequence[str]
    rows: int
    hot: Column | None

    def route(
        self, df: DataFrame, transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply `transform` to regular groups after `repartition_by_keys`, and `hot_transform` directly to hot groups."""
        if self.hot is None:
            return transform(repartition_by_keys(df, self.keys, self.rows))
        return transform(
            repartition_by_keys(df.filter(~self.hot), self.keys, self.rows)
        ).unionByName(hot_transform(df.filter(self.hot)))


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Eagerly count rows in a fixed number of hash buckets, regardless of key cardinality.

    If a bucket exceeds the median size by more than the rows-per-task target, all of its groups are treated as hot.
    """
    bucket = F.xxhash64(*keys).bitwiseAND(_NUM_BUCKETS - 1)
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = median(
        counts.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)
    ) + get_rows_per_task(df.sparkSession)
    hot_buckets = sorted(
        bucket_id for bucket_id, num_rows in counts.items() if num_rows > threshold
    )
    return GroupSizes(
        keys, sum(counts.values()), bucket.isin(hot_buckets) if hot_buckets else None
    )


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Apply an aggregation whose grouping keys include `keys`, in tasks of bounded size. Reads the key columns twice.

    Hot groups are aggregated map-side before the shuffle.
    """
    return compute_group_sizes(df, keys).route(df, aggregate, aggregate)
