"""Exact order statistics from value counts. Spark's built-in `median` holds a group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.operators.joins import with_group_aggregates

SKETCH_ACCURACY = 10_000


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the count (`rows`), running count (`rows_up_to`) and group total (`rows_in_group`) per group and value.

    The window holds all of a group's distinct values, so use this for columns of bounded cardinality, such as dates.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"), *aggregates)
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "rows_up_to": F.sum("rows").over(running_window),
            "rows_in_group": F.sum("rows").over(group_window),
        }
    )


def percentile_of_counts(value_col: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the smallest value with at least `percent` percent of rows at or below it."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("rows_in_group") * percent,
            F.col(value_col),
        )
    )


def median_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: str | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the `count`, `min`, exact `median` and `max` of each group's non-null values, at any cardinality.

    A quantile sketch first finds guaranteed bounds on the median. Clamping to these bounds preserves the median and
    leaves only about `4 / accuracy` of a group's values distinct, which are then counted exactly.
    For `spread_by`, see `with_group_aggregates`.
    """
    values = df.filter(F.col(value_col).isNotNull()).withColumn(
        "_value", F.col(value_col).cast("double")
    )
    # The sketch's rank error is at most `count / accuracy`. Double it so the bounds include both middle values.
    margin = 2 / accuracy
    bounds = F.percentile_approx(
        "_value", [0.5 - margin, 0.5 + margin], accuracy
    ).alias("_bracket")
    with_bounds = with_group_aggregates(values, keys, bounds, spread_by=spread_by)
    clamped = with_bounds.withColumn(
        "_near",
        F.least(F.greatest("_value", F.get("_bracket", 0)), F.get("_bracket", 1)),
    )

    counts = cumulative_counts(
        clamped, keys, "_near", *alias_columns(min=F.min("_value"), max=F.max("_value"))
    )
    upper_median = F.min(
        F.when(F.col("rows_up_to") * 2 > F.col("rows_in_group"), F.col("_near"))
    )
    median = (percentile_of_counts("_near", 50) + upper_median) / 2
    return counts.groupBy(*keys).agg(
        *alias_columns(
            count=F.sum("rows"), min=F.min("min"), median=median, max=F.max("max")
        )
    )
