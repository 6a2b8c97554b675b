"""Compute multiple correlations per group in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import pearson_correlation
from panelspark.functions.columns import alias_columns, stack_rows

MIN_PAIRS = 30


def compute_correlations(
    df: DataFrame,
    keys: Sequence[str],
    factors: Mapping[str | int, str],
    outcomes: Sequence[str],
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Compute the Pearson correlation of each factor with each outcome per group, using rows where both are non-null.

    `factors` maps labels to columns. The result has `factor`, `outcome`, `pairs` and `correlation`, which is null
    if there are fewer than `min_pairs` pairs or either variable is constant. Combinations with no pairs are omitted.
    """
    stacked_factors = stack_rows(
        {"factor": F.lit(label), "_x": column} for label, column in factors.items()
    )
    stacked_outcomes = stack_rows(
        {"outcome": F.lit(column), "_y": column} for column in outcomes
    )
    pairs = (
        df.select(*keys, *outcomes, stacked_factors)
        .filter(F.col("_x").isNotNull())
        .select(*keys, "factor", "_x", stacked_outcomes)
        .filter(F.col("_y").isNotNull())
    )
    correlation = F.when(F.count("*") >= min_pairs, pearson_correlation("_x", "_y"))
    return pairs.groupBy(*keys, "factor", "outcome").agg(
        *alias_columns(pairs=F.count("*"), correlation=correlation)
    )
