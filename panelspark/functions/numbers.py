"""Expressions for cleaning counts and computing rates. Undefined results are null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column

MILLION = 1_000_000
HUNDRED = 100
# Standard normal critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.959964


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers all three."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def non_negative(value: ColumnOrName) -> Column:
    """Replace negative values with null. Feeds report corrections as negative daily counts."""
    value = as_column(value)
    return F.when(value >= 0, value)


def null_if_non_positive(value: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    value = as_column(value)
    return F.when(value > 0, value)


def whole_number(value: ColumnOrName) -> Column:
    """Truncate a double to a bigint, returning null if it is not finite or overflows 64 bits."""
    value = as_column(value)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def round_thousandths(value: Column) -> Column:
    """Round to three decimals by scaling, rounding half to even and scaling back.

    Published figures are defined this way. `round` and `bround` use the decimal representation of a double and can
    give a different last digit.
    """
    return F.rint(value * 1000.0) / 1000.0


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0
) -> Column:
    """Return `scale * numerator / denominator` as an unrounded double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * float(scale), as_column(denominator))


def pct_growth(current: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return percentage growth, or null if `earlier` is 0. The ratio is rounded before it is scaled."""
    return round_thousandths(F.try_divide(current, earlier) - 1.0) * 100.0


def per_capita(value: ColumnOrName, population: ColumnOrName, base: int) -> Column:
    """Return `value` per `base` inhabitants to three decimals, or null if the population is not positive."""
    return round_thousandths(
        as_column(value) / (null_if_non_positive(population) / float(base))
    )
