"""Aggregate expressions for series with missing values. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def first_date_where(condition: Column, date: ColumnOrName) -> Column:
    """Return the earliest date on which `condition` is true."""
    return F.min(F.when(condition, as_column(date)))


def latest_non_null_date(value: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the latest date on which `value` is not null."""
    return F.max(_date_if_not_null(value, date))


def latest_non_null_value(value: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the latest non-null value. Totals can be revised downwards, so this may differ from the maximum."""
    return F.max_by(value, _date_if_not_null(value, date))


def pearson_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns; null if either is constant, where `corr` would fail."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def _date_if_not_null(value: ColumnOrName, date: ColumnOrName) -> Column:
    return F.when(as_column(value).isNotNull(), as_column(date))
