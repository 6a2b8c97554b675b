"""Reshape yearly indicators between wide format (columns such as `yr2020`) and long format (one row per year)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import stack_rows

_YEAR_COLUMN_PATTERN = re.compile(r"yr(\d{4})", re.IGNORECASE)


def format_year_column(year: int) -> str:
    """Return the column name for a year."""
    return f"yr{year}"


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    years: Sequence[int],
    *aggregates: Column,
) -> DataFrame:
    """Pivot to one row per key present in any of `years`, with `aggregates` followed by a `value` column per year."""
    year_cols = (
        F.max(F.when(F.col("year") == year, value)).alias(format_year_column(year))
        for year in years
    )
    return (
        df.filter(F.col("year").isin(*years))
        .groupBy(*keys)
        .agg(*aggregates, *year_cols)
    )


def forward_fill_years(wide_df: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Copy the values of `from_year`, the last published year, into each later year through `to_year`."""
    return wide_df.withColumns(
        {
            format_year_column(year): F.col(format_year_column(from_year))
            for year in range(from_year, to_year + 1)
        }
    )


def unpivot_years(wide_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot to one row per key and year, with columns `year` and `value_col`. Rows with null values are kept."""
    years = {
        column: int(match[1])
        for column in wide_df.columns
        if (match := _YEAR_COLUMN_PATTERN.fullmatch(column))
    }
    return wide_df.select(
        *keys,
        stack_rows(
            {"year": F.lit(year), value_col: column} for column, year in years.items()
        ),
    )
