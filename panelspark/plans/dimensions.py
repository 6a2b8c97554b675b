"""Country and date dimension tables: location, population, GDP growth and calendar."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import FIRST_HALF_SEMESTER, calendar_parts, days_from_to
from panelspark.functions.numbers import finite, whole_number
from panelspark.functions.text import null_if_empty, parse_numeric_code
from panelspark.operators.years import forward_fill_years, pivot_years, unpivot_years
from panelspark.sources.feeds import GDP_GROWTH, INDICATOR_YEARS

CALENDAR_START = datetime.date(2019, 1, 1)
CALENDAR_END = datetime.date(2023, 12, 31)

_REGION_LEVELS = ("region", "sub_region", "intermediate_region")


def build_location_dim(locations: DataFrame) -> DataFrame:
    """Build the location dimension: one row per country, with integer numeric codes and nulls for unknown regions."""
    return locations.select(
        F.col("name").alias("country"),
        "alpha_2",
        "alpha_3",
        *alias_columns(
            country_code=parse_numeric_code("country_code"),
            iso_3166_2=null_if_empty("iso_3166_2"),
        ),
        *(null_if_empty(level).alias(level) for level in _REGION_LEVELS),
        *(
            parse_numeric_code(f"{level}_code").alias(f"{level}_code")
            for level in _REGION_LEVELS
        ),
    )


def build_population_by_year(population: DataFrame) -> DataFrame:
    """Build the denominator table for per-capita rates: `country` (alpha-3 code), `year` and `population`.

    The last published year is forward-filled to the end of the calendar. Years without a valid value stay null.
    """
    forward_filled = forward_fill_years(
        population, INDICATOR_YEARS[-1], CALENDAR_END.year
    )
    unpivoted = unpivot_years(forward_filled, ["economy"], "population")
    return unpivoted.select(
        *alias_columns(
            country="economy", year="year", population=whole_number("population")
        )
    )


def pivot_indicator_by_year(
    indicators: DataFrame, indicator: str = GDP_GROWTH
) -> DataFrame:
    """Pivot one indicator into a wide table with one row per economy and one column per year."""
    indicator_rows = indicators.filter(F.col("indicator") == indicator)
    return pivot_years(
        indicator_rows,
        ["economy"],
        finite("value"),
        INDICATOR_YEARS,
        F.min("country").alias("country"),
    )


def time_dim(
    spark: SparkSession,
    start: datetime.date = CALENDAR_START,
    end: datetime.date = CALENDAR_END,
    first_half: int = FIRST_HALF_SEMESTER,
) -> DataFrame:
    """Build the daily time dimension with week, month, trimester, semester and year; see `calendar_parts`."""
    date_spine = spark.range(1, numPartitions=1).select(
        F.explode(days_from_to(F.lit(start), F.lit(end))).alias("date")
    )
    return date_spine.withColumns(calendar_parts("date", first_half))
