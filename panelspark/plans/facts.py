"""Daily fact tables of the star schema: cases and deaths, vaccinations, and policy.

The first two are partitioned by `feed_code`, the alpha-2 code from the source feed. They keep that column until
`select_warehouse_columns` drops it, so downstream per-country steps can reuse the partitioning and avoid a shuffle.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, VarcharType

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import days_from_to
from panelspark.functions.numbers import (
    HUNDRED,
    MILLION,
    finite,
    non_negative,
    per_capita,
)
from panelspark.functions.places import is_country
from panelspark.functions.text import parse_compact_date
from panelspark.operators.checks import REASON, TableDeclaration
from panelspark.operators.series import (
    REPORTED_COLUMN,
    TimeSeriesSpec,
    fill_missing_dates,
    with_period_growth,
)
from panelspark.sources.feeds import (
    CASE_COUNTS,
    CASE_MEASURES,
    POLICY,
    POLICY_INDEXES,
    VACCINATION_COUNTS,
    VACCINATION_MEASURES,
)
from panelspark.sources.workspace import materialize

CAMPAIGN_START = datetime.date(2020, 12, 2)
CAMPAIGN_END = datetime.date(2022, 9, 16)

FEED_CODE = "feed_code"
NEW_DOSES = "new_vaccine_doses_administered"
TOTAL_DOSES = "cumulative_vaccine_doses_administered"
DOSES_PER_HUNDRED = "cumulative_vaccine_doses_administered_per_hundred"

CASE_SERIES = TimeSeriesSpec("country_code", date="date_reported")
PLACE_SERIES = TimeSeriesSpec("location_key", date="date")
POLICY_SERIES = TimeSeriesSpec("countrycode", date="date")
_NATIONAL_SERIES = TimeSeriesSpec(FEED_CODE, date="date")


def _prefix_measures(prefixes: Sequence[str], measures: Sequence[str]) -> list[str]:
    return [f"{prefix}_{measure}" for prefix in prefixes for measure in measures]


_CASE_RATE_INPUTS = _prefix_measures(["new", "cumulative", "weekly"], CASE_MEASURES)
_VACCINATION_WEEKLY_COLUMNS = _prefix_measures(
    ["weekly", "weekly_pct_growth"], VACCINATION_MEASURES
)
_VACCINATION_RATE_INPUTS = [
    *_prefix_measures(["new", "weekly"], VACCINATION_MEASURES),
    TOTAL_DOSES,
]

# Schema and primary key of the case fact table in a relational warehouse.
CASE_FACT_DECLARATION = TableDeclaration(
    columns={
        "date_reported": DateType(),
        **dict.fromkeys(["country", "country_code", "who_region"], VarcharType(255)),
        **dict.fromkeys([*CASE_COUNTS, "weekly_cases", "weekly_deaths"], IntegerType()),
        **dict.fromkeys(
            ["weekly_pct_growth_cases", "weekly_pct_growth_deaths"], DoubleType()
        ),
        "population": IntegerType(),
        **{f"{measure}_per_million": DoubleType() for measure in _CASE_RATE_INPUTS},
    },
    key=("date_reported", "country_code"),
    renames={"country_name": "country"},
)


def clean_daily_cases(cases: DataFrame) -> DataFrame:
    """Deduplicate the case feed to one row per code and day, and replace negative daily counts with null."""
    return _nullify_negatives(CASE_SERIES.drop_copies(cases), CASE_MEASURES)


def partition_daily_cases_by_code(cases: DataFrame, to_fill: bool = False) -> DataFrame:
    """Return the `clean_daily_cases` rows that have a country code, partitioned by that code.

    Set `to_fill` to size the partitions for the rows that a subsequent `fill_missing_dates` call will add.
    """
    partition_fn = (
        CASE_SERIES.gather_to_fill if to_fill else CASE_SERIES.gather_identified
    )
    return _nullify_negatives(partition_fn(cases), CASE_MEASURES)


def case_fact(
    cases: DataFrame, location: DataFrame, population: DataFrame
) -> DataFrame:
    """Build one row per code and reported day with counts, weekly sums and growth, population and rates per million.

    Weekly windows span seven rows regardless of dates. Codes missing from `location` keep their rows and weekly
    metrics, with a null alpha-3 code and null rates. Rows with a null code do not form a single series, so their
    weekly metrics are null.
    """
    return build_case_fact_from_deduplicated(
        CASE_SERIES.gather(cases), location, population
    )


def build_case_fact_from_deduplicated(
    cases: DataFrame, location: DataFrame, population: DataFrame
) -> DataFrame:
    """Build `case_fact` from a feed that is already unique by code and day."""
    daily_cases = _nullify_negatives(cases, CASE_MEASURES).withColumnRenamed(
        "country_code", FEED_CODE
    )
    with_growth = with_period_growth(
        daily_cases,
        TimeSeriesSpec(FEED_CODE, date="date_reported"),
        _get_daily_columns(CASE_MEASURES),
    )
    weekly_columns = _prefix_measures(["weekly", "weekly_pct_growth"], CASE_MEASURES)
    return join_country_dimensions(
        with_growth, location, population, "date_reported"
    ).select(
        "date_reported",
        "who_region",
        *CASE_COUNTS,
        *_nullify_unless(F.col(FEED_CODE).isNotNull(), weekly_columns),
        "country_code",
        "country_name",
        "population",
        *(
            per_capita(measure, "population", MILLION).alias(f"{measure}_per_million")
            for measure in _CASE_RATE_INPUTS
        ),
        FEED_CODE,
    )


def build_vaccination_table(
    vaccinations: DataFrame,
    location: DataFrame,
    population: DataFrame,
    start: datetime.date = CAMPAIGN_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Build one row per country and day from `start` to `end`: counts, weekly sums and growth, and rates per hundred.

    `end` defaults to the latest date reported by any country. Subdivisions are excluded rather than rolled up. Days
    without a report have null counts and a null country name. Codes missing from `location` have a null alpha-3 code
    and null weekly metrics; as a group, they also cover every date.
    """
    reports = _get_national_reports(vaccinations)
    # A single scan of the keys gives the row count, the latest date, the dates of unmatched codes and duplicate skew.
    code_stats = materialize(
        reports.groupBy(FEED_CODE).agg(
            *alias_columns(rows=F.count("*"), dates=F.collect_set("date"))
        )
    )
    max_date = F.max(F.array_max("dates"))
    filled_row_count = F.count("*") * (
        F.datediff(F.lit(end) if end else max_date, F.lit(start)) + 1
    )
    row_estimate = F.greatest(total("rows"), filled_row_count)
    row_count, max_rows_per_code, last_epoch_day = code_stats.agg(
        row_estimate, F.max("rows"), F.unix_date(max_date)
    ).first()
    first_day = F.lit(start)
    last_day = F.lit(end) if end else F.date_from_unix_date(F.lit(last_epoch_day))

    partitioned = _NATIONAL_SERIES.gather_counted(
        reports, row_count, max_rows_per_code or 0
    )
    gap_filled = fill_missing_dates(partitioned, _NATIONAL_SERIES, first_day, last_day)
    with_growth = with_period_growth(
        gap_filled, _NATIONAL_SERIES, _get_daily_columns(VACCINATION_MEASURES)
    )
    is_matched = F.col("country_code").isNotNull()
    is_reported = F.col(REPORTED_COLUMN)
    vaccination_fact = (
        join_country_dimensions(with_growth, location, population, "date")
        .filter(is_matched | is_reported)
        .select(
            "date",
            *VACCINATION_COUNTS,
            *_nullify_unless(is_reported, ["country_name"]),
            "country_code",
            *_nullify_unless(is_matched, _VACCINATION_WEEKLY_COLUMNS),
            "population",
            *(
                per_capita(name, "population", HUNDRED).alias(f"{name}_per_hundred")
                for name in _VACCINATION_RATE_INPUTS
            ),
            FEED_CODE,
        )
    )
    missing_dates = _find_days_without_unmatched_codes(
        code_stats, location, days_from_to(first_day, last_day)
    )
    return vaccination_fact.unionByName(missing_dates, allowMissingColumns=True)


def build_dose_reports(
    vaccinations: DataFrame,
    location: DataFrame,
    population: DataFrame,
    start: datetime.date = CAMPAIGN_START,
) -> DataFrame:
    """Return the daily and total doses of `build_vaccination_table` for known countries and reported days only.

    This is sufficient for lookups by country and day, and requires neither gap filling nor weekly windows.
    """
    reports = _NATIONAL_SERIES.gather(
        _get_national_reports(vaccinations).filter(F.col("date") >= start)
    )
    rate = per_capita(TOTAL_DOSES, "population", HUNDRED).alias(DOSES_PER_HUNDRED)
    matched = filter_known_countries(
        join_country_dimensions(reports, location, population, "date")
    )
    return matched.select(
        "date", "country_code", NEW_DOSES, TOTAL_DOSES, rate, FEED_CODE
    )


def cast_policy_columns(policy: DataFrame) -> DataFrame:
    """Select the policy identifiers and four indexes, and parse dates. Bad dates and non-finite indexes become null."""
    indexes = {index: finite(index) for index in POLICY_INDEXES}
    return policy.select(*POLICY.columns).withColumns(
        {"date": parse_compact_date("date"), **indexes}
    )


def build_policy_table(policy: DataFrame) -> DataFrame:
    """Deduplicate the output of `cast_policy_columns` to one row per country and valid date."""
    return POLICY_SERIES.gather(cast_policy_columns(policy)).filter(
        F.col("date").isNotNull()
    )


def get_rejected_policy_rows(policy: DataFrame) -> DataFrame:
    """Return the distinct rows rejected by `build_policy_table`, with the rejection reason."""
    rejected = POLICY_SERIES.drop_copies(
        policy.filter(parse_compact_date("date").isNull())
    )
    return rejected.withColumn(REASON, F.lit("date is not a real yyyyMMdd date"))


def join_country_dimensions(
    df: DataFrame, location: DataFrame, population: DataFrame, date_col: str
) -> DataFrame:
    """Join on `feed_code` to add the alpha-3 `country_code`, `country_name` and the `population` for the row's year.

    The dimensions grow with the number of countries, so they are not broadcast. Aggregating them to one row per
    country makes the code the only join key, and the daily tables are already partitioned by it. A shuffle hash
    join then avoids shuffling or reordering the daily rows.
    """
    names = location.select(
        F.col("alpha_2").alias(FEED_CODE),
        *alias_columns(country_code="alpha_3", country_name="country"),
    )
    country_dim = names.join(build_population_maps(population), "country_code", "left")
    joined = df.join(country_dim.hint("shuffle_hash"), FEED_CODE, "left")
    return joined.withColumn("population", lookup_population(date_col)).drop(
        "populations"
    )


def build_population_maps(population: DataFrame) -> DataFrame:
    """Return one row per alpha-3 `country_code` with `populations`, a small map from calendar year to population."""
    population_map = F.map_from_entries(
        F.collect_list(F.struct("year", "population"))
    ).alias("populations")
    return population.groupBy(F.col("country").alias("country_code")).agg(
        population_map
    )


def lookup_population(date_col: str) -> Column:
    """Look up the population for the year of `date_col`. Requires a prior join with `build_population_maps`."""
    return F.try_element_at("populations", F.year(date_col))


def with_regions(df: DataFrame, location: DataFrame) -> DataFrame:
    """Add each country's `region` and `sub_region`."""
    join_key, dim_key = (
        (FEED_CODE, "alpha_2")
        if FEED_CODE in df.columns
        else ("country_code", "alpha_3")
    )
    return df.join(
        location.select(F.col(dim_key).alias(join_key), "region", "sub_region"),
        join_key,
        "left",
    )


def filter_known_countries(df: DataFrame) -> DataFrame:
    """Keep the rows whose code matched the location dimension."""
    return df.filter(F.col("country_code").isNotNull())


def get_country_series_spec(df: DataFrame, date_col: str) -> TimeSeriesSpec:
    """Return the series spec for known countries, keyed to reuse a newly built daily table's partitioning."""
    return TimeSeriesSpec(
        *(key for key in (FEED_CODE, "country_code") if key in df.columns),
        date=date_col,
    )


def select_warehouse_columns(df: DataFrame) -> DataFrame:
    """Drop the internal `feed_code` column from a daily table, leaving the warehouse columns."""
    return df.drop(FEED_CODE)


def _get_daily_columns(measures: Sequence[str]) -> dict[str, str]:
    return {measure: f"new_{measure}" for measure in measures}


def _nullify_negatives(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: non_negative(name) for name in _get_daily_columns(measures).values()}
    )


def _get_national_reports(vaccinations: DataFrame) -> DataFrame:
    country_rows = vaccinations.filter(is_country("location_key"))
    reports = country_rows.select(
        F.col("location_key").alias(FEED_CODE), "date", *VACCINATION_COUNTS
    )
    return _nullify_negatives(reports, VACCINATION_MEASURES)


def _nullify_unless(condition: Column, columns: Sequence[str]) -> list[Column]:
    return [F.when(condition, F.col(name)).alias(name) for name in columns]


def _find_days_without_unmatched_codes(
    code_stats: DataFrame, location: DataFrame, date_range: Column
) -> DataFrame:
    """Return the dates in `date_range` with no report from an unmatched code, or no rows if every code is matched.

    `code_stats` holds one set of dates per code, bounded by the calendar, so the join shuffles no duplicate rows.
    """
    code_stats = code_stats.withColumnRenamed(FEED_CODE, "alpha_2")
    unmatched_dates = code_stats.join(location, "alpha_2", "left_anti").select(
        F.explode("dates").alias("date")
    )
    covered_dates = unmatched_dates.agg(F.collect_set("date").alias("covered")).filter(
        F.size("covered") > 0
    )
    return covered_dates.select(
        F.array_except(date_range, "covered").alias("days")
    ).select(F.explode("days").alias("date"))
