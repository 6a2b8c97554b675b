"""Analyses of government policy indexes and their relationship to health and economic outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.functions.numbers import MILLION, null_if_non_positive, safe_divide
from panelspark.operators.correlation import compute_correlations
from panelspark.operators.series import with_run_number
from panelspark.operators.sizing import repartition_by_keys
from panelspark.operators.years import format_year_column
from panelspark.plans.facts import (
    CASE_SERIES,
    POLICY_SERIES,
    get_country_series_spec,
    clean_daily_cases,
    filter_known_countries,
    lookup_population,
    build_population_maps,
)
from panelspark.plans.star import (
    COUNTRY_DAY_KEYS,
    join_daily_tables,
    select_policy_indexes,
)
from panelspark.sources.feeds import INDICATOR_YEARS, POLICY_INDEXES

STRINGENCY = "stringencyindex_average"
WEEKLY_LAGS = tuple(weeks * DAYS_PER_WEEK for weeks in range(9))

# Indexes have two decimal places, so a tolerance of half that precision absorbs floating-point subtraction error.
_INDEX_TOLERANCE = 0.005


def find_unchanged_periods(policy: DataFrame) -> DataFrame:
    """Collapse the policy table into periods of consecutive days on which all four indexes are unchanged."""
    window = POLICY_SERIES.in_order
    indexes = F.struct(*POLICY_INDEXES)
    continues_run = (F.datediff("date", F.lag("date").over(window)) == 1) & (
        indexes == F.lag(indexes).over(window)
    )
    return (
        with_run_number(
            policy.select("countrycode", "date", *POLICY_INDEXES),
            POLICY_SERIES,
            ~continues_run,
        )
        .groupBy("countrycode", "run")
        .agg(
            *alias_columns(
                valid_from=F.min("date"),
                valid_to=F.max("date"),
                days=F.count("*").cast("int"),
            ),
            *(F.max(index).alias(index) for index in POLICY_INDEXES),
        )
        .drop("run")
    )


def compute_lagged_correlations(
    policy: DataFrame,
    case_fact: DataFrame,
    lags: Sequence[int] = WEEKLY_LAGS,
    rows: int = 0,
) -> DataFrame:
    """Correlate lagged stringency with case and death growth, per country and for each of `lags` (in days).

    The tables are unioned into one time series per country, so all lags are computed with a single shuffle.
    `rows` is their estimated combined row count and determines the number of shuffle partitions.
    """
    outcomes = ["weekly_pct_growth_cases", "weekly_pct_growth_deaths"]
    growth = filter_known_countries(case_fact).select(*COUNTRY_DAY_KEYS, *outcomes)
    combined = growth.unionByName(
        select_policy_indexes(policy, [STRINGENCY]), allowMissingColumns=True
    )
    partitioned = repartition_by_keys(combined, CASE_SERIES.keys, rows)
    lag_columns = {lag: f"stringency_{lag}" for lag in lags}
    lagged = partitioned.withColumns(
        {
            name: CASE_SERIES.days_before(STRINGENCY, lag)
            for lag, name in lag_columns.items()
        }
    )
    return compute_correlations(lagged, ["country_code"], lag_columns, outcomes).select(
        "country_code",
        "outcome",
        F.col("factor").alias("lag_days"),
        "pairs",
        "correlation",
    )


def compute_tightening_outcomes(
    policy: DataFrame,
    cases: DataFrame,
    location: DataFrame,
    min_increase: float = 10,
    window_days: int = 4 * DAYS_PER_WEEK,
) -> DataFrame:
    """Average daily cases over `window_days` before and after each one-day stringency rise of at least `min_increase`."""
    window = POLICY_SERIES.in_order
    is_consecutive_day = F.datediff("date", F.lag("date").over(window)) == 1
    increase = F.when(
        is_consecutive_day, F.col(STRINGENCY) - F.lag(STRINGENCY).over(window)
    )
    tightenings = (
        policy.select("countrycode", "date", increase.alias("rise"))
        .filter(F.col("rise") >= min_increase - _INDEX_TOLERANCE)
        .join(
            location.select(
                *alias_columns(countrycode="alpha_3", country_code="alpha_2")
            ),
            "countrycode",
            "left",
        )
    )
    # Explode the day offsets around each tightening to turn a range join into an equi-join with bounded fan-out.
    exploded = tightenings.withColumn(
        "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
    )
    daily_cases = clean_daily_cases(cases).select(*COUNTRY_DAY_KEYS, "new_cases")
    before = F.when(F.col("offset") < 0, F.col("new_cases"))
    after = F.when(F.col("offset") > 0, F.col("new_cases"))
    return (
        join_daily_tables(
            exploded.withColumn("date_reported", F.date_add("date", "offset")),
            daily_cases,
            "left",
        )
        .groupBy("countrycode", "date", "rise")
        .agg(
            *alias_columns(
                days_before=F.count(before).cast("int"), mean_before=F.avg(before)
            ),
            *alias_columns(
                days_after=F.count(after).cast("int"), mean_after=F.avg(after)
            ),
        )
    )


def aggregate_indexes_by_region(
    policy: DataFrame, location: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute the monthly mean of each index per region, weighting each country-day by the country's population."""
    monthly_totals = policy.groupBy(
        *alias_columns(country_code="countrycode", month_start=F.trunc("date", "month"))
    ).agg(
        *(F.sum(index).alias(f"sum_{index}") for index in POLICY_INDEXES),
        *(F.count(index).alias(f"days_{index}") for index in POLICY_INDEXES),
    )
    regions = location.select(F.col("alpha_3").alias("country_code"), "region")
    countries = regions.join(build_population_maps(population), "country_code")
    unpivoted_indexes = stack_rows(
        {"index_name": F.lit(index), "sum": f"sum_{index}", "days": f"days_{index}"}
        for index in POLICY_INDEXES
    )
    weighted_mean = F.sum(F.col("sum") * F.col("weight")) / F.sum(
        F.col("days") * F.col("weight")
    )
    return (
        monthly_totals.join(countries.hint("shuffle_hash"), "country_code")
        .select(
            "region",
            "month_start",
            lookup_population("month_start").cast("double").alias("weight"),
            unpivoted_indexes,
        )
        .filter((F.col("days") > 0) & (F.col("weight") > 0))
        .groupBy("region", "month_start", "index_name")
        .agg(*alias_columns(countries=F.count("*"), weighted_mean=weighted_mean))
    )


def compare_economy_and_mortality(
    case_fact: DataFrame, policy: DataFrame, gdp_growth: DataFrame
) -> DataFrame:
    """Join each country's yearly deaths and economic support with its GDP growth for that year and the 2019 baseline."""
    deaths = (
        filter_known_countries(case_fact)
        .filter(F.year("date_reported").isin(*INDICATOR_YEARS))
        .groupBy(
            *get_country_series_spec(case_fact, "date_reported").keys,
            F.year("date_reported").alias("year"),
        )
        .agg(
            *alias_columns(
                deaths=total("new_deaths"),
                population=F.max(null_if_non_positive("population")),
            )
        )
    )
    economic_support = policy.groupBy(
        *alias_columns(country_code="countrycode", year=F.year("date"))
    ).agg(F.avg("economicsupportindex").alias("mean_economic_support"))
    yearly_growth = F.coalesce(
        *(
            F.when(F.col("year") == year, F.col(format_year_column(year)))
            for year in INDICATOR_YEARS
        )
    )
    return (
        deaths.join(economic_support, ["country_code", "year"], "left")
        .join(
            gdp_growth.withColumnRenamed("economy", "country_code"),
            "country_code",
            "left",
        )
        .select(
            "country_code",
            "year",
            "deaths",
            safe_divide("deaths", "population", MILLION).alias("deaths_per_million"),
            "mean_economic_support",
            *alias_columns(
                gdp_growth=yearly_growth, gdp_growth_2019=format_year_column(2019)
            ),
        )
    )
