"""Star schema queries: the wide table, rollups by region and period, and each country's latest status."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import (
    latest_non_null_value,
    latest_non_null_date,
    total,
)
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.dates import MONTHS_IN_PERIOD, period_start
from panelspark.functions.numbers import MILLION, null_if_non_positive, safe_divide
from panelspark.operators.series import (
    TimeSeriesSpec,
    pack_daily_values,
    join_packed_values,
)
from panelspark.plans.dimensions import CALENDAR_END, CALENDAR_START
from panelspark.plans.facts import (
    DOSES_PER_HUNDRED,
    FEED_CODE,
    NEW_DOSES,
    POLICY_SERIES,
    TOTAL_DOSES,
    get_country_series_spec,
    filter_known_countries,
    cast_policy_columns,
    with_regions,
)
from panelspark.sources.feeds import CASE_MEASURES, POLICY_INDEXES

COUNTRY_DAY_KEYS = ["country_code", "date_reported"]

# Spark SQL for yearly metrics per region, referencing the warehouse tables by name. Unioning the daily tables includes
# dates that are missing from some of them and avoids a task having to buffer and sort each table's aggregates.
YEARLY_REPORT_SQL = """
WITH days (country_code, date, cases, deaths, doses, stringency) AS (
    SELECT country_code, date_reported, new_cases, new_deaths, NULL, NULL FROM cases_deaths
    UNION ALL
    SELECT country_code, date, NULL, NULL, new_vaccine_doses_administered, NULL FROM vaccinations
    UNION ALL
    SELECT countrycode, date, NULL, NULL, NULL, stringencyindex_average FROM government_measures
),
years AS (
    SELECT
        country_code,
        year(date) AS year,
        sum(cases) AS cases,
        sum(deaths) AS deaths,
        sum(doses) AS doses,
        sum(stringency) AS stringency,
        count(stringency) AS policy_days
    FROM days
    GROUP BY ALL
)
SELECT /*+ SHUFFLE_HASH(regions) */
    region,
    year,
    count(*) AS countries,
    sum(cases) AS cases,
    sum(deaths) AS deaths,
    sum(doses) AS doses,
    try_divide(sum(stringency), sum(policy_days)) AS mean_stringency
FROM years
JOIN (SELECT alpha_3 AS country_code, region FROM location) AS regions USING (country_code)
GROUP BY ALL
"""


def select_vaccination_measures(
    vaccinations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Select vaccination measures for known countries, with the join keys named as in the case fact."""
    return filter_known_countries(vaccinations).select(
        "country_code", F.col("date").alias("date_reported"), *measures
    )


def select_policy_indexes(policy: DataFrame, indexes: Sequence[str]) -> DataFrame:
    """Select policy indexes, with the join keys named as in the case fact."""
    return policy.select(
        *alias_columns(country_code="countrycode", date_reported="date"), *indexes
    )


def join_daily_tables(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two daily tables on country and day.

    Daily series compress so well that Spark can mistake millions of rows for a small table. The sort-merge join hint
    prevents it from broadcasting them.
    """
    return left.join(right.hint("merge"), COUNTRY_DAY_KEYS, how)


def build_wide_table(
    case_fact: DataFrame,
    vaccinations: DataFrame,
    policy: DataFrame,
    location: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Enrich each case fact row with that day's doses and policy indexes, plus region and calendar attributes.

    Freshly built tables are already partitioned by country, so their joins reuse that partitioning. Tables read from
    storage need one shuffle on country and date. Only the calendar is broadcast, as no other table has a fixed size.
    """
    fact_columns = [
        "population",
        "new_cases",
        "new_deaths",
        "weekly_cases_per_million",
        "weekly_deaths_per_million",
    ]
    dose_columns = [NEW_DOSES, DOSES_PER_HUNDRED]
    dimension_columns = [
        "region",
        "sub_region",
        "week",
        "month",
        "trimester",
        "semester",
        "year",
    ]
    wide = with_regions(case_fact, location)
    if FEED_CODE in case_fact.columns:
        code_lookup = location.select(
            F.col("alpha_2").alias(FEED_CODE), F.col("alpha_3").alias("countrycode")
        )
        packed_policy = pack_daily_values(policy, POLICY_SERIES, POLICY_INDEXES).join(
            code_lookup.hint("merge"), "countrycode"
        )
        for packed in (
            pack_daily_values(
                vaccinations, TimeSeriesSpec(FEED_CODE, date="date"), dose_columns
            ),
            packed_policy,
        ):
            wide = join_packed_values(
                wide, packed, TimeSeriesSpec(FEED_CODE, date="date_reported")
            )
    else:
        for daily_table in (
            select_vaccination_measures(vaccinations, dose_columns),
            select_policy_indexes(policy, POLICY_INDEXES),
        ):
            wide = join_daily_tables(wide, daily_table, "left")
    wide = wide.join(
        F.broadcast(calendar.withColumnRenamed("date", "date_reported")),
        "date_reported",
        "left",
    )
    id_columns = ["date_reported", "country_code", "country_name"]
    return wide.select(
        *id_columns, *fact_columns, *dose_columns, *POLICY_INDEXES, *dimension_columns
    )


def rollup_by_region_and_period(
    case_fact: DataFrame,
    location: DataFrame,
    start: datetime.date = CALENDAR_START,
    end: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Roll up cases, deaths and rates to world, region and sub-region level, at four time granularities.

    Rates are recomputed from the sums, using only countries with a known population. Daily rows are pre-aggregated
    by country and period, so each country and its population are counted once without a distinct count.
    """
    country_keys = get_country_series_spec(case_fact, "date_reported").keys
    daily_cases = filter_known_countries(case_fact).filter(
        F.col("date_reported").between(start, end)
    )
    monthly_totals = daily_cases.groupBy(
        *country_keys, F.trunc("date_reported", "month").alias("month")
    ).agg(
        *alias_columns(
            cases=total("new_cases"),
            deaths=total("new_deaths"),
            population=F.max(null_if_non_positive("population")),
        )
    )
    periods = stack_rows(
        {"period_level": F.lit(period), "period_start": period_start("month", period)}
        for period in MONTHS_IN_PERIOD
    )
    period_keys = ["period_level", "period_start"]
    sums = [F.sum(measure).alias(measure) for measure in CASE_MEASURES]
    population = F.max("population").alias("population")
    country_totals = (
        monthly_totals.select("*", periods)
        .groupBy(*country_keys, *period_keys)
        .agg(*sums, population)
    )

    geo_keys = ["region", "sub_region"]
    grouping_sets = [[*geo_keys, *period_keys], ["region", *period_keys], period_keys]
    geo_level = F.when(F.grouping("region") == 1, "world").when(
        F.grouping("sub_region") == 1, "region"
    )
    numerators = {
        measure: F.sum(F.when(F.col("population").isNotNull(), F.col(measure)))
        for measure in CASE_MEASURES
    }
    rates = {
        f"{measure}_per_million": safe_divide(count, F.sum("population"), MILLION)
        for measure, count in numerators.items()
    }
    metrics = {
        "countries": F.count("*"),
        **dict(zip(CASE_MEASURES, sums)),
        "population": F.sum("population"),
        **rates,
    }
    return (
        with_regions(country_totals, location)
        .groupingSets(grouping_sets, *geo_keys, *period_keys)
        .agg(*alias_columns(geo_level=geo_level.otherwise("sub_region"), **metrics))
        .select("geo_level", *geo_keys, *period_keys, *metrics)
    )


def get_latest_status(
    location: DataFrame, cases: DataFrame, vaccinations: DataFrame, policy: DataFrame
) -> DataFrame:
    """Return each country's latest non-null totals and stringency, each with its own date.

    The three daily tables are the raw feeds. Duplicates do not affect the latest value, so no deduplication is needed.
    """
    latest_counts = cases.groupBy(F.col("country_code").alias("alpha_2")).agg(
        *alias_columns(
            cumulative_cases=latest_non_null_value("cumulative_cases", "date_reported"),
            cases_date=latest_non_null_date("cumulative_cases", "date_reported"),
            cumulative_deaths=latest_non_null_value(
                "cumulative_deaths", "date_reported"
            ),
            deaths_date=latest_non_null_date("cumulative_deaths", "date_reported"),
        )
    )
    latest_doses = vaccinations.groupBy(F.col("location_key").alias("alpha_2")).agg(
        *alias_columns(
            cumulative_doses=latest_non_null_value(TOTAL_DOSES, "date"),
            doses_date=latest_non_null_date(TOTAL_DOSES, "date"),
        )
    )
    latest_stringency = (
        cast_policy_columns(policy)
        .groupBy(F.col("countrycode").alias("alpha_3"))
        .agg(
            latest_non_null_value("stringencyindex_average", "date").alias(
                "stringency"
            ),
            latest_non_null_date("stringencyindex_average", "date").alias(
                "stringency_date"
            ),
        )
    )
    return (
        location.select("alpha_2", "alpha_3", F.col("country").alias("country_name"))
        .join(latest_counts, "alpha_2", "left")
        .join(latest_doses, "alpha_2", "left")
        .join(latest_stringency, "alpha_3", "left")
        .drop("alpha_2")
        .withColumnRenamed("alpha_3", "country_code")
    )
