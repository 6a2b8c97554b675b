"""Epidemic trends over time, computed directly from the case feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK, week_start
from panelspark.functions.numbers import HUNDRED, non_negative, safe_divide
from panelspark.operators.series import (
    TimeSeriesSpec,
    fill_missing_dates,
    rolling_mean,
    rolling_sum,
    with_period_growth,
    with_run_number,
)
from panelspark.plans.facts import (
    CASE_SERIES,
    partition_daily_cases_by_code,
    clean_daily_cases,
)
from panelspark.plans.star import COUNTRY_DAY_KEYS
from panelspark.sources.feeds import CASE_MEASURES

# Typical lag between a reported case and a reported death.
DEATH_LAG_DAYS = 14

_DAILY_COLUMNS = {measure: f"new_{measure}" for measure in CASE_MEASURES}


def compute_weekly_means(cases: DataFrame) -> DataFrame:
    """Compute each country's seven-row rolling mean of new cases and deaths, allowing one missing or invalid value."""
    window = CASE_SERIES.last_rows(DAYS_PER_WEEK)
    means = (
        rolling_mean(column, window).alias(f"mean_{measure}")
        for measure, column in _DAILY_COLUMNS.items()
    )
    return partition_daily_cases_by_code(cases).select(
        "country_code", "date_reported", *means
    )


def compute_calendar_weekly_growth(cases: DataFrame) -> DataFrame:
    """Compute weekly sums and growth over calendar days, filling in missing dates between a country's reports."""
    filled = fill_missing_dates(
        partition_daily_cases_by_code(cases, to_fill=True).select(
            *COUNTRY_DAY_KEYS, *_DAILY_COLUMNS.values()
        ),
        CASE_SERIES,
    )
    return with_period_growth(filled, CASE_SERIES, _DAILY_COLUMNS).drop(
        *_DAILY_COLUMNS.values()
    )


def redistribute_backlogs(
    cases: DataFrame, min_daily_cases: int = 0, to_fill: bool = False
) -> DataFrame:
    """Distribute each daily count evenly over its own day and the preceding run of zeros, as `spread_cases`.

    Allocations are integers, and the remainder is assigned one case per day to the last days to preserve the total.
    If a run has cases but averages fewer than `min_daily_cases` per day, its zeros are treated as genuine: it is left
    unchanged and flagged `below_floor`. For `to_fill`, see `partition_daily_cases_by_code`.
    """
    new_cases = F.col("new_cases")
    window = CASE_SERIES.in_order
    is_consecutive_day = (
        F.datediff("date_reported", F.lag("date_reported").over(window)) == 1
    )
    previous_day_is_zero = (
        is_consecutive_day & (F.lag(new_cases).over(window) == 0)
    ).eqNullSafe(True)
    run_window = Window.partitionBy("country_code", "run")
    days, backlog = F.col("days"), F.col("backlog")
    last_non_null_date = F.max(
        F.when(new_cases.isNotNull(), F.col("date_reported"))
    ).over(run_window)
    runs = with_run_number(
        partition_daily_cases_by_code(cases, to_fill),
        CASE_SERIES,
        ~previous_day_is_zero,
    ).withColumns(
        {
            "days": F.count(new_cases).over(run_window),
            "backlog": F.sum(new_cases).over(run_window),
            "last_day": last_non_null_date,
        }
    )
    below_floor = (
        (backlog > 0) & (days > 1) & (backlog < days * min_daily_cases)
    ).eqNullSafe(True)
    allocation = F.expr("backlog div days") + (
        F.datediff("last_day", "date_reported") < backlog % days
    ).cast("int")
    spread_cases = F.when(new_cases.isNull() | below_floor, new_cases).otherwise(
        allocation
    )
    return runs.select(
        *COUNTRY_DAY_KEYS,
        new_cases,
        *alias_columns(spread_cases=spread_cases, below_floor=below_floor),
    )


def compute_global_totals(cases: DataFrame) -> DataFrame:
    """Compute global daily, weekly and running totals for every date from the first report to the last.

    The windows use a single partition, but only after the feed has been aggregated to one row per day.
    """
    series = TimeSeriesSpec(date="date_reported")
    sums = (F.sum(column).alias(column) for column in _DAILY_COLUMNS.values())
    totals = (
        clean_daily_cases(cases)
        .groupBy("date_reported")
        .agg(F.count("new_cases").alias("reporting"), *sums)
    )
    weekly = (
        rolling_sum(column, series.last_rows(DAYS_PER_WEEK)).alias(f"weekly_{name}")
        for name, column in _DAILY_COLUMNS.items()
    )
    running = (
        F.sum(column).over(series.so_far).alias(f"running_{name}")
        for name, column in _DAILY_COLUMNS.items()
    )
    return (
        fill_missing_dates(totals, series)
        .fillna(0)
        .select(*totals.columns, *weekly, *running)
    )


def aggregate_by_health_region_and_week(cases: DataFrame) -> DataFrame:
    """Aggregate cases and deaths by WHO region and week, with week-over-week change and share of global cases."""
    weekly_totals = (
        cases.select(
            "country_code", "date_reported", "who_region", *_DAILY_COLUMNS.values()
        )
        .distinct()
        .groupBy("who_region", week_start("date_reported").alias("week_start"))
        .agg(
            *(
                total(non_negative(column)).alias(measure)
                for measure, column in _DAILY_COLUMNS.items()
            )
        )
    )
    prev_week = {
        measure: TimeSeriesSpec("who_region", date="week_start").days_before(
            measure, DAYS_PER_WEEK
        )
        for measure in _DAILY_COLUMNS
    }
    changes = (
        safe_divide(F.col(name) - prev, prev, HUNDRED).alias(f"pct_change_{name}")
        for name, prev in prev_week.items()
    )
    share = safe_divide("cases", F.sum("cases").over(Window.partitionBy("week_start")))
    return weekly_totals.select("*", *changes, share.alias("share_of_cases"))


def compute_quarterly_fatality_rate(
    cases: DataFrame, lag_days: int = DEATH_LAG_DAYS
) -> DataFrame:
    """Compute deaths per hundred cases lagged by `lag_days`, by country and quarter, on days where both are non-null."""
    return (
        partition_daily_cases_by_code(cases)
        .withColumn("lagged_cases", CASE_SERIES.days_before("new_cases", lag_days))
        .dropna(subset=["new_deaths", "lagged_cases"])
        .groupBy(
            "country_code", F.trunc("date_reported", "quarter").alias("quarter_start")
        )
        .agg(
            *alias_columns(
                paired_days=F.count("*"),
                deaths=F.sum("new_deaths"),
                lagged_cases=F.sum("lagged_cases"),
            )
        )
        .withColumn(
            "deaths_per_hundred_cases", safe_divide("deaths", "lagged_cases", HUNDRED)
        )
    )
