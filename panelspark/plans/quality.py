"""Data quality reports for the source feeds."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import first_date_where, total
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.dates import DAYS_PER_WEEK, format_iso_date
from panelspark.functions.places import is_country
from panelspark.operators.checks import falling_values, key_violations
from panelspark.operators.joins import union_all
from panelspark.operators.series import TimeSeriesSpec
from panelspark.operators.sizing import repartition_by_keys
from panelspark.plans.facts import (
    CAMPAIGN_END,
    CAMPAIGN_START,
    CASE_SERIES,
    PLACE_SERIES,
    POLICY_SERIES,
    TOTAL_DOSES,
    partition_daily_cases_by_code,
)
from panelspark.plans.star import COUNTRY_DAY_KEYS, select_policy_indexes
from panelspark.sources.feeds import (
    CASES,
    CASE_MEASURES,
    POLICY,
    VACCINATIONS,
    VACCINATION_MEASURES,
)


def find_decreasing_totals(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Find cumulative values in either feed that are lower than the previous non-null value."""
    checks = [
        (CASES.name, cases, CASE_SERIES, CASE_MEASURES),
        (VACCINATIONS.name, vaccinations, PLACE_SERIES, VACCINATION_MEASURES),
    ]
    return union_all(
        falling_values(
            series.gather_identified(df),
            series,
            [f"cumulative_{measure}" for measure in measures],
        )
        .withColumnRenamed(series.keys[0], "code")
        .select(F.lit(feed_name).alias("feed"), "*")
        for feed_name, df, series, measures in checks
    )


def find_invalid_keys(
    dataset_name: str, df: DataFrame, date_col: str, code_col: str
) -> DataFrame:
    """Find the (date, code) keys in a dataset that are duplicated or have a missing code."""
    return key_violations(df, [date_col, code_col]).select(
        *alias_columns(
            dataset=F.lit(dataset_name),
            date_text=format_iso_date(date_col),
            code=code_col,
        ),
        "row_count",
        "problem",
    )


def check_foreign_keys(
    case_fact: DataFrame,
    vaccinations: DataFrame,
    policy: DataFrame,
    location: DataFrame,
    calendar: DataFrame,
    estimated_rows: int = 0,
) -> DataFrame:
    """Count the rows of each daily table that have no match in the location, calendar or case fact table.

    Keys from all three daily tables are counted in one aggregation and rolled up by code before the location join.
    `estimated_rows` is their approximate combined row count and determines the number of shuffle partitions.
    """
    keys_by_table = {
        CASES.name: case_fact.select(*COUNTRY_DAY_KEYS),
        VACCINATIONS.name: vaccinations.select(
            "country_code", F.col("date").alias("date_reported")
        ),
        POLICY.name: select_policy_indexes(policy, []),
    }
    all_keys = union_all(
        keys.withColumn("table_name", F.lit(name))
        for name, keys in keys_by_table.items()
    )
    # Any number of unmatched codes can map to null, so salt the null key with the date to avoid skew.
    salted_keys = all_keys.withColumn(
        "unmatched_day", F.when(F.col("country_code").isNull(), F.col("date_reported"))
    )
    daily_counts = (
        repartition_by_keys(
            salted_keys, ["country_code", "unmatched_day"], estimated_rows
        )
        .groupBy(*COUNTRY_DAY_KEYS, "unmatched_day")
        .agg(
            *(
                F.count_if(F.col("table_name") == name).alias(name)
                for name in keys_by_table
            )
        )
        .join(
            F.broadcast(calendar.select("date")),
            F.col("date") == F.col("date_reported"),
            "left",
        )
    )
    flags = {
        "without_calendar_day": F.col("date").isNull(),
        "without_case_row": F.col("country_code").isNull() | (F.col(CASES.name) == 0),
    }
    counts_by_code = (
        daily_counts.groupBy("country_code", *alias_columns(**flags))
        .agg(*(F.sum(name).alias(name) for name in keys_by_table))
        .join(
            location.select("alpha_3"),
            F.col("alpha_3") == F.col("country_code"),
            "left",
        )
    )
    conditions = {
        "row_count": F.lit(True),
        "without_location": F.col("alpha_3").isNull(),
    }
    conditions |= {flag: F.col(flag) for flag in flags}

    def build_metrics(table: str) -> dict[str, Column]:
        sums = {
            metric: total(F.when(condition, F.col(table)))
            for metric, condition in conditions.items()
        }
        return {"table_name": F.lit(table), **sums}

    return counts_by_code.select(
        stack_rows(build_metrics(table) for table in keys_by_table)
    )


def profile_measures(
    feed_name: str, df: DataFrame, series: TimeSeriesSpec, measures: Sequence[str]
) -> DataFrame:
    """Profile each measure: null and negative counts, plus the location count, date range and range of non-null values.

    Pre-aggregating by location gives exact distinct location counts for all measures in a single scan.
    """

    def build_stats(value: Column) -> Column:
        non_null_date = F.when(value.isNotNull(), F.col(series.date))
        return F.struct(
            *alias_columns(
                rows=F.count("*"), known=F.count(value), negative=F.count_if(value < 0)
            ),
            *alias_columns(
                first=F.min(non_null_date),
                last=F.max(non_null_date),
                least=F.min(value),
                greatest=F.max(value),
            ),
        )

    exploded_stats = F.posexplode(
        F.array(*(build_stats(F.col(measure)) for measure in measures))
    ).alias("at", "figures")
    location_stats = (
        df.groupBy(*series.keys).agg(exploded_stats).select("at", "figures.*")
    )
    # Add a placeholder row per measure so that every measure is reported even when the feed is empty.
    placeholders = df.sparkSession.range(len(measures), numPartitions=1).select(
        F.col("id").cast("int").alias("at")
    )
    return (
        location_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            *alias_columns(
                feed=F.lit(feed_name), measure=F.get(F.lit(list(measures)), "at")
            )
        )
        .agg(
            *alias_columns(
                row_count=total("rows"), null_values=total("rows") - total("known")
            ),
            *alias_columns(
                negative_values=total("negative"), places=F.count_if(F.col("known") > 0)
            ),
            *alias_columns(first_date=F.min("first"), last_date=F.max("last")),
            *alias_columns(min_value=F.min("least"), max_value=F.max("greatest")),
        )
    )


def find_unmatched_codes(
    cases: DataFrame,
    vaccinations: DataFrame,
    policy: DataFrame,
    location: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Find each feed's codes and years for which rates cannot be computed, with the reason and affected row count."""
    national_vaccinations = vaccinations.filter(
        F.col("location_key").isNull() | is_country("location_key")
    )
    feeds = [
        (CASES.name, CASE_SERIES.drop_copies(cases), CASE_SERIES, "alpha_2"),
        (
            VACCINATIONS.name,
            PLACE_SERIES.drop_copies(national_vaccinations),
            PLACE_SERIES,
            "alpha_2",
        ),
        (POLICY.name, policy, POLICY_SERIES, "alpha_3"),
    ]
    counts_with_country = union_all(
        df.groupBy(
            *alias_columns(
                feed=F.lit(feed_name), code=series.keys[0], year=F.year(series.date)
            )
        )
        .agg(F.count("*").alias("row_count"))
        .join(
            location.select(*alias_columns(code=join_key, country="alpha_3")),
            "code",
            "left",
        )
        for feed_name, df, series, join_key in feeds
    )
    problem = (
        F.when(F.col("code").isNull(), "no_code")
        .when(F.col("country").isNull(), "no_location")
        .when(F.col("population").isNull(), "no_population")
    )
    return (
        counts_with_country.join(
            population.filter(F.col("population") > 0), ["country", "year"], "left"
        )
        .select("feed", "code", "year", problem.alias("problem"), "row_count")
        .filter(F.col("problem").isNotNull())
    )


def find_dose_gaps(
    vaccinations: DataFrame,
    start: datetime.date = CAMPAIGN_START,
    end: datetime.date = CAMPAIGN_END,
) -> DataFrame:
    """Find the date ranges within the campaign for which a location reported no cumulative dose count.

    Gaps are derived from adjacent reports, so the missing dates are never generated. Rows with a null total or an
    out-of-range date collapse into one sentinel row per location, dated the day before `start`. This retains
    locations that never reported.
    """
    first_day, last_day = F.lit(start), F.lit(end)
    is_valid_report = F.col(TOTAL_DOSES).isNotNull() & F.col("date").between(
        first_day, last_day
    )
    date_or_sentinel = F.when(is_valid_report, F.col("date")).otherwise(
        F.date_sub(first_day, 1)
    )
    report_dates = PLACE_SERIES.gather_identified(
        vaccinations.select("location_key", date_or_sentinel.alias("date"))
    )

    window = PLACE_SERIES.in_order
    bounds = report_dates.withColumns(
        {
            "opens_at": F.when(F.lag("date").over(window).isNull(), first_day),
            "closes_at": F.coalesce(
                F.date_sub(F.lead("date").over(window), 1), last_day
            ),
        }
    )
    gap_before = {"gap_start": "opens_at", "gap_end": F.date_sub("date", 1)}
    gap_after = {"gap_start": F.date_add("date", 1), "gap_end": "closes_at"}
    is_leading = F.col("gap_start") == first_day
    is_trailing = F.col("gap_end") == last_day
    gap_type = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        bounds.select("location_key", stack_rows([gap_before, gap_after]))
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumns({"days": F.datediff("gap_end", "gap_start") + 1, "kind": gap_type})
    )


def compare_daily_and_cumulative(cases: DataFrame) -> DataFrame:
    """Summarize mismatches between daily counts and day-over-day changes in the total, per country and measure."""
    window = CASE_SERIES.in_order
    is_consecutive_day = (
        F.datediff("date_reported", F.lag("date_reported").over(window)) == 1
    )
    discrepancies = {}
    for measure in CASE_MEASURES:
        delta = F.col(f"cumulative_{measure}") - F.lag(f"cumulative_{measure}").over(
            window
        )
        discrepancies[measure] = F.when(
            is_consecutive_day, F.abs(delta - F.col(f"new_{measure}"))
        )
    unpivoted_measures = stack_rows(
        {"measure": F.lit(measure), "discrepancy": measure} for measure in CASE_MEASURES
    )
    is_mismatch = F.col("discrepancy") > 0
    return (
        CASE_SERIES.gather_identified(cases)
        .withColumns(discrepancies)
        .select("country_code", "date_reported", unpivoted_measures)
        .groupBy("country_code", "measure")
        .agg(
            *alias_columns(
                compared_days=F.count("discrepancy"),
                mismatched_days=F.count_if(is_mismatch),
            ),
            *alias_columns(
                max_discrepancy=F.max("discrepancy"),
                first_mismatch=first_date_where(is_mismatch, "date_reported"),
            ),
        )
    )


def detect_case_spikes(
    cases: DataFrame, factor: float = 3, margin: int = 10, min_neighbours: int = 8
) -> DataFrame:
    """Find days whose cases exceed `factor` times the median of the preceding and following week, plus `margin`."""
    week_before = CASE_SERIES.days(-DAYS_PER_WEEK, -1)
    week_after = CASE_SERIES.days(1, DAYS_PER_WEEK)
    neighbours = F.concat(
        F.collect_list("new_cases").over(week_before),
        F.collect_list("new_cases").over(week_after),
    )
    count = F.size("around")
    lower_middle = F.get("around", F.shiftright(count - 1, 1))
    upper_middle = F.get("around", F.shiftright(count, 1))
    return (
        partition_daily_cases_by_code(cases)
        .withColumn("around", neighbours)
        # The minimum is a lower bound on the median, so this cheap pre-filter avoids the array sort for most rows.
        .filter(
            (count >= min_neighbours)
            & (F.col("new_cases") > F.array_min("around") * float(factor) + margin)
        )
        .withColumn("around", F.sort_array("around"))
        .withColumns(
            {
                "neighbours": count,
                "neighbour_median": (lower_middle.cast("double") + upper_middle) / 2,
            }
        )
        .filter(F.col("new_cases") > F.col("neighbour_median") * factor + margin)
        .select(
            "country_code",
            "date_reported",
            "new_cases",
            "neighbours",
            "neighbour_median",
        )
    )
