"""Outbreak analysis: onsets, incidence curves, waves and the most affected countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import (
    first_date_where,
    latest_non_null_value,
    latest_non_null_date,
    total,
)
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.operators.joins import join_null_safe, scalar_aggregate
from panelspark.operators.quantiles import cumulative_counts, median_summary
from panelspark.operators.ranking import top_k
from panelspark.operators.series import with_run_number
from panelspark.plans.facts import (
    get_country_series_spec,
    filter_known_countries,
    with_regions,
)
from panelspark.sources.workspace import materialize

INCIDENCE = "weekly_cases_per_million"
CUMULATIVE_RATE_MEASURES = (
    "cumulative_cases_per_million",
    "cumulative_deaths_per_million",
)
TOP_N_COUNTRIES = 10


def find_most_affected_countries(
    case_fact: DataFrame,
    measures: Sequence[str] = CUMULATIVE_RATE_MEASURES,
    k: int = TOP_N_COUNTRIES,
) -> DataFrame:
    """Return the top `k` countries for each measure, ranked by latest non-null value."""
    group_cols = [
        *get_country_series_spec(case_fact, "date_reported").keys,
        "country_name",
    ]
    latest = (
        filter_known_countries(case_fact)
        .groupBy(*group_cols)
        .agg(
            *(
                latest_non_null_value(measure, "date_reported").alias(measure)
                for measure in measures
            ),
            *(
                latest_non_null_date(measure, "date_reported").alias(f"date_{measure}")
                for measure in measures
            ),
        )
    )
    stacked_measures = stack_rows(
        {"measure": F.lit(name), "as_of": f"date_{name}", "value": name}
        for name in measures
    )
    unpivoted = latest.select("country_code", "country_name", stacked_measures).filter(
        F.col("value").isNotNull()
    )
    ranked = top_k(unpivoted, ["measure"], [F.desc("value"), "country_code"], k)
    return ranked.select(
        "measure", "rank", "country_code", "country_name", "as_of", "value"
    )


def compute_outbreak_onsets(cases: DataFrame, location: DataFrame) -> DataFrame:
    """Return each country's first case and death dates, days since the first global case, and regional onset rank.

    Ranks are derived from country counts per region and day to avoid sorting a whole region in one task.
    """
    first_dates = cases.groupBy(F.col("country_code").alias("alpha_2")).agg(
        first_date_where(F.col("cumulative_cases") > 0, "date_reported").alias(
            "first_case"
        ),
        first_date_where(F.col("cumulative_deaths") > 0, "date_reported").alias(
            "first_death"
        ),
    )
    onsets = materialize(
        first_dates.filter(F.col("first_case").isNotNull())
        .join(location, "alpha_2")
        .select(
            F.col("alpha_3").alias("country_code"),
            "region",
            "first_case",
            "first_death",
        )
    )
    ranks = cumulative_counts(onsets, ["region"], "first_case").select(
        "region",
        "first_case",
        F.datediff("first_case", scalar_aggregate(onsets, F.min("first_case"))).alias(
            "days_after_first"
        ),
        (F.col("rows_up_to") - F.col("rows") + 1).cast("int").alias("region_rank"),
    )
    return join_null_safe(onsets, ranks, ["region", "first_case"])


def compute_aligned_curves(
    case_fact: DataFrame, location: DataFrame, threshold: int = 100
) -> DataFrame:
    """Compute min, median and max weekly incidence by region and days since each country reached `threshold` cases."""
    series_spec = get_country_series_spec(case_fact, "date_reported")
    threshold_date = first_date_where(
        F.col("cumulative_cases") >= threshold, "date_reported"
    ).over(series_spec.so_far)
    aligned = filter_known_countries(case_fact).withColumn(
        "outbreak_day", F.datediff("date_reported", threshold_date)
    )
    outbreak_rows = with_regions(
        aligned.filter(F.col("outbreak_day").isNotNull()), location
    )
    summary = median_summary(
        outbreak_rows, ["region", "outbreak_day"], INCIDENCE, spread_by="country_code"
    )
    return summary.toDF(
        "region", "outbreak_day", "countries", "min_rate", "median_rate", "max_rate"
    )


def detect_waves(
    case_fact: DataFrame, threshold: float = 700, min_reports: int = 14
) -> DataFrame:
    """Detect waves per country: runs of at least `min_reports` reports with weekly incidence at or above `threshold`.

    Only a non-null incidence below the threshold ends a wave; a reporting gap does not.
    """
    series_spec = get_country_series_spec(case_fact, "date_reported")
    is_below_threshold = F.col(INCIDENCE) < threshold
    peak_sort_key = F.struct(-F.col(INCIDENCE), "date_reported")
    runs = (
        with_run_number(
            filter_known_countries(case_fact), series_spec, is_below_threshold
        )
        .filter(~is_below_threshold)
        .groupBy(*series_spec.keys, "run")
        .agg(
            *alias_columns(
                reports=F.count("*"),
                start_date=F.min("date_reported"),
                end_date=F.max("date_reported"),
            ),
            *alias_columns(
                peak_date=F.min_by("date_reported", peak_sort_key),
                peak_rate=F.max(INCIDENCE),
            ),
            *alias_columns(cases=total("new_cases"), deaths=total("new_deaths")),
        )
    )
    wave_number = (
        F.row_number().over(series_spec.whole.orderBy("run")).alias("wave_number")
    )
    return runs.filter(F.col("reports") >= min_reports).select(
        "country_code",
        wave_number,
        "start_date",
        "end_date",
        "peak_date",
        "peak_rate",
        "cases",
        "deaths",
    )


def rank_hotspots(case_fact: DataFrame) -> DataFrame:
    """Return each day's top ten countries by weekly incidence, with their ranks from one week earlier.

    Ranking all countries would sort each day in a single task. Only the top ten need a previous rank, so it is
    computed by counting the countries ranked at or above them, which allows map-side aggregation.
    """
    matched = filter_known_countries(case_fact)
    previous_incidence = get_country_series_spec(
        case_fact, "date_reported"
    ).days_before(INCIDENCE, DAYS_PER_WEEK)
    rates = matched.select(
        "date_reported", "country_code", INCIDENCE, previous_incidence.alias("earlier")
    )
    non_null_rates = rates.filter(F.col(INCIDENCE).isNotNull())
    # Small enough to broadcast: at most ten rows per day, regardless of the number of countries.
    top_countries = materialize(
        top_k(
            non_null_rates,
            ["date_reported"],
            [F.desc(INCIDENCE), "country_code"],
            TOP_N_COUNTRIES,
        )
    )

    previous_rates = matched.select(
        *alias_columns(
            date_reported=F.date_add("date_reported", DAYS_PER_WEEK),
            rival="country_code",
            rate=INCIDENCE,
        )
    )
    tiebreak_condition = (F.col("rate") == F.col("earlier")) & (
        F.col("rival") <= F.col("country_code")
    )
    previous_ranks = (
        previous_rates.join(F.broadcast(top_countries), "date_reported")
        .filter((F.col("rate") > F.col("earlier")) | tiebreak_condition)
        .groupBy("date_reported", "country_code")
        .agg(F.count("*").cast("int").alias("rank_week_before"))
    )
    ranked = top_countries.join(
        F.broadcast(previous_ranks), ["date_reported", "country_code"], "left"
    )
    return ranked.select(
        "date_reported", "rank", "country_code", INCIDENCE, "rank_week_before"
    )
