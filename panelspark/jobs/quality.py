"""Data quality checks for the source feeds and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.joins import union_all
from panelspark.panel import open_panel
from panelspark.plans import quality
from panelspark.plans.dimensions import time_dim
from panelspark.plans.facts import CASE_SERIES, PLACE_SERIES
from panelspark.sources.feeds import (
    CASES,
    CASE_COUNTS,
    POLICY,
    PRODUCT_COUNTS,
    VACCINATIONS,
    VACCINATION_COUNTS,
    VACCINATION_TOTALS,
)


def cumulative_monotonic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location and date where cumulative cases, deaths or vaccinations decrease."""
    return quality.find_decreasing_totals(
        CASES.read(spark, data_dir), VACCINATION_TOTALS.read(spark, data_dir)
    )


def primary_key_check(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Find duplicate or incomplete (date, code) keys in the three daily feeds and the case and vaccination tables."""
    panel = open_panel(spark, data_dir, loaded)
    return union_all(
        [
            quality.find_invalid_keys(
                CASES.name, panel.feed(CASES), "date_reported", "country_code"
            ),
            quality.find_invalid_keys(
                VACCINATIONS.name,
                panel.feed(VACCINATION_TOTALS),
                "date",
                "location_key",
            ),
            quality.find_invalid_keys(
                POLICY.name, panel.feed(POLICY), "date", "countrycode"
            ),
            quality.find_invalid_keys(
                "build_cases_deaths", panel.case_fact, "date_reported", "country_code"
            ),
            quality.find_invalid_keys(
                "build_vaccinations", panel.vaccinations, "date", "country_code"
            ),
        ]
    )


def foreign_key_check(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Count rows in each daily table with no match in the location dimension, time dimension or case fact table."""
    panel = open_panel(spark, data_dir, loaded)
    daily_dfs = (panel.case_fact, panel.vaccinations, panel.policy)
    return quality.check_foreign_keys(
        *daily_dfs,
        panel.location,
        time_dim(spark),
        panel.size(CASES, VACCINATION_TOTALS, POLICY)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in the case and vaccination feeds: size, locations, dates, nulls, negatives and range."""
    case_profile_df = quality.profile_measures(
        CASES.name, CASES.read(spark, data_dir), CASE_SERIES, CASE_COUNTS
    )
    vaccination_profile_df = quality.profile_measures(
        VACCINATIONS.name,
        VACCINATIONS.read(spark, data_dir),
        PLACE_SERIES,
        VACCINATION_COUNTS + PRODUCT_COUNTS,
    )
    return case_profile_df.unionByName(vaccination_profile_df)


def unmatched_codes_audit(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """List the codes and years in each feed that lack rates because they match no country or population record."""
    panel = open_panel(spark, data_dir, loaded)
    return quality.find_unmatched_codes(
        panel.feed(CASES),
        panel.feed(VACCINATION_TOTALS),
        panel.policy,
        panel.location,
        panel.population,
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's cumulative dose series, including leading and trailing gaps."""
    return quality.find_dose_gaps(VACCINATION_TOTALS.read(spark, data_dir))


def daily_cumulative_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's daily counts with the day-over-day change in its cumulative totals."""
    return quality.compare_daily_and_cumulative(CASES.read(spark, data_dir))


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect case spikes relative to surrounding days, which suggest a reporting backlog or data entry error."""
    return quality.detect_case_spikes(CASES.read(spark, data_dir))
