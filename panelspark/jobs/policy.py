"""Jobs that analyze government policy responses and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.models.fixed_effects import estimate_measure_effects
from panelspark.panel import open_panel
from panelspark.plans import policy
from panelspark.plans.dimensions import pivot_indicator_by_year
from panelspark.sources.feeds import CASES, INDICATORS, POLICY, POLICY_LEVELS


def policy_periods(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Collapse the daily policy table into periods of unchanged policy."""
    return policy.find_unchanged_periods(open_panel(spark, data_dir, loaded).policy)


def policy_lag_correlation(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Correlate stringency with case and death growth per country, at lags of zero to eight weeks."""
    panel = open_panel(spark, data_dir, loaded)
    return policy.compute_lagged_correlations(
        panel.policy, panel.case_fact, rows=panel.size(CASES, POLICY)
    )


def policy_tightening_outcomes(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compare daily cases in the four weeks before and after each sharp policy tightening."""
    panel = open_panel(spark, data_dir, loaded)
    return policy.compute_tightening_outcomes(
        panel.policy, panel.feed(CASES), panel.location
    )


def policy_measure_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress later case growth on all policy measures jointly, with country and time fixed effects."""
    panel = open_panel(spark, data_dir)
    return estimate_measure_effects(
        panel.feed(POLICY_LEVELS), panel.feed(CASES), panel.location
    )


def region_policy_trend(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compute the population-weighted average of each policy index by region and month."""
    panel = open_panel(spark, data_dir, loaded)
    return policy.aggregate_indexes_by_region(
        panel.policy, panel.location, panel.population
    )


def gdp_and_mortality(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compare mortality and economic support with GDP growth by country and year."""
    panel = open_panel(spark, data_dir, loaded)
    return policy.compare_economy_and_mortality(
        panel.case_fact, panel.policy, pivot_indicator_by_year(panel.feed(INDICATORS))
    )
