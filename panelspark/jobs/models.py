"""Jobs that fit and apply the statistical models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelspark.models import (
    averted,
    curves,
    forecasts,
    regression,
    reproduction,
    smoothing,
    uptake,
)
from panelspark.panel import open_panel
from panelspark.sources.feeds import CASES, POLICY, VACCINATION_TOTALS
from panelspark.sources.target import Target, save

_log = logging.getLogger(__name__)


def smooth_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each country's daily cases, continuing the trend across invalid reports."""
    return smoothing.smooth_cases(CASES.read(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per country and day; above 1 the epidemic is growing."""
    return reproduction.estimate_reproduction_numbers(CASES.read(spark, data_dir))


def repair_cumulative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each location's cumulative doses with the closest non-decreasing series."""
    return smoothing.enforce_monotonic_doses(VACCINATION_TOTALS.read(spark, data_dir))


def fit_vaccination_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid uptake curve per country, province and district: saturation level, midpoint and growth rate."""
    return uptake.fit_uptake_curves(VACCINATION_TOTALS.read(spark, data_dir))


def approx_similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five approximate nearest neighbours worldwide by epidemic curve similarity."""
    return curves.find_similar_countries(CASES.read(spark, data_dir))


def synchronous_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of countries with synchronous epidemic curves in each sub-region."""
    panel = open_panel(spark, data_dir)
    return curves.find_synchronous_groups(panel.feed(CASES), panel.location)


def cluster_epidemic_curves(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group epidemic curves into five clusters, save the centroids, and return each country's assignment."""
    assignments, centroids = curves.cluster_curve_shapes(CASES.read(spark, data_dir))
    centroids_df = spark.createDataFrame(
        list(enumerate(centroids.tolist())), "cluster int, monthly_shares array<double>"
    )
    save(centroids_df, Target(spark, target).model("epidemic_shapes"))
    return assignments


def mortality_regression(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Fit a linear regression of weekly deaths on lagged cases, vaccination and policy, and return its coefficients."""
    panel = open_panel(spark, data_dir, loaded)
    return regression.fit_mortality_model(panel.case_fact, panel.doses, panel.policy)


def forecast_weekly_deaths(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a model of next week's deaths, and report its error against a naive last-week baseline."""
    return _save_forecast_artifacts(
        forecasts.weekly_deaths(CASES.read(spark, data_dir)),
        "weekly_deaths",
        Target(spark, target),
    )


def predict_case_surge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a model of the probability that cases rise by 20 percent next week, and report test metrics."""
    return _save_forecast_artifacts(
        forecasts.case_surges(CASES.read(spark, data_dir)),
        "case_surge",
        Target(spark, target),
    )


def estimate_deaths_averted(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded: str | None = None,
) -> DataFrame:
    """Estimate deaths averted by vaccination in each country, controlling for waves and policy."""
    panel = open_panel(spark, data_dir, loaded)
    row_count = panel.size(CASES, VACCINATION_TOTALS, POLICY)
    weekly_panel = averted.build_weekly_panel(
        panel.case_fact, panel.doses, panel.policy, row_count
    )
    effects = averted.fit_effects(weekly_panel)
    terms = [
        (term, value, effects.standard_errors[term])
        for term, value in effects.coefficients.items()
    ]
    coefficients_df = spark.createDataFrame(
        terms, "term string, coefficient double, standard_error double"
    )
    save(coefficients_df, Target(spark, target).model("deaths_averted"))
    return averted.deaths_averted(weekly_panel, effects)


def _save_forecast_artifacts(
    forecast: forecasts.Forecast, name: str, target: Target
) -> DataFrame:
    """Save a forecast's model and evaluation metrics, and return its rows."""
    if forecast.model is not None:
        forecast.model.write().overwrite().save(target.model(name))
    _log.info(
        "quality of %s: %s",
        name,
        save(forecast.quality, target.report(name)).first().asDict(),
    )
    return forecast.rows
