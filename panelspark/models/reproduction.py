"""Effective reproduction number: secondary infections per case (Cori, Ferguson, Fraser and Cauchemez, 2013).

Daily infection pressure is the mean of earlier case counts, weighted by the serial interval. The estimate is weekly
cases divided by weekly pressure, shrunk slightly towards a weak gamma prior. It is computed with window functions only.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.functions.numbers import Z_SCORE_95
from panelspark.operators.series import REPORTED_COLUMN, fill_missing_dates, rolling_sum
from panelspark.plans.facts import CASE_SERIES
from panelspark.plans.star import COUNTRY_DAY_KEYS
from panelspark.plans.trends import redistribute_backlogs

# If weekly cases or pressure fall below this threshold, the prior dominates the estimate.
MIN_WEEKLY_CASES = 12
# A daily count above this multiple of the mean over the preceding and following weeks is flagged as a reporting spike.
SPIKE_FACTOR = 5

_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 0.2
_INFECTIOUS_DAYS = 14
_MIN_KNOWN_WEIGHT = 0.75


def serial_interval(mean_days: float = 5.0, std_days: float = 2.5) -> dict[int, float]:
    """Return the serial interval distribution by lag in days, as a discretized gamma density normalized to sum to 1."""
    shape = (mean_days / std_days) ** 2
    scale = std_days**2 / mean_days
    density = {
        lag: lag ** (shape - 1) * math.exp(-lag / scale)
        for lag in range(1, _INFECTIOUS_DAYS + 1)
    }
    return {lag: value / sum(density.values()) for lag, value in density.items()}


def estimate_reproduction_numbers(
    cases: DataFrame, weights: dict[int, float] | None = None
) -> DataFrame:
    """Estimate the trailing 7-day reproduction number per country and reported day, with a 95% credible interval.

    Backlogs are first redistributed over their reporting gaps. Invalid reports are excluded from the pressure, which is
    null if they carry over 25% of the weight. `reason` explains any missing estimate. The interval covers sampling
    error only, so `has_spike` flags days with a reporting spike in the trailing two weeks.
    """
    weights = weights or serial_interval()
    count = F.col("spread_cases")
    daily = fill_missing_dates(
        redistribute_backlogs(cases, to_fill=True).select(*COUNTRY_DAY_KEYS, count),
        CASE_SERIES,
    )
    centred_window = CASE_SERIES.in_order.rowsBetween(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    baseline = F.try_divide(
        F.sum(count).over(centred_window) - count,
        F.count(count).over(centred_window) - 1,
    )
    lag_cols = {
        f"back_{lag}": F.lag(count, lag).over(CASE_SERIES.in_order) for lag in weights
    }
    lagged = daily.withColumns(
        {
            **lag_cols,
            "is_spike": (count >= MIN_WEEKLY_CASES) & (count > SPIKE_FACTOR * baseline),
        }
    )

    lag_terms = [(F.col(f"back_{lag}"), weight) for lag, weight in weights.items()]
    weighted_cases = sum(
        F.coalesce(lagged_count, F.lit(0)) * weight
        for lagged_count, weight in lag_terms
    )
    known_weight = sum(
        lagged_count.isNotNull().cast("double") * weight
        for lagged_count, weight in lag_terms
    )
    pressure = F.when(
        count.isNotNull() & (known_weight >= _MIN_KNOWN_WEIGHT),
        weighted_cases / known_weight,
    )
    week_window = CASE_SERIES.last_rows(DAYS_PER_WEEK)
    rolling_totals = lagged.withColumn("pressure", pressure).withColumns(
        {
            "weekly_cases": rolling_sum(
                F.when(F.col("pressure").isNotNull(), count), week_window
            ),
            "weekly_pressure": rolling_sum("pressure", week_window),
            "has_spike": F.count_if("is_spike").over(
                CASE_SERIES.last_rows(2 * DAYS_PER_WEEK)
            )
            > 0,
        }
    )

    too_few_cases = (F.col("weekly_cases") < MIN_WEEKLY_CASES) | (
        F.round("weekly_pressure") < MIN_WEEKLY_CASES
    )
    reason = F.when(F.col("weekly_cases").isNull(), "too few reports").when(
        too_few_cases, "too few cases"
    )
    shape = F.col("weekly_cases") + _PRIOR_SHAPE
    mean = F.when(reason.isNull(), shape / (F.col("weekly_pressure") + _PRIOR_RATE))
    bounds = alias_columns(
        low=mean * _gamma_quantile(shape, -Z_SCORE_95),
        high=mean * _gamma_quantile(shape, Z_SCORE_95),
    )
    return rolling_totals.filter(REPORTED_COLUMN).select(
        *COUNTRY_DAY_KEYS,
        "weekly_cases",
        mean.alias("reproduction_number"),
        *bounds,
        reason.alias("reason"),
        "has_spike",
    )


def _gamma_quantile(shape: Column, z_score: float) -> Column:
    """Approximate a quantile of the unit-mean gamma distribution using the Wilson-Hilferty cube-root transformation."""
    variance = 1 / (shape * 9)
    return F.pow(1 - variance + F.sqrt(variance) * z_score, 3)
