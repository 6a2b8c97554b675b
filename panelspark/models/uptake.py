"""Logistic model of cumulative persons vaccinated per location: `plateau / (1 + exp((midpoint - day) / pace))`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.plans.facts import CAMPAIGN_START, PLACE_SERIES

MIN_DISTINCT_VALUES = 30

_FIT_COLUMNS = ("plateau", "midpoint", "pace", "rmse")
_MAX_STEPS = 100
_MAX_DAMPING = 1e8
_IMPROVEMENT_TOLERANCE = 1e-7
# Bounds on log plateau, midpoint and log pace, with days and values normalized to [0, 1]. A series that is still
# linear or exponential has no finite optimum, so its fit stops at one of these bounds.
_PARAMETER_BOUNDS = np.array([20.0, 1000.0, 12.0])
# Grid of (midpoint, pace) starting values for the optimizer, on the same normalized scale.
_INITIAL_GUESSES = np.array(
    [
        (midpoint, pace)
        for midpoint in np.linspace(-0.25, 1.25, 7)
        for pace in (0.03, 0.1, 0.3, 3.0)
    ]
)


def fit_uptake_curves(
    vaccinations: DataFrame, min_distinct: int = MIN_DISTINCT_VALUES
) -> DataFrame:
    """Fit a least-squares logistic curve for each location with at least `min_distinct` distinct positive totals.

    `midpoint` is in days since the campaign start. `rmse` is computed over the location's `points` observations.
    """
    persons = F.col("cumulative_persons_vaccinated")
    reports = PLACE_SERIES.gather_identified(vaccinations.filter(persons > 0))
    points = reports.select(
        "location_key",
        *alias_columns(day=F.datediff("date", F.lit(CAMPAIGN_START)), persons=persons),
    )

    def fit_location(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("day")
        days = ordered["day"].to_numpy()
        values = ordered["persons"].to_numpy()
        fits = (
            [fit_logistic(days, values)]
            if len(np.unique(values)) >= min_distinct
            else []
        )
        fit_cols = dict(
            zip(_FIT_COLUMNS, np.reshape(fits, (len(fits), len(_FIT_COLUMNS))).T)
        )
        location_cols = {
            "location_key": group["location_key"][: len(fits)],
            "points": np.full(len(fits), len(group)),
        }
        return pa.table(location_cols | fit_cols)

    schema = ", ".join(
        [
            "location_key string",
            "points bigint",
            *(f"{column} double" for column in _FIT_COLUMNS),
        ]
    )
    return points.groupBy("location_key").applyInArrow(fit_location, schema)


def fit_logistic(
    days: np.ndarray, values: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the plateau, midpoint, pace and RMSE of a Levenberg-Marquardt fit initialized by a coarse grid search."""
    first_day = days[0]
    day_span = float(days[-1] - days[0])
    max_value = float(values.max())
    x = (days - first_day) / day_span
    y = values / max_value

    grid_curves = _sigmoid((x - _INITIAL_GUESSES[:, :1]) / _INITIAL_GUESSES[:, 1:])
    plateaus = grid_curves @ y / (grid_curves**2).sum(axis=1)
    best_idx = np.argmax(plateaus * (grid_curves @ y))
    params = np.array(
        [
            np.log(plateaus[best_idx]),
            _INITIAL_GUESSES[best_idx, 0],
            np.log(_INITIAL_GUESSES[best_idx, 1]),
        ]
    )

    residuals, jacobian = _residuals_and_jacobian(params, x, y)
    damping = 1e-3
    for _ in range(_MAX_STEPS):
        approx_hessian = jacobian @ jacobian.T
        step = np.linalg.solve(
            approx_hessian + damping * np.diag(np.diag(approx_hessian) + 1e-12),
            -jacobian @ residuals,
        )
        trial_params = np.clip(params + step, -_PARAMETER_BOUNDS, _PARAMETER_BOUNDS)
        trial_residuals, trial_jacobian = _residuals_and_jacobian(trial_params, x, y)
        improvement = residuals @ residuals - trial_residuals @ trial_residuals
        if improvement > 0:
            params = trial_params
            residuals = trial_residuals
            jacobian = trial_jacobian
        damping = max(damping / 5, 1e-9) if improvement > 0 else damping * 10
        if (
            0 <= improvement <= _IMPROVEMENT_TOLERANCE * (residuals @ residuals)
            or damping > _MAX_DAMPING
        ):
            break
    return (
        max_value * np.exp(params[0]),
        first_day + day_span * params[1],
        day_span * np.exp(params[2]),
        max_value * np.sqrt(np.mean(residuals**2)),
    )


def _residuals_and_jacobian(
    params: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals and their derivatives with respect to log plateau, midpoint and log pace."""
    plateau = np.exp(params[0])
    midpoint = params[1]
    pace = np.exp(params[2])
    z = (x - midpoint) / pace
    fraction = _sigmoid(z)
    derivative = plateau * fraction * (1 - fraction)
    return plateau * fraction - y, np.array(
        [plateau * fraction, -derivative / pace, -derivative * z]
    )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-z, 700.0)))
