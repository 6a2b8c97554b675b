"""Two-way (country and date) fixed effects regression of subsequent case growth on policy measures.

No dummy variables are built. By the Frisch-Waugh-Lovell theorem it is enough to partial the fixed effects out of the
outcome and each regressor. The number of countries grows with the data, so country effects are removed by demeaning.
The number of dates is bounded, so date effects are solved exactly from a linear system with one row per date.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.functions.numbers import null_if_non_positive
from panelspark.functions.text import parse_compact_date
from panelspark.plans.facts import CASE_SERIES, POLICY_SERIES
from panelspark.plans.trends import compute_calendar_weekly_growth
from panelspark.sources.feeds import POLICY_MEASURES
from panelspark.sources.workspace import materialize

# Residual variation in the regressors below this fraction of their raw sum of squares is treated as rounding error.
_MIN_VARIATION = 1e-10
_UNIT_BATCH_SIZE = 256

# A batch of units. Each entry holds a unit's indices into the sorted dates, and its regressors and outcome per date.
Chunk = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PanelFit:
    """Coefficients and standard errors clustered by unit. Both are `None` unless every coefficient is identified."""

    observations: int
    units: int
    coefficients: list[float] | None = None
    standard_errors: list[float] | None = None


def estimate_measure_effects(
    policy: DataFrame, cases: DataFrame, location: DataFrame
) -> DataFrame:
    """Estimate the change in log weekly case growth, two to three weeks later, per additional level of each measure."""
    fit = fit_two_way_fixed_effects(
        policy_observations(policy, cases, location),
        "country_code",
        "date",
        POLICY_MEASURES,
        "growth",
    )
    nulls = [None] * len(POLICY_MEASURES)
    estimates = zip(
        POLICY_MEASURES, fit.coefficients or nulls, fit.standard_errors or nulls
    )
    schema = "measure string, coefficient double, std_error double, observations long, countries long"
    return policy.sparkSession.createDataFrame(
        [(*row, fit.observations, fit.units) for row in estimates], schema
    )


def policy_observations(
    policy: DataFrame, cases: DataFrame, location: DataFrame
) -> DataFrame:
    """Return country-days with no null policy levels, with the log `growth` of weekly cases from 14 to 21 days later."""
    weekly_cases = null_if_non_positive("weekly_cases")
    growth = F.log(
        F.lead(weekly_cases, DAYS_PER_WEEK).over(CASE_SERIES.in_order) / weekly_cases
    )
    outcomes = compute_calendar_weekly_growth(cases).select(
        "country_code",
        *alias_columns(
            date=F.date_sub("date_reported", 2 * DAYS_PER_WEEK), growth=growth
        )
    )
    code_lookup = location.select(
        *alias_columns(country_code="alpha_2", countrycode="alpha_3")
    )
    policy_levels = policy.select(
        "countrycode", parse_compact_date("date").alias("date"), *POLICY_MEASURES
    ).dropna()
    outcomes_with_codes = outcomes.dropna().join(
        code_lookup.hint("shuffle_hash"), "country_code"
    )
    return outcomes_with_codes.join(
        POLICY_SERIES.drop_copies(policy_levels).hint("merge"), ["countrycode", "date"]
    )


def fit_two_way_fixed_effects(
    df: DataFrame,
    unit_col: str,
    date_col: str,
    regressor_cols: Sequence[str],
    outcome_col: str,
) -> PanelFit:
    """Regress `outcome_col` on `regressor_cols` with unit and date fixed effects. Expects one row per unit and date."""
    values = F.array(
        *(F.col(name).cast("double") for name in (*regressor_cols, outcome_col))
    )
    series = df.groupBy(unit_col).agg(
        F.collect_list(
            F.struct(*alias_columns(day=F.unix_date(date_col), values=values))
        ).alias("rows")
    )
    series = materialize(
        series.select(*alias_columns(days="rows.day", values=F.flatten("rows.values")))
    )
    num_units, num_observations = series.agg(
        F.count("*"), F.sum(F.size("days"))
    ).first()
    if not num_units:
        return PanelFit(0, 0)
    days = np.sort(
        [day for (day,) in series.select(F.explode("days")).distinct().collect()]
    )
    num_regressors = len(regressor_cols)

    def build_date_equations(chunk: Chunk) -> np.ndarray:
        incidence = np.zeros((len(chunk), len(days)))
        demeaned_sums = np.zeros((len(days), num_regressors + 1))
        for row, (date_idx, block) in zip(incidence, chunk):
            row[date_idx] = 1
            demeaned_sums[date_idx] += block - block.mean(axis=0)
        date_overlap = incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
        return np.hstack([np.diag(incidence.sum(axis=0)) - date_overlap, demeaned_sums])

    equations = _sum_over_units(series, days, build_date_equations)
    date_effects = (
        np.linalg.pinv(equations[:, : len(days)], rcond=1e-11, hermitian=True)
        @ equations[:, len(days) :]
    )

    def compute_cross_products(date_idx: np.ndarray, block: np.ndarray) -> np.ndarray:
        residualized = block - date_effects[date_idx]
        residualized -= residualized.mean(axis=0)
        return residualized[:, :num_regressors].T @ residualized

    def compute_moments(chunk: Chunk) -> np.ndarray:
        return sum(
            np.column_stack(
                [
                    compute_cross_products(date_idx, block),
                    (block[:, :num_regressors] ** 2).sum(axis=0),
                ]
            )
            for date_idx, block in chunk
        )

    xtx, xty, sum_squares = np.split(
        _sum_over_units(series, days, compute_moments),
        [num_regressors, num_regressors + 1],
        axis=1,
    )
    if (
        not sum_squares.all()
        or np.linalg.eigvalsh(xtx / np.sqrt(sum_squares @ sum_squares.T)).min()
        < _MIN_VARIATION
    ):
        return PanelFit(num_observations, num_units)
    coefficients = np.linalg.solve(xtx, xty[:, 0])

    def sum_squared_influences(chunk: Chunk) -> np.ndarray:
        scores = np.column_stack(
            [
                compute_cross_products(date_idx, block) @ np.append(-coefficients, 1)
                for date_idx, block in chunk
            ]
        )
        return (np.linalg.solve(xtx, scores) ** 2).sum(axis=1)[None]

    standard_errors = np.sqrt(_sum_over_units(series, days, sum_squared_influences)[0])
    return PanelFit(
        num_observations, num_units, coefficients.tolist(), standard_errors.tolist()
    )


def _sum_over_units(
    series: DataFrame, days: np.ndarray, matrix_fn: Callable[[Chunk], np.ndarray]
) -> np.ndarray:
    """Apply `matrix_fn` to small batches of units on the executors and sum the resulting bounded-size matrices."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), _UNIT_BATCH_SIZE):
                batch_slice = batch.slice(start, _UNIT_BATCH_SIZE)
                chunk = [
                    (
                        np.searchsorted(days, unit_days.values.to_numpy()),
                        values.values.to_numpy().reshape(len(unit_days), -1),
                    )
                    for unit_days, values in zip(
                        batch_slice["days"], batch_slice["values"]
                    )
                ]
                total = matrix_fn(chunk) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"row": np.arange(len(total)), "sums": list(total)})

    partial_sums = series.mapInArrow(
        compute_partial_sums, "row long, sums array<double>"
    ).groupBy("row")
    summed_rows = partial_sums.agg(
        Summarizer.sum(array_to_vector(F.col("sums")))
    ).collect()
    return np.array(
        [sums.toArray() for _, sums in sorted(summed_rows, key=lambda row: row[0])]
    )
