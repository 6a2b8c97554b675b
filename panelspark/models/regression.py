"""Pooled linear regression of weekly deaths across all countries and days."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.plans.facts import (
    DOSES_PER_HUNDRED,
    get_country_series_spec,
    filter_known_countries,
)
from panelspark.plans.policy import STRINGENCY
from panelspark.plans.star import (
    COUNTRY_DAY_KEYS,
    join_daily_tables,
    select_policy_indexes,
    select_vaccination_measures,
)
from panelspark.plans.trends import DEATH_LAG_DAYS

MORTALITY_COLUMN = "weekly_deaths_per_million"

# Regressors are treated as collinear if the smallest eigenvalue of their correlation matrix is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_mortality_model(
    case_fact: DataFrame, vaccinations: DataFrame, policy: DataFrame
) -> DataFrame:
    """Regress weekly deaths per million on cases lagged by two weeks, doses, stringency and a cases-doses interaction.

    A negative interaction coefficient means that case fatality was lower where more doses had been given.
    """
    lagged_cases = get_country_series_spec(case_fact, "date_reported").days_before(
        "weekly_cases_per_million", DEATH_LAG_DAYS
    )
    outcomes = filter_known_countries(case_fact).select(
        *COUNTRY_DAY_KEYS, *alias_columns(deaths=MORTALITY_COLUMN, cases=lagged_cases)
    )
    doses = select_vaccination_measures(
        vaccinations, [DOSES_PER_HUNDRED]
    ).withColumnRenamed(DOSES_PER_HUNDRED, "doses")
    stringency = select_policy_indexes(policy, [STRINGENCY]).withColumnRenamed(
        STRINGENCY, "stringency"
    )
    joined = join_daily_tables(join_daily_tables(outcomes, doses), stringency)
    observations = joined.withColumn("cases_x_doses", F.col("cases") * F.col("doses"))
    return fit_least_squares(
        observations, "deaths", ["cases", "doses", "stringency", "cases_x_doses"]
    )


def fit_least_squares(
    df: DataFrame, outcome_col: str, regressor_cols: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares on complete rows. Return `term`, `coefficient` and `observations`, intercept first.

    Means and covariances are aggregated in a single pass. All coefficients are null if the solution is not unique,
    whereas MLlib would silently pick one solution.
    """
    columns = [*regressor_cols, outcome_col]
    complete_rows = df.filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
    )
    moments = complete_rows.agg(
        *alias_columns(
            count=F.count("*"),
            all_vary=F.array_min(
                F.array(*(F.min(column) < F.max(column) for column in regressor_cols))
            ),
            means=F.array(*(F.avg(column) for column in columns)),
            covariances=F.array(
                *(
                    F.covar_pop(*sorted(pair))
                    for pair in product(regressor_cols, columns)
                )
            ),
        )
    )
    terms = ["intercept", *regressor_cols]

    def solve_from_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (row,) = pa.Table.from_batches(batches).to_pylist()
        coefficients = pa.array(
            _solve_coefficients(**row) or [None] * len(terms), pa.float64()
        )
        yield pa.record_batch(
            {
                "term": terms,
                "coefficient": coefficients,
                "observations": [row["count"]] * len(terms),
            }
        )

    return moments.mapInArrow(
        solve_from_moments, "term string, coefficient double, observations bigint"
    )


def _solve_coefficients(
    count: int, all_vary: bool | None, means: list[float], covariances: list[float]
) -> list[float] | None:
    """Solve for the intercept and slopes from the moments (outcome last), standardizing regressors to a common scale."""
    if count < len(means) or not all_vary:
        return None
    cov_matrix = np.reshape(covariances, (-1, len(means)))
    std_devs = np.sqrt(np.diag(cov_matrix))
    corr_matrix = cov_matrix[:, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(corr_matrix)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(corr_matrix, cov_matrix[:, -1] / std_devs) / std_devs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
