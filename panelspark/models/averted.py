"""Estimate deaths averted by vaccination, using a Poisson regression over all countries and weeks.

    log E[deaths] = country fixed effect + b1 * coverage + b2 * log(1 + lagged cases) + b3 * stringency

Lagged cases control for epidemic waves, and fixed effects absorb each country's size, age structure and reporting
practices. The counterfactual sets coverage to 0 and holds everything else constant. It therefore captures protection
against death but not averted infections, and is confounded by anything else that reduced severity as coverage rose.

The fixed effects have a closed form (Hausman, Hall and Griliches, 1984), so each Newton step is one aggregation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK, week_start
from panelspark.functions.numbers import (
    MILLION,
    Z_SCORE_95,
    null_if_non_positive,
    safe_divide,
)
from panelspark.operators.series import TimeSeriesSpec
from panelspark.operators.sizing import repartition_by_keys
from panelspark.plans.facts import DOSES_PER_HUNDRED, filter_known_countries
from panelspark.plans.policy import STRINGENCY
from panelspark.plans.star import (
    COUNTRY_DAY_KEYS,
    select_policy_indexes,
    select_vaccination_measures,
)
from panelspark.sources.workspace import materialize

TERMS = ("coverage", "log_cases", "stringency")

# Two doses per person correspond to a coverage of 1. Boosters can push it above 1.
_FULL_COVERAGE_DOSES = 200
_MAX_STEPS = 50
_MAX_STEP_LENGTH = 1.0
_STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Effects:
    """Coefficients of the identifiable `TERMS`, with standard errors clustered by country."""

    coefficients: dict[str, float]
    standard_errors: dict[str, float]


def build_weekly_panel(
    case_fact: DataFrame, vaccinations: DataFrame, policy: DataFrame, rows: int = 0
) -> DataFrame:
    """Return one row per country and week, with its deaths and the values of `TERMS` lagged by two weeks.

    Doses and policy are forward-filled. Before the first report, coverage is 0 and stringency is null.
    Cases use the daily mean of the previous three weeks to smooth out reporting backlogs. Data is repartitioned by
    country, with the partition count based on `rows`, the approximate row count of the three tables.
    """
    timeline = (
        filter_known_countries(case_fact)
        .select(*COUNTRY_DAY_KEYS, "population", "new_cases", "new_deaths")
        .unionByName(
            select_vaccination_measures(vaccinations, [DOSES_PER_HUNDRED]),
            allowMissingColumns=True,
        )
        .unionByName(
            select_policy_indexes(policy, [STRINGENCY]), allowMissingColumns=True
        )
    )
    partitioned = repartition_by_keys(timeline, ["country_code"], rows)
    weekly = partitioned.groupBy(
        "country_code", week_start("date_reported").alias("week_start")
    ).agg(
        *alias_columns(
            days=F.count("new_deaths"),
            deaths=total("new_deaths"),
            population=F.max(null_if_non_positive("population")),
        ),
        *alias_columns(
            cases=F.avg("new_cases"),
            doses=F.min(DOSES_PER_HUNDRED),
            policy=F.avg(STRINGENCY),
        ),
    )
    series = TimeSeriesSpec("country_code", date="week_start")
    lag_window = series.days(None, -2 * DAYS_PER_WEEK)
    doses = F.greatest(F.last("doses", ignorenulls=True).over(lag_window), F.lit(0.0))
    terms = {
        "coverage": doses / _FULL_COVERAGE_DOSES,
        "log_cases": F.log1p(
            F.avg("cases").over(series.days(-3 * DAYS_PER_WEEK, -DAYS_PER_WEEK))
            * DAYS_PER_WEEK
        ),
        "stringency": F.last("policy", ignorenulls=True).over(lag_window) / 100,
        "reports_doses": F.count("doses").over(series.whole) > 0,
    }
    panel = weekly.select(
        "country_code",
        "week_start",
        "population",
        "days",
        "deaths",
        *alias_columns(**terms),
    )
    return materialize(panel.filter(F.col("days") > 0))


def fit_effects(panel: DataFrame) -> Effects:
    """Fit the model on complete weeks with non-null cases and policy, for countries that report doses."""
    training = panel.filter(
        F.col("reports_doses") & (F.col("days") == DAYS_PER_WEEK)
    ).dropna(subset=list(TERMS))
    coefficients = np.array([1.0 if term == "log_cases" else 0.0 for term in TERMS])
    compute_derivatives = _make_derivatives_fn(training)
    for _ in range(_MAX_STEPS):
        score, information, score_covariance = compute_derivatives(coefficients)
        inverse = np.linalg.pinv(information, rcond=1e-10, hermitian=True)
        step = inverse @ score
        coefficients = coefficients + step / max(
            1.0, np.abs(step).max() / _MAX_STEP_LENGTH
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            is_identified = np.isclose(np.diag(inverse @ information), 1.0)
            std_errors = np.sqrt(np.abs(np.diag(inverse @ score_covariance @ inverse)))
            identified_terms = [
                (term, i) for i, term in enumerate(TERMS) if is_identified[i]
            ]
            return Effects(
                *(
                    {term: float(values[i]) for term, i in identified_terms}
                    for values in (coefficients, std_errors)
                )
            )
    raise RuntimeError(f"the fit did not settle in {_MAX_STEPS} steps")


def deaths_averted(panel: DataFrame, effects: Effects) -> DataFrame:
    """Return observed, counterfactual and averted deaths per country, with a 95% confidence interval for the latter.

    Estimates are null for countries that never reported doses, and for all if the coverage effect is not identified.
    Countries where `policy_known` is false are excluded from the fit and use the effect estimated from the others.
    """
    effect = effects.coefficients.get("coverage")
    std_error = effects.standard_errors.get("coverage")

    def estimate_averted(z_score: float) -> Column:
        protection = F.lit(
            None if effect is None else z_score * std_error - effect
        ).cast("double")
        return F.sum(
            F.when(
                F.col("reports_doses"),
                F.col("deaths") * F.expm1(protection * F.col("coverage")),
            )
        )

    return panel.groupBy("country_code").agg(
        *alias_columns(
            weeks=F.count("*"),
            final_coverage=F.max_by(
                F.when(F.col("reports_doses"), F.col("coverage")), "week_start"
            ),
            observed_deaths=F.sum("deaths"),
            deaths_without_vaccines=F.sum("deaths") + estimate_averted(0),
            deaths_averted=estimate_averted(0),
            deaths_averted_low=estimate_averted(-Z_SCORE_95),
            deaths_averted_high=estimate_averted(Z_SCORE_95),
            deaths_averted_per_million=safe_divide(
                estimate_averted(0), F.avg("population"), MILLION
            ),
            policy_known=F.count("stringency") > 0,
        )
    )


def _make_derivatives_fn(
    training: DataFrame,
) -> Callable[[np.ndarray], list[np.ndarray]]:
    """Return a function mapping coefficients to the score, information matrix and country-clustered score covariance."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    def aggregate_matrix(entry_fn: Callable[[str, str], Column]) -> Column:
        return F.array(
            *(
                F.array(*(total(entry_fn(row, column)) for column in TERMS))
                for row in TERMS
            )
        )

    deaths = F.sum("deaths")
    means = {term: weighted_mean(F.col(term)) for term in TERMS}
    country_aggs = [
        (F.sum(F.col("deaths") * F.col(term)) - deaths * means[term]).alias(term)
        for term in TERMS
    ]
    for a, b in product(TERMS, TERMS):
        country_aggs.append(
            (deaths * (weighted_mean(F.col(a) * F.col(b)) - means[a] * means[b])).alias(
                f"{a}_{b}"
            )
        )
    score = F.array(*(total(term) for term in TERMS))
    information = aggregate_matrix(lambda a, b: F.col(f"{a}_{b}"))
    score_covariance = aggregate_matrix(lambda a, b: F.col(a) * F.col(b))

    def compute_derivatives(coefficients: np.ndarray) -> list[np.ndarray]:
        weight = F.exp(
            sum(F.col(term) * float(value) for term, value in zip(TERMS, coefficients))
        )
        country_stats = (
            training.withColumn("weight", weight)
            .groupBy("country_code")
            .agg(*country_aggs)
        )
        return [
            np.array(sums)
            for sums in country_stats.agg(score, information, score_covariance).first()
        ]

    return compute_derivatives
