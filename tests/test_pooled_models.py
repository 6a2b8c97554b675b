"""Tests for models pooled across countries, validated against NumPy, holdout weeks or a simulated effect."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelspark.jobs import models
from panelspark.jobs.specifications import load_specification
from panelspark.models import averted, forecasts
from panelspark.models.regression import fit_least_squares
from panelspark.sources.feeds import CASES
from tests.comparison import assert_same_rows, run_query, values
from tests.feeds import make_case_rows, day, make_feed_df, make_df

OBSERVATIONS_SQL = f"""
WITH fact AS ({load_specification("build_cases_deaths")})
SELECT
    1 AS intercept,
    earlier.weekly_cases_per_million AS cases,
    cumulative_vaccine_doses_administered_per_hundred AS doses,
    stringencyindex_average AS stringency,
    cases * doses AS cases_x_doses,
    fact.weekly_deaths_per_million AS deaths
FROM fact
JOIN fact earlier ON earlier.country_code = fact.country_code AND earlier.date_reported = fact.date_reported - 14
JOIN ({load_specification("build_vaccinations")}) v ON v.country_code = fact.country_code AND v.date = fact.date_reported
JOIN ({load_specification("build_government_measures")}) g ON countrycode = fact.country_code AND g.date = fact.date_reported
"""


def build_holdout_weeks_sql(
    valid_day_filter: str, lookback_weeks: int, columns: str, condition: str = "true"
) -> str:
    """Build SQL for holdout weeks (`this`) preceded by `lookback_weeks` complete weeks, joined to the prior week (`last`)."""
    return f"""
    WITH weeks AS (
        SELECT country_code, date_trunc('week', date_reported)::DATE AS week_start,
            sum(new_cases)::BIGINT AS cases, sum(new_deaths)::BIGINT AS deaths
        FROM (SELECT DISTINCT * FROM cases_deaths WHERE {valid_day_filter})
        GROUP BY ALL HAVING count(*) = 7
    )
    SELECT this.country_code, this.week_start, {columns}
    FROM weeks this
    JOIN weeks last ON last.country_code = this.country_code AND last.week_start = this.week_start - 7
    WHERE this.week_start >= DATE '2021-04-05' AND {condition} AND {lookback_weeks} = (
        SELECT count(*) FROM weeks
        WHERE country_code = this.country_code AND this.week_start - week_start BETWEEN 7 AND 7 * {lookback_weeks}
    )
    """


DEATH_WEEKS_SQL = build_holdout_weeks_sql(
    "new_cases >= 0 AND new_deaths >= 0",
    4,
    "this.deaths AS actual_deaths, last.deaths AS previous_deaths",
)
SURGE_WEEKS_SQL = build_holdout_weeks_sql(
    "new_cases >= 0",
    3,
    "5 * this.cases >= 6 * last.cases AS surged",
    "last.cases >= 100",
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_mortality_coefficients_match_numpy_ols(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    features = run_query(data_dir, OBSERVATIONS_SQL).to_pandas().dropna()
    deaths = features.pop("deaths")
    scale = features.abs().max()
    expected = np.linalg.lstsq(features / scale, deaths)[0] / scale

    result = models.mortality_regression(spark, data_dir).collect()

    assert {row.term: row.coefficient for row in result} == pytest.approx(
        expected.to_dict(), rel=1e-7, abs=0
    )
    assert {row.observations for row in result} == {len(features)}


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param([(1, 1, 5), (2, 3, 1)], id="too few rows"),
        pytest.param([(i * i, i, 0.1) for i in range(9)], id="a constant term"),
        pytest.param([(i * i, i, 0.3 * i + 7) for i in range(9)], id="dependent terms"),
    ],
)
def test_coefficients_are_null_without_unique_solution(spark, rows):
    result = fit_least_squares(
        make_df(spark, "y double, a double, b double", rows), "y", ["a", "b"]
    )
    assert [tuple(row) for row in result.collect()] == [
        (term, None, len(rows)) for term in ("intercept", "a", "b")
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_death_forecast_beats_naive_baseline_on_holdout(request, spark, target, folder):
    data_dir = request.getfixturevalue(folder)

    forecast = models.forecast_weekly_deaths(spark, data_dir, target.path).toArrow()

    assert_same_rows(
        forecast.drop_columns("predicted_deaths"), run_query(data_dir, DEATH_WEEKS_SQL)
    )
    actual, previous, predicted = (
        np.log1p(column.to_numpy()) for column in forecast.columns[2:]
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    report = spark.read.parquet(target.report("weekly_deaths")).first()
    assert report.mean_log_error == pytest.approx(np.abs(predicted - actual).mean())
    assert report.last_week_log_error == pytest.approx(np.abs(previous - actual).mean())
    assert report.mean_log_error < report.last_week_log_error
    assert PipelineModel.load(target.model("weekly_deaths")).stages


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_surge_classifier_meets_auc_threshold_on_holdout(
    request, spark, target, folder
):
    data_dir = request.getfixturevalue(folder)

    forecast = models.predict_case_surge(spark, data_dir, target.path).toArrow()

    assert_same_rows(
        forecast.drop_columns("probability"), run_query(data_dir, SURGE_WEEKS_SQL)
    )
    predictions = forecast.to_pandas()
    auc = area_under_roc(predictions["surged"], predictions["probability"])
    assert predictions["probability"].between(0, 1).all()
    assert auc >= 0.75
    assert spark.read.parquet(
        target.report("case_surge")
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(target.model("case_surge")).stages


@pytest.mark.parametrize(
    ("job", "weeks"),
    [
        (models.forecast_weekly_deaths, DEATH_WEEKS_SQL),
        (models.predict_case_surge, SURGE_WEEKS_SQL),
    ],
    ids=["deaths", "surges"],
)
def test_forecast_covers_every_complete_week_in_edge_case_feeds(
    spark, awkward_dir, job, weeks
):
    forecast = job(spark, awkward_dir).toArrow()

    *base_columns, prediction_column = forecast.column_names
    assert_same_rows(forecast.select(base_columns), run_query(awkward_dir, weeks))
    assert (
        len(forecast) > 0 and np.isfinite(forecast[prediction_column].to_numpy()).all()
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (forecasts.weekly_deaths, "predicted_deaths"),
        (forecasts.case_surges, "probability"),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_weeks(
    spark, medium_dir, model, column
):
    cutoff_week = datetime.date(2021, 11, 1)
    cases = CASES.read(spark, medium_dir)
    factor = F.when(F.col("date_reported") >= cutoff_week, 17).otherwise(1)
    perturbed_cases = cases.withColumns(
        {name: F.col(name) * factor for name in ("new_cases", "new_deaths")}
    )

    before_df, after_df = (
        model(feed)
        .rows.where(F.col("week_start") <= cutoff_week)
        .select("country_code", "week_start", column)
        for feed in (cases, perturbed_cases)
    )

    assert cutoff_week in values(before_df, "week_start")
    assert_same_rows(before_df, after_df, tolerance=1e-6)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    rows = [
        {**row, "new_deaths": i // 7}
        for i, row in enumerate(make_case_rows("NA", [50] * 35, "2022-01-03"))
    ]
    cases = make_feed_df(spark, CASES, rows)

    assert values(forecasts.weekly_deaths(cases).rows, "predicted_deaths") == [21]
    assert values(forecasts.case_surges(cases).rows, "probability") == [0.5, 0.5]


def test_forecast_handles_constant_training_data(spark):
    rows = [
        {**row, "new_deaths": 2}
        for row in make_case_rows("NA", [50] * 49, "2021-02-22")
    ]
    forecast = forecasts.weekly_deaths(make_feed_df(spark, CASES, rows))
    assert values(forecast.rows, "predicted_deaths") == pytest.approx([14])


def test_recovers_simulated_vaccination_effect(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    true_averted = 0.0
    for country in range(60):
        intercept = rng.uniform(-5, -3)
        campaign_week = rng.integers(20, 50)
        phase = rng.uniform(0, 6)
        for week in range(80):
            coverage = float(np.clip((week - campaign_week) / 30, 0, 0.9))
            stringency = rng.uniform()
            log_cases = 8 + 2 * np.sin(week / 6 + phase) + coverage
            counterfactual = np.exp(intercept + 0.9 * log_cases - 0.3 * stringency)
            expected = counterfactual * np.exp(-1.2 * coverage)
            true_averted += counterfactual - expected
            features = (coverage, log_cases, stringency)
            rows.append(
                (
                    f"C{country}",
                    day(7 * week),
                    10**6,
                    7,
                    int(rng.poisson(expected)),
                    *features,
                    True,
                )
            )
    rows.append(("SILENT", day(0), 10**6, 7, 5, 0.0, 8.0, 0.5, False))
    rows += [
        (
            "NO POLICY",
            day(7 * week),
            10**6,
            7,
            10**6 * week,
            float(week),
            8.0,
            None,
            True,
        )
        for week in (0, 1)
    ]
    schema = """country_code string, week_start date, population bigint, days bigint, deaths bigint,
        coverage double, log_cases double, stringency double, reports_doses boolean"""
    panel = make_df(spark, schema, rows)

    effects = averted.fit_effects(panel)
    estimates = (
        averted.deaths_averted(panel, effects).toPandas().set_index("country_code")
    )

    assert estimates.index[~estimates["policy_known"]].tolist() == ["NO POLICY"]
    estimates = estimates.drop("NO POLICY")
    assert effects.coefficients == pytest.approx(
        {"coverage": -1.2, "log_cases": 0.9, "stringency": -0.3}, abs=0.03
    )
    assert estimates["deaths_averted"].sum() == pytest.approx(true_averted, rel=0.03)
    assert (
        estimates["deaths_averted_low"].sum()
        < true_averted
        < estimates["deaths_averted_high"].sum()
    )
    assert np.isnan(estimates.loc["SILENT", "deaths_averted"])
    monkeypatch.setattr(averted, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        averted.fit_effects(panel)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_deaths_averted_accounts_for_every_reported_death(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    reported_deaths_sql = f"""SELECT country_code, sum(new_deaths)::BIGINT AS observed_deaths
        FROM ({load_specification("located_case_fact")}) WHERE new_deaths IS NOT NULL GROUP BY ALL"""

    result = models.estimate_deaths_averted(spark, data_dir).toArrow()

    assert_same_rows(
        result.select(["country_code", "observed_deaths"]),
        run_query(data_dir, reported_deaths_sql),
    )
    estimates = result.to_pandas().dropna(subset="deaths_averted")
    assert len(estimates) > 0
    assert (
        estimates["deaths_averted"]
        .between(estimates["deaths_averted_low"], estimates["deaths_averted_high"])
        .all()
    )


def test_mortality_coefficients_are_null_for_empty_feed(spark, empty_dir):
    assert (
        values(models.mortality_regression(spark, empty_dir), "coefficient")
        == [None] * 5
    )


@pytest.mark.parametrize(
    "job",
    [
        models.forecast_weekly_deaths,
        models.predict_case_surge,
        models.estimate_deaths_averted,
    ],
)
def test_model_jobs_return_no_rows_for_empty_feed(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
