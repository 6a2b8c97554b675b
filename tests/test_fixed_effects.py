"""Tests for the country and date fixed-effects regression, validated against dummy-variable OLS."""

import math

import numpy as np
import pandas as pd
import pytest

from panelspark.jobs.policy import policy_measure_effects
from panelspark.models.fixed_effects import (
    PanelFit,
    policy_observations,
    fit_two_way_fixed_effects,
)
from panelspark.sources.feeds import CASES, POLICY_LEVELS, POLICY_MEASURES
from tests.comparison import collect_sorted_tuples
from tests.feeds import make_case_rows, day, make_feed_df, make_df

SCHEMA = "unit int, date date, a double, b double, y double"


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Return an unbalanced panel of two groups with disjoint dates, plus a singleton observation."""
    rng = np.random.default_rng(1)
    keys = [
        (unit, t + 100 * (unit > 8))
        for unit in range(12)
        for t in range(30)
        if rng.random() < 0.7
    ]
    rows = [
        (unit, day(t), *rng.normal(unit + t % 5, 1, 3))
        for unit, t in [*keys, (99, 500)]
    ]
    return pd.DataFrame(rows, columns=["unit", "date", "a", "b", "y"])


def fit_panel(spark, panel: pd.DataFrame) -> PanelFit:
    return fit_two_way_fixed_effects(
        make_df(spark, SCHEMA, panel.itertuples(index=False)),
        "unit",
        "date",
        ["a", "b"],
        "y",
    )


def test_coefficients_and_clustered_errors_match_dummy_variable_ols(spark, panel):
    design = pd.get_dummies(panel.drop(columns="y"), columns=["unit", "date"]).to_numpy(
        float
    )
    pinv = np.linalg.pinv(design, rcond=1e-10)
    influence = pd.DataFrame(
        (pinv[:2] * (panel["y"] - design @ pinv @ panel["y"]).to_numpy()).T
    )

    fit = fit_panel(spark, panel)

    assert (fit.observations, fit.units) == (len(panel), 13)
    assert fit.coefficients == pytest.approx(pinv[:2] @ panel["y"], rel=1e-8)
    assert fit.standard_errors == pytest.approx(
        np.linalg.norm(influence.groupby(panel["unit"]).sum(), axis=0)
    )


def test_regressor_collinear_with_fixed_effects_yields_no_estimates(spark, panel):
    collinear_panel = panel.assign(
        b=panel["unit"] * 2.0 + [date.day for date in panel["date"]]
    )
    assert fit_panel(spark, collinear_panel) == PanelFit(len(panel), 13)


def test_policy_observations_join_case_growth_14_to_21_days_later(spark):
    levels = {"countrycode": "NAU", **dict.fromkeys(POLICY_MEASURES, 1)}
    rows = [
        {**levels, "date": date}
        for date in ("20210101", "20210101", "2021-01-01", "20210102", "20201220")
    ]
    policy = make_feed_df(
        spark,
        POLICY_LEVELS,
        [*rows, {**levels, "date": "20201231", "mask_rules": None}],
    )
    cases = make_feed_df(
        spark, CASES, make_case_rows("NA", [0] * 8 + [10] * 7 + [30] * 7)
    )

    result = policy_observations(
        policy, cases, make_df(spark, "alpha_2 string, alpha_3 string", [("NA", "NAU")])
    )

    assert collect_sorted_tuples(result.select("date", "growth")) == [
        (day(1), pytest.approx(math.log(3)))
    ]


def test_policy_measure_effects_estimates_all_measures_or_none(
    spark, medium_dir, empty_dir
):
    assert all(
        row.std_error > 0 and row.countries > 1
        for row in policy_measure_effects(spark, medium_dir).collect()
    )
    assert policy_measure_effects(spark, empty_dir).collect() == [
        (name, None, None, 0, 0) for name in POLICY_MEASURES
    ]
