"""Tests for models fitted independently to each time series."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.jobs import models
from panelspark.models.reproduction import (
    estimate_reproduction_numbers,
    serial_interval,
)
from panelspark.models.smoothing import smooth_cases, never_falling
from panelspark.models.uptake import fit_logistic
from panelspark.sources.feeds import CASES
from tests.comparison import run_query, values
from tests.feeds import make_case_rows, make_feed_df


def compute_reference_isotonic_fit(series: np.ndarray) -> np.ndarray:
    """Compute isotonic regression with the max-min formula: max over start <= i of min over end >= i of the mean."""
    prefix_sums = np.concatenate([[0], np.cumsum(series)])
    indices = np.arange(len(series))
    lengths = indices - indices[:, None] + 1
    means = np.where(
        lengths > 0,
        (prefix_sums[1:] - prefix_sums[:-1, None]) / np.maximum(lengths, 1),
        -np.inf,
    )
    return np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1].max(axis=0)


def compute_curve_rmse(
    days: np.ndarray, persons: np.ndarray, plateau: float, midpoint: float, scale: float
) -> float:
    predicted = plateau / (1 + np.exp(np.minimum((midpoint - days) / scale, 700)))
    return float(np.sqrt(np.mean((predicted - persons) ** 2)))


def test_isotonic_fit_pools_adjacent_violators():
    assert never_falling(np.array([10, 12, 11, 11, 15])).tolist() == [
        10,
        34 / 3,
        34 / 3,
        34 / 3,
        15,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=30))
def test_isotonic_fit_matches_reference(series):
    np.testing.assert_allclose(
        never_falling(np.array(series)),
        compute_reference_isotonic_fit(np.array(series)),
    )


def test_cumulative_series_are_repaired_per_location(spark, awkward_dir):
    expected_pdf = run_query(
        awkward_dir,
        """SELECT DISTINCT location_key, date, cumulative_vaccine_doses_administered AS reported FROM vaccinations
           WHERE location_key IS NOT NULL AND reported IS NOT NULL ORDER BY ALL""",
    ).to_pandas()

    actual_pdf = (
        models.repair_cumulative_series(spark, awkward_dir)
        .orderBy("location_key", "date")
        .toPandas()
    )

    assert actual_pdf.drop(columns="repaired").equals(expected_pdf)
    for _, group in actual_pdf.groupby("location_key"):
        np.testing.assert_allclose(
            group["repaired"],
            compute_reference_isotonic_fit(group["reported"].to_numpy()),
        )


def test_smoothing_starts_at_first_valid_value_and_carries_forward_over_invalid_values(
    spark,
):
    smoothed_df = smooth_cases(
        make_feed_df(
            spark, CASES, make_case_rows("NA", [None, -1, 8, 16, None, -3, 2]) * 2
        )
    )
    assert values(smoothed_df, "smoothed_cases", "date_reported") == [
        None,
        None,
        8,
        10,
        10,
        10,
        8,
    ]


def test_fit_logistic_recovers_parameters_of_exact_curve():
    days = np.arange(-10, 400, 3)
    fitted = fit_logistic(days, 5e6 / (1 + np.exp((180 - days) / 25)))
    assert fitted == pytest.approx((5e6, 180, 25, 0), rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "medium_dir"])
def test_uptake_fits_beat_mean_baseline_and_are_locally_optimal(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    points_pdf = run_query(
        data_dir,
        """SELECT DISTINCT location_key, date - DATE '2020-12-02' AS day, cumulative_persons_vaccinated AS persons
           FROM vaccinations WHERE location_key IS NOT NULL AND persons > 0""",
    ).to_pandas()
    points_by_location = {
        key: group
        for key, group in points_pdf.groupby("location_key")
        if group["persons"].nunique() >= 30
    }

    fits = models.fit_vaccination_uptake(spark, data_dir).collect()

    assert sorted(fit.location_key for fit in fits) == sorted(points_by_location)
    converged = []
    for fit in fits:
        days, persons = (
            points_by_location[fit.location_key][["day", "persons"]].to_numpy().T
        )
        params, deltas = np.array([fit.plateau, fit.midpoint, fit.pace]), np.diag(
            [fit.plateau / 100, 1, fit.pace / 100]
        )
        assert fit.points == len(days) and fit.plateau > 0 and fit.pace > 0
        assert fit.rmse == pytest.approx(compute_curve_rmse(days, persons, *params))
        min_perturbed_rmse = min(
            compute_curve_rmse(days, persons, *(params + delta))
            for delta in [*deltas, *-deltas]
        )
        converged.append(
            fit.rmse < persons.std() and min_perturbed_rmse > 0.99 * fit.rmse
        )
    assert np.mean(converged) >= 0.95


@pytest.mark.parametrize("daily_growth", [0.95, 1.0, 1.1])
def test_reproduction_number_matches_renewal_equation_for_constant_growth(
    spark, daily_growth
):
    counts = [round(1e6 * daily_growth**i) for i in range(40)]
    expected = 1 / sum(
        weight / daily_growth**lag for lag, weight in serial_interval().items()
    )

    last_row = (
        estimate_reproduction_numbers(
            make_feed_df(spark, CASES, make_case_rows("NA", counts))
        )
        .orderBy("date_reported")
        .tail(1)[0]
    )

    assert last_row.reproduction_number == pytest.approx(expected, rel=1e-4)
    assert last_row.low < expected < last_row.high


def test_every_reported_day_has_estimate_or_reason_and_spikes_are_flagged(spark):
    counts = [*[100] * 20, 0, 0, 300, *[100] * 7, 9_000, *[100] * 20]
    rows = make_case_rows("NA", counts) + make_case_rows("VO", [1] * 20 + [None])
    estimates = (
        estimate_reproduction_numbers(make_feed_df(spark, CASES, rows))
        .orderBy("country_code", "date_reported")
        .collect()
    )

    assert len(estimates) == len(rows)
    assert all(
        (row.reason is None) != (row.reproduction_number is None) for row in estimates
    )
    assert (estimates[0].reason, estimates[-1].reason) == (
        "too few reports",
        "too few cases",
    )
    assert [row.reproduction_number for row in estimates[20:30]] == pytest.approx(
        [1] * 10, abs=0.01
    )
    assert [i for i, row in enumerate(estimates) if row.has_spike] == list(
        range(30, 44)
    )


@pytest.mark.parametrize(
    "job", [models.repair_cumulative_series, models.fit_vaccination_uptake]
)
def test_empty_feed_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
