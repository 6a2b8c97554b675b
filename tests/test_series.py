"""Tests for daily time series operators."""

from random import Random

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.series import (
    TimeSeriesSpec,
    fill_missing_dates,
    interpolate,
    asof_join,
    with_period_growth,
)
from tests.comparison import collect_sorted_tuples, values
from tests.feeds import day, make_df

SERIES = TimeSeriesSpec("key", date="date")


def table(spark: SparkSession, *rows: tuple[str | None, int, int | None]) -> DataFrame:
    """Build a DataFrame from (key, day number, value) tuples."""
    return make_df(
        spark,
        "key string, date date, x bigint",
        [(key, day(day_num), x) for key, day_num, x in rows],
    )


def compute_growth(spark: SparkSession, counts: list[int | None]) -> DataFrame:
    rows = (
        ("A", day_num, count) for day_num, count in reversed(list(enumerate(counts)))
    )
    return with_period_growth(table(spark, *rows), SERIES, {"x": "x"})


def test_weekly_sum_allows_at_most_one_null_day(spark):
    weekly_df = compute_growth(spark, [10] * 7 + [20, None] + [20] * 5 + [None, 20])

    assert values(weekly_df, "weekly_x", "date") == [None] * 5 + [
        60,
        70,
        80,
        70,
        80,
        90,
        100,
        110,
        120,
        None,
        120,
    ]
    expected_growth = [83.3, 71.39999999999999, None, 71.39999999999999]
    assert (
        values(weekly_df, "weekly_pct_growth_x", "date")
        == [None] * 12 + expected_growth
    )


@pytest.mark.parametrize(
    ("first", "second", "growth"), [(0, 1, [None, None]), (1, 0, [-83.3, -100])]
)
def test_growth_is_null_from_zero_baseline_but_defined_for_drop_to_zero(
    spark, first, second, growth
):
    assert (
        values(
            compute_growth(spark, [first] * 7 + [second] * 7),
            "weekly_pct_growth_x",
            "date",
        )[-2:]
        == growth
    )


def test_weekly_window_is_row_based_unless_missing_dates_are_filled(spark):
    sparse_df = table(spark, *(("A", day_num, 1) for day_num in (1, 2, 3, 4, 5, 6, 20)))

    by_rows_df, by_days_df = (
        with_period_growth(df, SERIES, {"x": "x"})
        for df in (sparse_df, fill_missing_dates(sparse_df, SERIES))
    )

    assert values(by_rows_df, "weekly_x", "date")[-1] == 7
    assert values(by_days_df, "weekly_x", "date")[-1] is None


def test_rolling_sum_growth_and_interpolation_match_pandas(spark):
    rng = Random(5)
    rows = [
        (f"K{i // 40}", i % 40, rng.choice([None, 0, *rng.sample(range(900), 8)]))
        for i in range(1200)
    ]
    growth_df = with_period_growth(
        table(spark, *rng.sample(rows, len(rows))), SERIES, {"x": "x"}
    )

    actual_pdf = (
        interpolate(growth_df.withColumn("filled", F.col("x")), SERIES, ["filled"])
        .orderBy("key", "date")
        .toPandas()
    )

    for _, series in actual_pdf.groupby("key"):
        weekly = series["x"].rolling(7, min_periods=6).sum()
        growth = (
            weekly / weekly.shift(7).where(lambda previous: previous > 0) - 1
        ).round(3) * 100
        pd.testing.assert_series_equal(
            series["weekly_x"], weekly, check_names=False, check_exact=True
        )
        pd.testing.assert_series_equal(
            series["weekly_pct_growth_x"], growth, check_names=False, check_exact=True
        )
        pd.testing.assert_series_equal(
            series["filled"], series["x"].interpolate(), check_names=False
        )


def test_fill_missing_dates_covers_full_range_even_for_out_of_range_series(spark):
    reports_df = table(
        spark,
        ("A", 1, 5),
        ("A", 2, 10),
        ("A", 4, 30),
        ("B", 3, 7),
        ("EARLY", 0, 1),
        ("LATE", 9, 1),
    )

    filled_df = fill_missing_dates(reports_df, SERIES, F.lit(day(2)), F.lit(day(4)))

    assert values(filled_df, "date", "key", "date") == [day(2), day(3), day(4)] * 4
    assert (
        values(filled_df, "x", "key", "date")
        == [10, None, 30, None, 7, None] + [None] * 6
    )
    assert values(filled_df.where("reported"), "x") == [7, 10, 30]


def test_interpolate_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    gaps_df = table(
        spark,
        *(
            ("A", day_num, x)
            for day_num, x in enumerate([None, 10, None, None, 40, None])
        ),
    )
    assert values(interpolate(gaps_df, SERIES, ["x"]), "x", "date") == [
        None,
        10,
        20,
        30,
        40,
        40,
    ]


def test_asof_join_matches_same_date_and_skips_null_values(spark):
    left_df = table(spark, ("A", 1, 0), ("A", 2, 0), ("A", 9, 0), ("B", 9, 0)).drop("x")
    right_df = table(spark, ("A", 2, 20), ("A", 5, 50), ("A", 8, None), ("A", 10, 100))
    assert values(asof_join(left_df, right_df, SERIES), "x", "key", "date") == [
        None,
        20,
        50,
        None,
    ]


def test_gather_deduplicates_by_key_and_date(spark):
    rows = [(None, 1, 4), ("A", 1, 1), ("A", 2, None), ("B", 2, 3)]
    assert collect_sorted_tuples(
        SERIES.gather(table(spark, *rows * 3))
    ) == collect_sorted_tuples(table(spark, *rows))


@pytest.mark.parametrize("flooded", ["A", None])
def test_only_skewed_series_are_deduplicated_before_shuffle(spark, flooded):
    reports_df = table(
        spark, *[(flooded, 1, 1)] * 50, (flooded, 2, 2), *[("B", 1, 3)] * 2
    )
    assert values(SERIES.without_floods(reports_df, max_rows=10), "x") == [1, 2, 3, 3]
