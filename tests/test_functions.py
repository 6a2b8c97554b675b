"""Unit tests for column expressions, using hand-computed expected values."""

import datetime
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import aggregates, dates, numbers, places, text
from panelspark.functions.classes import BinningScheme
from tests.comparison import values
from tests.feeds import day, make_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of `expected` (typed as `data_type`) to its value."""

    def assert_outputs(
        expression: Callable[[Column], Column], data_type: str, expected: dict
    ) -> None:
        input_df = make_df(spark, f"at int, x {data_type}", enumerate(expected))
        assert values(
            input_df.withColumn("y", expression(F.col("x"))), "y", "at"
        ) == list(expected.values())

    return assert_outputs


def test_invalid_numbers_become_null(check):
    check(
        numbers.finite,
        "double",
        {-1.5: -1.5, NAN: None, INFINITY: None, -INFINITY: None},
    )
    check(numbers.non_negative, "bigint", {-1: None, 0: 0, 2**40: 2**40, None: None})
    check(
        numbers.whole_number,
        "double",
        {7.9: 7, -7.9: -7, NAN: None, 2.0**63: None, -(2.0**63): -(2**63)},
    )


def test_rounding_is_half_even_on_scaled_double(check):
    check(
        numbers.round_thousandths,
        "double",
        {0.0625: 0.062, 0.5015: 0.501, 0.0635: 0.064},
    )


def test_rounding_matches_numpy_bit_for_bit(spark):
    x = F.col("id") * 0.00025
    result = (
        spark.range(-20_000, 20_000)
        .select(x.alias("x"), numbers.round_thousandths(x).alias("rounded"))
        .toArrow()
    )
    assert (
        result["rounded"].to_numpy().tobytes()
        == result["x"].to_numpy().round(3).tobytes()
    )


def test_pct_growth_rounds_before_scaling_and_is_null_for_zero_baseline(check):
    check(
        partial(numbers.pct_growth, F.lit(120)),
        "bigint",
        {70: 71.39999999999999, 120: 0, 0: None, None: None},
    )


def test_per_capita_requires_positive_population(check):
    per_million = partial(numbers.per_capita, F.lit(70), base=numbers.MILLION)
    check(
        per_million,
        "bigint",
        {2_000_000: 35, 3_000_000: 23.333, 0: None, -5: None, None: None},
    )


def test_date_parsers_return_null_for_invalid_or_malformed_dates(check):
    leap_day = datetime.date(2020, 2, 29)
    invalid = [
        "2021-02-29",
        "2021-1-3",
        "2021-01-03 ",
        "2021-01-03T00",
        "20210103",
        "",
        None,
    ]
    check(
        text.parse_iso_date,
        "string",
        {"2020-02-29": leap_day, **dict.fromkeys(invalid)},
    )
    invalid = [
        "20210229",
        "2021-03-04",
        "2021034",
        "202103045",
        "20210304\n",
        "+0210304",
        None,
    ]
    check(
        text.parse_compact_date,
        "string",
        {"20200229": leap_day, **dict.fromkeys(invalid)},
    )


def test_numeric_parsers_return_null_for_unsupported_formats(check):
    invalid = ["12.5", "12.00", "+1", " 1", "1e3", "n/a", "9" * 19]
    check(
        text.parse_count,
        "string",
        {"12.0": 12, "-007": -7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )
    check(
        text.parse_decimal,
        "string",
        {"-0.25": -0.25, "3": 3, **dict.fromkeys(["1.", ".5", "NaN", "1e2"])},
    )
    check(
        text.parse_numeric_code,
        "string",
        {"007": 7, **dict.fromkeys(["", "-7", "1234567890"])},
    )


def test_csv_fields_unquotes_values_and_rejects_malformed_quoting(check):
    long_field = 'x"' * 50_000
    lines = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a, ""b""",""': ['a, "b"', ""],
        '"' + 'x""' * 50_000 + '"': [long_field],
    }
    check(
        text.csv_fields,
        "string",
        {**lines, **dict.fromkeys(['"open', 'in"side', '"a"b', ' "a"'])},
    )


def test_parses_hierarchy_from_location_keys(check):
    keys = ["NA", "US_KD", "US_KD_017", "US_", None]
    check(
        places.is_country, "string", dict(zip(keys, [True, False, False, False, None]))
    )
    check(places.depth, "string", dict(zip(keys, [0, 1, 2, 1, None])))
    check(
        places.parent_key, "string", dict(zip(keys, [None, "US", "US_KD", "US", None]))
    )
    check(places.country_key, "string", dict(zip(keys, ["NA", "US", "US", "US", None])))


def test_weeks_span_year_boundary_and_longer_periods_align_to_january(check):
    check(dates.week_start, "date", {day(3): day(-3), day(4): day(4)})
    check(
        partial(dates.period_start, period="semester"),
        "date",
        {day(181): day(1), day(182): day(182)},
    )
    check(partial(dates.period_start, period="trimester"), "date", {day(181): day(91)})


def test_date_range_is_null_when_end_precedes_start(check):
    check(
        partial(dates.days_from_to, F.lit(day(2))),
        "date",
        {day(3): [day(2), day(3)], day(1): None, None: None},
    )


@pytest.mark.parametrize(
    ("edges", "colours"), [((), ()), ((0, 5, 5), ("a", "b", "c")), ((0, 5), ("a",))]
)
def test_binning_scheme_requires_increasing_edges_with_one_colour_each(edges, colours):
    with pytest.raises(ValueError):
        BinningScheme(edges, colours)


def test_latest_non_null_aggregates_order_by_date_and_skip_nulls(spark):
    df = make_df(
        spark, "date date, total int", [(day(1), 9), (day(2), 7), (day(3), None)]
    )
    latest_df = df.agg(
        aggregates.latest_non_null_value("total", "date"),
        aggregates.latest_non_null_date("total", "date"),
    )
    assert tuple(latest_df.first()) == (7, day(2))


def test_correlation_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        "x double, y double, flat double",
        [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1)],
    )
    result = df.agg(
        aggregates.pearson_correlation("x", "y"),
        aggregates.pearson_correlation("x", "flat"),
    ).first()
    assert tuple(result) == (pytest.approx(-1), None)
