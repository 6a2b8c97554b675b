"""Tests for tables and reports, using small inputs with hand-computed expected results."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import dimensions, facts, maps, outbreaks, places, quality, trends
from panelspark.plans.facts import TOTAL_DOSES
from panelspark.sources.feeds import CASES, LOCATIONS, POPULATION, VACCINATIONS
from tests.comparison import collect_sorted_tuples, values
from tests.feeds import make_case_rows, day, make_feed_df, make_df


@pytest.fixture(scope="module")
def countries(spark) -> tuple[DataFrame, DataFrame]:
    """Return the location and population dimensions for two fictional countries."""
    locations = [
        {"alpha_2": "NA", "alpha_3": "NAU", "name": "Nauvexia"},
        {"alpha_2": "VO", "alpha_3": "VOR", "name": "Vor"},
    ]
    population = [{"economy": "NAU", "yr2021": 1000.0, "yr2022": 2e6}]
    return (
        dimensions.build_location_dim(make_feed_df(spark, LOCATIONS, locations)),
        dimensions.build_population_by_year(
            make_feed_df(spark, POPULATION, population)
        ),
    )


def make_dose_totals_df(
    spark: SparkSession, *rows: tuple[str | None, int, int | None]
) -> DataFrame:
    """Build a vaccinations DataFrame from (location key, day number, total doses) tuples."""
    records = [
        {"location_key": key, "date": day(day_number), TOTAL_DOSES: doses}
        for key, day_number, doses in rows
    ]
    return make_feed_df(spark, VACCINATIONS, records)


def make_incidence_df(
    spark: SparkSession, *rows: tuple[str, int, float | None]
) -> DataFrame:
    """Build a case fact table from (country, day number, weekly incidence) tuples, with one new case per row."""
    schema = "country_code string, date_reported date, weekly_cases_per_million double, new_cases int, new_deaths int"
    return make_df(
        spark,
        schema,
        [(code, day(day_number), rate, 1, None) for code, day_number, rate in rows],
    )


def test_case_fact_joins_population_by_year_and_keeps_unmatched_rows(spark, countries):
    cases = make_feed_df(
        spark,
        CASES,
        make_case_rows("NA", [70, 70], "2023-12-31") + make_case_rows("ZZ", [-1]),
    )

    fact = facts.case_fact(cases, *countries).select(
        "country_code", "new_cases", "population", "new_cases_per_million"
    )

    assert collect_sorted_tuples(fact) == [
        (None, None, None, None),
        ("NAU", 70, None, None),
        ("NAU", 70, 2_000_000, 35),
    ]


def test_vaccination_table_uses_shared_date_spine_and_groups_unmatched_codes(
    spark, countries
):
    matched_rows = [("NA", 0, 5), ("NA", 1, 250), ("NA", 3, 300), ("VO", 2, 7)]
    unmatched_rows = [("ZY", 2, 1), ("ZZ", 2, 2), ("NA_X", 9, 4), (None, 9, 4)]

    result = facts.build_vaccination_table(
        make_dose_totals_df(spark, *matched_rows, *unmatched_rows),
        *countries,
        start=day(1),
    )

    assert collect_sorted_tuples(
        result.select(
            "country_code", "date", "country_name", TOTAL_DOSES, facts.DOSES_PER_HUNDRED
        )
    ) == [
        (None, day(1), None, None, None),
        (None, day(2), None, 1, None),
        (None, day(2), None, 2, None),
        (None, day(3), None, None, None),
        ("NAU", day(1), "Nauvexia", 250, 25),
        ("NAU", day(2), None, None, None),
        ("NAU", day(3), "Nauvexia", 300, 30),
        ("VOR", day(1), None, None, None),
        ("VOR", day(2), "Vor", 7, None),
        ("VOR", day(3), None, None, None),
    ]


def test_map_frames_are_padded_with_all_observed_categories(spark):
    schema = "day date, country_code string, new_cases_per_million double"
    df = make_df(
        spark, schema, [(day(1), "A", 3), (day(1), "B", 9), (day(2), "A", 5000)]
    )

    frames = maps.build_map_frames(df, "day", ["new_cases_per_million"])

    expected_padding = [
        (date, category)
        for date in ("2021-01-01", "2021-01-02")
        for category in ("0-10", "5000+")
    ]
    assert (
        collect_sorted_tuples(frames.filter("is_padding").select("frame", "category"))
        == expected_padding
    )
    assert frames.count() == 7


def test_dose_gaps_are_classified_by_position(spark):
    doses_df = make_dose_totals_df(
        spark, ("A", 3, 1), ("A", 4, None), ("A", 6, 2), ("A", 11, 3), ("B", 0, 1)
    )
    assert collect_sorted_tuples(quality.find_dose_gaps(doses_df, day(1), day(9))) == [
        ("A", day(1), day(2), 2, "leading"),
        ("A", day(4), day(5), 2, "inner"),
        ("A", day(7), day(9), 3, "trailing"),
        ("B", day(1), day(9), 9, "whole"),
    ]


def test_parent_rollup_sums_only_direct_children(spark):
    doses_df = make_dose_totals_df(
        spark,
        ("US", 1, 100),
        ("US_A", 1, 30),
        ("US_B", 1, 50),
        ("US_C_1", 1, 9),
        ("US_A", 1, 30),
    )
    assert collect_sorted_tuples(places.compare_child_and_parent_totals(doses_df)) == [
        ("US", day(1), 2, 80, 100, 20),
        ("US_C", day(1), 1, 9, None, None),
    ]


def test_detect_waves_skips_null_rates_and_picks_earliest_peak(spark):
    rates = [700, 900, None, 900, 699, 800, 800]
    fact = make_incidence_df(
        spark, *(("A", 2 * i, rate) for i, rate in enumerate(rates))
    )
    assert collect_sorted_tuples(outbreaks.detect_waves(fact, min_reports=3)) == [
        ("A", 1, day(0), day(6), day(2), 900, 3, 0)
    ]


def test_hotspot_previous_rank_includes_all_countries_and_breaks_ties_by_code(spark):
    previous_week = [(f"C{i:02d}", 1, 5) for i in range(30)]
    fact = make_incidence_df(spark, *previous_week, ("C24", 8, 9), ("NEW", 8, 7))

    ranked_df = outbreaks.rank_hotspots(fact)

    assert collect_sorted_tuples(ranked_df)[10:] == [
        (day(8), 1, "C24", 9, 25),
        (day(8), 2, "NEW", 7, None),
    ]


def test_backlogs_are_redistributed_evenly_over_gaps_of_any_length(spark):
    counts = [9, 0, 0, 32, 0, 3, 0, None, 40, *[0] * 11, 1202, 0, 0]
    result = trends.redistribute_backlogs(
        make_feed_df(spark, CASES, make_case_rows("NA", counts))
    )
    expected = [9, 10, 11, 11, 1, 2, 0, None, 40, *[100] * 10, 101, 101, 0, 0]
    assert values(result, "spread_cases", "date_reported") == expected


def test_backlogs_below_threshold_are_flagged_and_left_unchanged(spark):
    result = trends.redistribute_backlogs(
        make_feed_df(spark, CASES, make_case_rows("NA", [1, 0, 9, 0, 10])),
        min_daily_cases=5,
    )
    assert [row[3:] for row in collect_sorted_tuples(result)] == [
        (1, False),
        (0, True),
        (9, True),
        (5, False),
        (5, False),
    ]
