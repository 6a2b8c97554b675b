"""End-to-end job tests on a small synthetic dataset, with all expected values calculated by hand.

Nauvexia (population 1,000,000) reports 10 cases a day for two weeks, then 30 for a week, and one death a day. Vor
(3,000,000) reports cases on only two days, one in 2024, and doses on a day without cases. `ZZ` is an unknown code.
"""

import datetime

import pytest

from panelspark.jobs import (
    dashboard,
    epidemic,
    ingestion,
    policy,
    quality,
    vaccination,
    warehouse,
)
from panelspark.plans.facts import NEW_DOSES, TOTAL_DOSES
from panelspark.sources.feeds import (
    CASES,
    DOWNLOADS,
    INDICATORS,
    LOCATIONS,
    POLICY,
    POPULATION,
    VACCINATIONS,
)
from tests.comparison import collect_sorted_tuples, values
from tests.feeds import make_case_rows, day, write_feed

DATE_IN_2024 = datetime.date(2024, 1, 2)


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("world")
    names = {"NAU": "Nauvexia", "VOR": "Vor", "QUI": "Quiet"}
    locations = [
        {"alpha_2": code[:2], "alpha_3": code, "name": name, "region": "North"}
        for code, name in names.items()
    ]
    write_feed(data_dir, LOCATIONS, locations)
    write_feed(
        data_dir,
        POPULATION,
        [{"economy": "NAU", "yr2021": 1e6}, {"economy": "VOR", "yr2021": 3e6}],
    )
    gdp_growth = {"indicator": "NY.GDP.MKTP.KD.ZG", "economy": "NAU"}
    write_feed(
        data_dir,
        INDICATORS,
        [
            {**gdp_growth, "year": year, "value": x}
            for year, x in ((2019, 2), (2021, -1)) * 2
        ],
    )

    nauvexia = [
        {**row, "new_deaths": 1} for row in make_case_rows("NA", [10] * 14 + [30] * 7)
    ]
    nauvexia[5]["cumulative_cases"], nauvexia[9]["cumulative_cases"] = 60_000, 100
    vor = [
        {**make_case_rows("VO", [50])[0], "cumulative_cases": 600},
        *make_case_rows("VO", [7], DATE_IN_2024.isoformat()),
    ]
    write_feed(
        data_dir,
        CASES,
        [
            *nauvexia,
            *nauvexia[:3],
            *vor,
            *make_case_rows("ZZ", [1, -1, 3, 4, 5, 6, 11, None]),
        ],
    )

    doses = [("NA", 1, 100, 10_000), ("VO", 5, 900, None), ("YY", 1, 5, 5)]
    doses += [
        (key, day_num, n * (1 + (day_num > 7)), None)
        for key, n in (("NA_A", 1), ("NA_B", 3))
        for day_num in range(1, 15)
    ]
    dose_rows = [
        {"location_key": key, "date": day(day_num), NEW_DOSES: n, TOTAL_DOSES: total}
        for key, day_num, n, total in doses
    ]
    write_feed(data_dir, VACCINATIONS, dose_rows)

    levels = [
        ("NAU", 13, 20.0),
        ("NAU", 14, 50.0),
        ("NAU", 15, 50.0),
        ("NAU", 17, 50.0),
        ("VOR", 9, 60.0),
    ]
    index_cols = ("stringencyindex_average", "economicsupportindex")
    policy_rows = [
        {
            "countrycode": code,
            "date": f"202101{day_num:02d}",
            **dict.fromkeys(index_cols, x),
        }
        for code, day_num, x in levels
    ]
    return write_feed(data_dir, POLICY, policy_rows)


def test_yearly_report_includes_2024_and_doses_and_policy_on_days_without_cases(
    spark, world
):
    assert collect_sorted_tuples(warehouse.warehouse_yearly_report(spark, world)) == [
        ("North", 2020, 2, None, None, None, None),
        ("North", 2021, 2, 400, 21, 1_000, 46.0),
        ("North", 2024, 1, 7, None, None, None),
    ]


def test_star_join_leaves_null_keys_and_dates_outside_calendar_unmatched(spark, world):
    rows_by_key = {
        (row.country_code, row.date_reported): row
        for row in epidemic.star_join(spark, world).collect()
    }
    assert len(rows_by_key) == 31
    assert (
        rows_by_key["NAU", day(1)][NEW_DOSES],
        rows_by_key[None, day(1)][NEW_DOSES],
    ) == (100, None)
    assert rows_by_key["NAU", day(1)][-7:] == ("North", None, 53, 1, 1, 2, 2021)
    assert rows_by_key["VOR", DATE_IN_2024][-7:] == ("North", *[None] * 6)
    assert rows_by_key["NAU", day(13)].stringencyindex_average == 20


def test_rollup_counts_each_country_population_once(spark, world):
    totals_df = epidemic.region_period_rollup(spark, world).filter(
        "geo_level = 'region' AND period_level = 'year'"
    )
    assert [row[4:] for row in totals_df.collect()] == [
        (day(1), 2, 400, 21, 4_000_000, 100.0, 5.25)
    ]


def test_countries_are_ranked_by_latest_value_not_maximum(spark, world):
    ranked = [
        row[1:]
        for row in collect_sorted_tuples(epidemic.most_affected_countries(spark, world))
    ]
    assert ranked == [
        (1, "VOR", "Vor", day(1), 200.0),
        (2, "NAU", "Nauvexia", day(10), 100.0),
    ]


def test_weekly_mean_allows_at_most_one_invalid_day(spark, world):
    means_df = epidemic.rolling_weekly_mean(spark, world).filter("country_code = 'ZZ'")
    assert values(means_df, "mean_cases", "date_reported") == [*[None] * 6, 5.0, None]


def test_country_list_includes_only_reporting_countries(spark, world):
    assert collect_sorted_tuples(dashboard.country_name_list(spark, world)) == [
        ("Nauvexia", 1),
        ("Vor", 2),
    ]


def test_line_chart_uses_global_date_range_and_value_range_of_selected_countries(
    spark, world
):
    series_df = dashboard.line_chart_series(spark, world, names=["Nauvexia"])
    assert [row[2:] for row in collect_sorted_tuples(series_df)[13:15]] == [
        (value, day(1), DATE_IN_2024, 30.0) for value in (10.0, 30.0)
    ]


def test_short_series_is_shown_in_full_in_later_frames(spark, world):
    frames = collect_sorted_tuples(
        dashboard.line_chart_frames(spark, world, codes=["NAU", "VOR"])
    )
    assert frames[-2:] == [
        (21, "NAU", 21, day(21), 30.0, 30.0),
        (21, "VOR", 2, DATE_IN_2024, None, 16.667),
    ]


def test_impact_panel_covers_all_dates_without_imputing_values(spark, world):
    panel = collect_sorted_tuples(
        dashboard.vaccination_impact_panel(spark, world, codes=["NAU"])
    )
    assert len(panel) == 3 * 365 + 2
    assert [panel[i][2:] for i in (0, 1, 21)] == [
        (1.0, 1.0, 10.0),
        (1.0, None, 10.0),
        (None, None, None),
    ]


def test_map_legend_counts_known_countries_and_includes_empty_bins(spark, world):
    legend_df = dashboard.map_legends(spark, world).filter(
        "measure = 'new_cases_per_million'"
    )
    assert values(legend_df, "category", "ordinal")[:4] == [
        "missing data",
        "<0",
        "0-10",
        "10-50",
    ]
    assert values(legend_df, "country_days", "ordinal") == [1, 0, 0, 22, *[0] * 7]


def test_date_gap_ends_policy_period(spark, world):
    periods = [
        row[1:5]
        for row in collect_sorted_tuples(policy.policy_periods(spark, world))[:3]
    ]
    assert periods == [
        (day(13), day(13), 1, 20.0),
        (day(14), day(15), 2, 50.0),
        (day(17), day(17), 1, 50.0),
    ]


def test_lag_correlation_pairs_policy_with_later_growth_and_is_null_for_too_few_pairs(
    spark, world
):
    correlations_df = policy.policy_lag_correlation(spark, world).filter(
        "outcome = 'weekly_pct_growth_cases'"
    )
    assert [row[2:] for row in collect_sorted_tuples(correlations_df)] == [
        (0, 4, None),
        (7, 2, None),
    ]


def test_tightening_date_is_excluded_from_before_and_after_windows(spark, world):
    assert collect_sorted_tuples(policy.policy_tightening_outcomes(spark, world)) == [
        ("NAU", day(14), 30.0, 13, 10.0, 7, 30.0)
    ]


def test_region_policy_trend_weights_country_days_by_population(spark, world):
    # Population-weighted mean: ((20 + 3 * 50) * 1 + 60 * 3) / (4 * 1 + 3).
    actual = collect_sorted_tuples(policy.region_policy_trend(spark, world))
    assert actual == [
        ("North", day(1), name, 2, 50.0)
        for name in ("economicsupportindex", "stringencyindex_average")
    ]


def test_mortality_is_joined_with_same_year_and_2019_gdp_growth(spark, world):
    assert collect_sorted_tuples(policy.gdp_and_mortality(spark, world)) == [
        ("NAU", 2021, 21, 21.0, 42.5, -1.0, 2.0),
        ("VOR", 2021, 0, 0.0, 60.0, None, None),
    ]


def test_subdivision_growth_includes_share_of_country_weekly_doses(spark, world):
    last_day_df = vaccination.subdivision_weekly_growth(spark, world).filter(
        "date = '2021-01-14'"
    )
    assert [row[3:] for row in collect_sorted_tuples(last_day_df)] == [
        (1, 14, 100.0, 0.25),
        (1, 42, 100.0, 0.75),
    ]


def test_foreign_key_check_counts_rows_without_matching_location_date_or_case(
    spark, world
):
    # Three alpha-3 codes, including null, each have 35 daily rows from 2020-12-02 to 2021-01-05.
    assert collect_sorted_tuples(quality.foreign_key_check(spark, world)) == [
        ("cases_deaths", 31, 8, 1, 8),
        ("government_measures", 5, 0, 0, 1),
        ("vaccinations", 105, 35, 0, 99),
    ]


def test_reconciliation_accounts_for_every_source_row(spark, world):
    actual = {
        row[:2]: row[2:]
        for row in warehouse.reconcile_warehouse_load(spark, world).collect()
        if row.row_count
    }
    assert {
        item: totals for (feed, item), totals in actual.items() if feed == CASES.name
    } == {
        "received": (34, 466),
        "repeated": (3, 30),
        "negative": (1, -1),
        "kept": (30, 437),
        "loaded": (31, 437),
    }
    assert [
        actual["vaccinations", item] for item in ("not_country", "kept", "added")
    ] == [(28, 84), (3, 1005), (102, 0)]


def test_policy_columns_are_mapped_by_name_and_vaccination_columns_by_position(
    spark, tmp_path
):
    leading_cols = list(VACCINATIONS.leading(9).columns)
    csv_files = [
        (
            POLICY,
            ["Notes", *map(str.upper, reversed(POLICY.columns))],
            ['x,4,3,2,1.5,2021-1-1,,NAU,"Nau, The"'],
        ),
        (
            VACCINATIONS,
            [*leading_cols, "more"],
            ["2021-01-01,NA,1.0,,,,,,-2,n/a", "2021-01-01,NA_A,1,,,,,,,"],
        ),
        (
            VACCINATIONS,
            [leading_cols[1], leading_cols[0], *leading_cols[2:]],
            ["VO,2021-01-01,1,,,,,,"],
        ),
    ]
    downloads = [
        {
            "download_id": i,
            "feed": feed.name,
            "http_status": 200,
            "body": "\r\n".join([",".join(header), *lines]),
        }
        for i, (feed, header, lines) in enumerate(csv_files)
    ]
    data_dir = write_feed(tmp_path, DOWNLOADS, downloads)

    policy_rows = collect_sorted_tuples(ingestion.ingest_policy_csv(spark, data_dir))
    assert policy_rows == [(0, "Nau, The", "NAU", None, "2021-1-1", 1.5, 2, 3, 4)]
    assert collect_sorted_tuples(
        ingestion.ingest_vaccinations_csv(spark, data_dir)
    ) == [(1, day(1), "NA", 1, *[None] * 5, -2)]
