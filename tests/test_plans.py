"""Tests that physical plans scale on a cluster, where tables that grow with the data cannot be broadcast."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.cli import get_all_jobs
from panelspark.jobs.dashboard import line_chart_series
from panelspark.panel import open_panel
from panelspark.plans.facts import case_fact
from panelspark.sources.feeds import CASES, DOWNLOADS
from tests.comparison import assert_same_rows

SINGLE_SHUFFLE_JOBS = [
    "rolling_weekly_mean",
    "calendar_weekly_growth",
    "spread_case_backlogs",
    "case_fatality_trend",
    "daily_cumulative_reconciliation",
    "reporting_spikes",
    "reporting_gaps",
    "interpolate_vaccinations",
    "vaccine_product_mix",
    "policy_periods",
    "reproduction_number",
    "smooth_case_trend",
    "repair_cumulative_series",
    "fit_vaccination_uptake",
]
JOINING_JOBS = [
    "star_join",
    "region_period_rollup",
    "map_frames_deaths",
    "vaccination_impact_panel",
    "outbreak_aligned_curves",
    "outcomes_by_vaccination_level",
    "policy_lag_correlation",
    "policy_tightening_outcomes",
    "subdivision_weekly_growth",
    "subdivision_record_days",
]


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(setting) -> None:
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df))


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_per_series_jobs_shuffle_once(spark, small_dir, name):
    assert len(get_shuffle_columns(get_all_jobs()[name](spark, small_dir))) == 1


@pytest.mark.parametrize("name", JOINING_JOBS)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        get_query_plan(get_all_jobs()[name](spark, small_dir)),
    )


def test_daily_tables_shuffle_counts_once_even_with_large_dimensions(spark, small_dir):
    panel = open_panel(spark, small_dir)
    for df in (panel.case_fact, panel.vaccinations):
        assert sum("cumulative_" in columns for columns in get_shuffle_columns(df)) == 1


@pytest.mark.parametrize(
    ("name", "daily_value"),
    [
        ("subdivision_weekly_growth", "weekly_doses#"),
        ("outbreak_aligned_curves", "_value#"),
    ],
)
def test_daily_row_shuffles_salt_skewed_keys(
    spark, small_dir, setting, name, daily_value
):
    setting("spark.sql.adaptive.enabled", "false")
    plan = get_query_plan(get_all_jobs()[name](spark, small_dir))
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    partitionings = [
        partitioning for columns, partitioning in exchanges if daily_value in columns
    ]
    assert partitionings and all(
        "_salt" in partitioning for partitioning in partitionings
    )


def test_vaccination_table_scans_feed_once_after_counting_keys(spark, small_dir):
    plan = get_query_plan(open_panel(spark, small_dir).vaccinations)
    assert len(re.findall(r"Location: .*vaccinations\.parquet", plan)) == 1


def test_star_join_shuffles_each_daily_feed_once(spark, small_dir):
    daily_shuffles = [
        columns
        for columns in get_shuffle_columns(
            get_all_jobs()["star_join"](spark, small_dir)
        )
        if "date" in columns
    ]
    assert len(daily_shuffles) == 3


def test_yearly_report_aggregates_daily_tables_in_one_shuffle_without_sorting(
    spark, awkward_dir
):
    report = get_all_jobs()["warehouse_yearly_report"](spark, awkward_dir)
    assert (
        sum(
            "country_code#" in columns and "sum#" in columns
            for columns in get_shuffle_columns(report)
        )
        == 1
    )
    assert "Sort" not in get_query_plan(report)


def test_deaths_map_does_not_recompute_fact_table_for_padding(spark, small_dir):
    assert "Window" not in get_query_plan(
        get_all_jobs()["map_frames_deaths"](spark, small_dir)
    )


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_query_plan(get_all_jobs()["map_legend_counts"](spark, small_dir))
    assert (
        "ReadSchema: struct<date_reported:date,country_code:string,new_deaths:bigint>"
        in plan
    )
    assert "weekly" not in plan


def test_line_chart_pushes_down_country_filter(spark, awkward_dir):
    assert "In(country_code, [NA,US])" in get_query_plan(
        line_chart_series(spark, awkward_dir, names=["Arvandia"])
    )


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        get_all_jobs()["most_affected_countries"](spark, small_dir)
    )


def test_duplicates_are_combined_map_side_and_do_not_change_result(spark, small_dir):
    panel = open_panel(spark, small_dir)
    cases = panel.feed(CASES)
    source_row = cases.where("country_code = 'US'").first().asDict()
    duplicates_df = spark.range(200_000).select(
        *(F.lit(value).alias(name) for name, value in source_row.items())
    )

    fact = case_fact(cases.unionByName(duplicates_df), panel.location, panel.population)

    assert "partial_first" in get_query_plan(fact)
    assert_same_rows(fact, panel.case_fact, tolerance=0)
