"""Tests that task count scales with table size while task size stays bounded and results are unchanged."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.cli import get_all_jobs
from panelspark.operators.joins import distinct_join_keys, with_group_aggregates
from panelspark.operators.sizing import (
    ROWS_PER_TASK_SETTING,
    compute_group_sizes,
    aggregate_groups,
)
from panelspark.sources.feeds import CASES, VACCINATIONS
from tests.comparison import assert_same_rows, run_reference_query
from tests.feeds import day, write_feed
from tests.task_sizes import (
    MAX_ROWS_PER_TASK,
    ROWS_PER_TASK,
    create_process_pool,
    run_logged,
    write_feeds,
)

EXACT_JOBS = [
    "stream_growth_alerts",
    "foreign_key_check",
    "incremental_fact_refresh",
    "subdivision_rollup",
    "build_cases_deaths",
    "dashboard_from_extracts",
    "export_cases_extract",
    "full_refresh",
    "map_frames_cases",
    "warehouse_yearly_report",
    "backfill_fact_year",
    "load_warehouse",
    "merge_case_updates",
    "policy_lag_correlation",
    "reconcile_warehouse_load",
    "subdivision_weekly_growth",
    "reproduction_number",
    "daily_hotspot_ranking",
]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="module")
def process():
    with create_process_pool() as pool:
        yield pool


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame sized for ten tasks, with a null key in half of its rows."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "200")
    yield spark.range(2_000).selectExpr("if(id < 1000, null, id % 500) AS key", "id")
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def weekly_dir(spark, tmp_path):
    """Yield a directory of synthetic weekly feeds that fit in one task only until missing dates are filled."""
    reports = [
        (f"C{i}", day(7 * week), i + 20 * week) for i in range(40) for week in range(45)
    ]
    write_feed(
        tmp_path,
        CASES,
        (
            dict(zip(["country_code", "date_reported", "new_cases"], row))
            for row in reports
        ),
    )
    columns = ["location_key", "date", "cumulative_vaccine_doses_administered"]
    write_feed(tmp_path, VACCINATIONS, (dict(zip(columns, row)) for row in reports))
    spark.conf.set(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    yield str(tmp_path)
    spark.conf.unset(ROWS_PER_TASK_SETTING)


def test_deaths_averted_estimate_is_independent_of_task_size(
    spark, process, crowded_dir, tmp_path
):
    job = get_all_jobs()["estimate_deaths_averted"]

    result, max_task_rows = process.submit(
        run_logged, job, crowded_dir, tmp_path
    ).result()

    assert max_task_rows <= MAX_ROWS_PER_TASK
    assert result["deaths_averted"].null_count < len(result)
    assert_same_rows(result, job(spark, crowded_dir))


@pytest.mark.parametrize(
    ("name", "key", "date"),
    [
        ("reproduction_number", "country_code", "date_reported"),
        ("calendar_weekly_growth", "country_code", "date_reported"),
        ("interpolate_vaccinations", "location_key", "date"),
    ],
)
def test_task_sizing_accounts_for_filled_dates(spark, weekly_dir, name, key, date):
    result_df = get_all_jobs()[name](spark, weekly_dir)

    span_days = (F.datediff(F.max(date), F.min(date)) + 1).alias("days")
    spans_df = (
        result_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", key)
        .agg(span_days)
    )
    assert (
        max(dict(spans_df.groupBy("task").sum("days").collect()).values())
        <= MAX_ROWS_PER_TASK
    )
    assert_same_rows(result_df, run_reference_query(weekly_dir, name))


def test_hot_key_aggregation_matches_plain_group_by(lopsided):
    def sum_ids_by_key(df):
        return df.groupBy("key").agg(F.sum("id").alias("ids"))

    group_sizes = compute_group_sizes(lopsided, ["key"])

    assert (
        group_sizes.rows == 2_000
        and 1_000 <= lopsided.filter(group_sizes.hot).count() < 1_020
    )
    assert_same_rows(
        aggregate_groups(lopsided, ["key"], sum_ids_by_key), sum_ids_by_key(lopsided)
    )


@pytest.mark.parametrize(
    ("keys", "join"), [(200, "BroadcastHashJoin"), (201, "ShuffledHashJoin")]
)
def test_join_keys_are_broadcast_only_within_rows_per_task_limit(
    lopsided, capsys, keys, join
):
    matched_df = lopsided.join(
        distinct_join_keys(lopsided.filter(F.col("key") < keys), "key"),
        "key",
        "left_semi",
    )

    matched_df.explain()
    assert join in capsys.readouterr().out and matched_df.count() == 2 * keys


@pytest.mark.parametrize("first_id", [0, 990])
def test_group_aggregates_match_window_with_and_without_null_key_skew(
    lopsided, first_id
):
    df = lopsided.union(lopsided).filter(F.col("id") >= first_id)
    group_sizes = compute_group_sizes(df, ["key"])

    actual_df = with_group_aggregates(
        df, ["key"], F.sum("id").alias("ids"), spread_by="id", sizes=group_sizes
    )

    assert (group_sizes.hot is not None) == (first_id == 0)
    assert_same_rows(
        actual_df, df.withColumn("ids", F.sum("id").over(Window.partitionBy("key")))
    )
