"""Tests that incrementally updated tables match a full rebuild, regardless of load order or mid-load failures."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.jobs import revisions as jobs
from panelspark.panel import Panel, open_panel
from panelspark.plans import revisions
from panelspark.plans.facts import case_fact, select_warehouse_columns
from panelspark.refresh.incremental import (
    IncrementalCaseFact,
    RevisedFeed,
    YearlyCaseFact,
    compute_load_id,
)
from panelspark.sources.feeds import CASES, CASE_UPDATES
from panelspark.sources.tables import StoredTable
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
    values,
)
from tests.feeds import make_case_rows, day, make_feed_df, get_file_mtimes, poisoned


@pytest.fixture
def panel(spark, awkward_dir) -> Panel:
    return open_panel(spark, awkward_dir)


def make_updates_df(spark: SparkSession, *changes: tuple[int, int | None]) -> DataFrame:
    """Build `NA` updates, published a day apart, from (day number, new cases) tuples. `None` withdraws the record."""
    rows = [
        {
            **make_case_rows("NA", [count], day(day_number).isoformat())[0],
            "update_id": update_id,
            "published_at": datetime.datetime(2023, 1, update_id),
            "withdrawn": count is None,
        }
        for update_id, (day_number, count) in enumerate(changes, start=1)
    ]
    return make_feed_df(spark, CASE_UPDATES, rows)


def make_out_of_order_loads(panel: Panel) -> list[DataFrame]:
    """Split all updates into three loads that do not follow publication order."""
    return [
        panel.feed(CASE_UPDATES).filter(F.pmod("update_id", F.lit(3)) == bucket)
        for bucket in range(3)
    ]


def get_input_files_for_years(df: DataFrame, *years: int) -> set[str]:
    return {
        path for path in df.inputFiles() if any(f"={year}-" in path for year in years)
    }


def test_merge_is_order_independent_and_idempotent(panel, target, awkward_dir):
    feed = RevisedFeed(target)
    loads = make_out_of_order_loads(panel)
    feed.reset(panel.feed(CASES))

    for load in [*loads, loads[0]]:
        feed.merge(load)

    assert_same_rows(
        feed.rows().drop("published_at"),
        run_reference_query(awkward_dir, "merge_case_updates"),
    )


def test_incremental_fact_handles_out_of_order_loads_and_mid_load_failure(
    panel, target, awkward_dir, monkeypatch
):
    fact = IncrementalCaseFact(target, panel.location, panel.population)
    first_load, second_load, third_load = make_out_of_order_loads(panel)
    fact.reset(panel.feed(CASES))
    fact.apply("first", first_load)
    snapshot = fact.rows().toArrow()
    original_replace = StoredTable.replace_partitions

    def fail_on_fact_write(table, rows, partitions, load=None):
        original_replace(table, poisoned(rows) if load else rows, partitions, load)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up fault"
    ):
        patch.setattr(StoredTable, "replace_partitions", fail_on_fact_write)
        fact.apply("second", second_load)
    assert fact.applied_loads() == ["first"]
    assert_same_rows(fact.rows(), snapshot)

    fact.apply("third", third_load)
    fact.apply("second", second_load)

    assert fact.applied_loads() == ["first", "third", "second"]
    assert_same_rows(
        fact.rows(), run_reference_query(awkward_dir, "incremental_fact_refresh")
    )


def test_incremental_load_looks_back_across_empty_year_and_updates_next_year(
    spark, panel, target
):
    start_dates = ["2019-12-01", "2021-12-27"]
    cases = make_feed_df(
        spark,
        CASES,
        [
            row
            for start in start_dates
            for row in make_case_rows("NA", range(1, 25), start)
        ],
    )
    updates = make_updates_df(spark, (361, 500), (363, None), (100, 7))
    fact = IncrementalCaseFact(target, panel.location, panel.population)
    fact.reset(cases)
    unaffected_files = get_input_files_for_years(fact.rows(), 2019)

    fact.apply("late 2021", updates)

    rebuilt_df = case_fact(
        revisions.apply_updates(cases, updates), panel.location, panel.population
    )
    assert_same_rows(fact.rows(), select_warehouse_columns(rebuilt_df))
    assert get_input_files_for_years(fact.rows(), 2019) == unaffected_files != set()


def test_reset_clears_applied_loads(spark, panel, target):
    fact = IncrementalCaseFact(target, panel.location, panel.population)
    for update in [(1, 50), (2, 60)]:
        fact.reset(make_feed_df(spark, CASES, make_case_rows("NA", [1, 2])))
        fact.apply("only", make_updates_df(spark, update))
    assert values(fact.rows(), "new_cases", "date_reported") == [1, 60]


def test_rerunning_incremental_refresh_writes_no_files(spark, awkward_dir, target):
    jobs.incremental_fact_refresh(spark, awkward_dir, target.path)
    initial_mtimes = get_file_mtimes(target.path)

    jobs.incremental_fact_refresh(spark, awkward_dir, target.path)

    assert get_file_mtimes(target.path) == initial_mtimes


def test_load_id_depends_on_updates_not_row_order(spark):
    updates = make_updates_df(spark, *[(1, 1)] * 4)
    load_ids = [
        compute_load_id(updates.filter(F.col("update_id") != excluded_id))
        for excluded_id in (2, 3)
    ]
    assert (
        compute_load_id(updates.filter("update_id != 2").repartition(3))
        == load_ids[0]
        != load_ids[1]
    )


def test_backfill_is_idempotent_and_does_not_rewrite_other_years(
    panel, target, awkward_dir
):
    fact = YearlyCaseFact(target, panel.location, panel.population)
    fact.reset(panel.feed(CASES))
    unaffected_files = get_input_files_for_years(fact.rows(), 2020, 2022)

    for _ in range(2):
        fact.restate(2021, panel.feed(CASES), panel.feed(CASE_UPDATES))

    assert (
        get_input_files_for_years(fact.rows(), 2020, 2022) == unaffected_files != set()
    )
    assert_same_rows(
        fact.rows(), run_reference_query(awkward_dir, "backfill_fact_year")
    )


def test_backfill_clears_year_when_all_its_rows_are_withdrawn(spark, panel, target):
    cases = make_feed_df(spark, CASES, make_case_rows("NA", [1, 2], "2020-12-31"))
    fact = YearlyCaseFact(target, panel.location, panel.population)
    fact.reset(cases)

    fact.restate(2021, cases, make_updates_df(spark, (1, None)))

    assert values(fact.rows(), "date_reported") == [day(0)]


def test_version_history_matches_reference_for_skewed_keys(panel, awkward_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = revisions.build_version_history(
        panel.feed(CASES), panel.feed(CASE_UPDATES), max_window_rows=5
    )
    assert_same_rows(history, run_reference_query(awkward_dir, "case_revision_history"))


def test_version_history_supports_point_in_time_queries(spark):
    history = revisions.build_version_history(
        make_feed_df(spark, CASES, make_case_rows("NA", [1, 2])),
        make_updates_df(spark, (1, 9), (2, None)),
    )

    def get_cases_as_of(*datetime_parts: int) -> list[int]:
        return values(
            revisions.get_snapshot_as_of(history, datetime.datetime(*datetime_parts)),
            "new_cases",
            "date_reported",
        )

    assert get_cases_as_of(2021, 1, 1, 12) == [1]
    assert get_cases_as_of(2022, 12, 31, 23) == [1, 2]
    assert get_cases_as_of(2023, 1, 1) == [9, 2]
    assert get_cases_as_of(2023, 1, 2) == [9]
    assert collect_sorted_tuples(revisions.compute_monthly_impact(history)) == [
        ("NA", datetime.date(2023, 1, 1), 2, 6, 0)
    ]
