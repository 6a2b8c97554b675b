"""Tests for the daily refresh: outputs, failure handling and reads from the loaded warehouse."""

import inspect
import json
import shutil

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from panelspark.cli import get_all_jobs
from panelspark.jobs.dashboard import (
    line_chart_series,
    serve_chart,
    vaccination_impact_panel,
)
from panelspark.jobs.specifications import list_specifications
from panelspark.jobs.warehouse import full_refresh, reconcile_warehouse
from panelspark.plans.charts import summarize_frames
from panelspark.refresh.reconciliation import ImbalanceError
from panelspark.sources.feeds import (
    CASES,
    INDICATORS,
    LOCATIONS,
    POLICY,
    POPULATION,
    VACCINATIONS,
    MissingColumnsError,
)
from panelspark.sources.target import Target
from tests.comparison import assert_same_rows, run_reference_query, values
from tests.feeds import make_case_rows, get_file_mtimes, read_data_lines, write_feed

TABLE_STATEMENTS = {
    "cases_deaths": "build_cases_deaths",
    "vaccinations": "build_vaccinations",
    "government_measures": "build_government_measures",
    "location": "build_location_dim",
    "time_table": "calendar_days",
}
WAREHOUSE_READER_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "loaded" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, awkward_dir, tmp_path_factory) -> Target:
    """Return a target refreshed first from the sample feeds and then from the edge-case feeds."""
    target = Target(spark, str(tmp_path_factory.mktemp("refreshed")))
    for data_dir in (small_dir, awkward_dir):
        full_refresh(spark, data_dir, target.path)
    return target


def test_year_filter_prunes_daily_table_files(refreshed):
    full_df, year_df = (
        refreshed.warehouse.table("cases_deaths", years) for years in (None, [2021])
    )
    assert_same_rows(year_df, full_df.filter("year(date_reported) = 2021"))
    assert 0 < len(year_df.inputFiles()) < len(full_df.inputFiles())


def test_refresh_quarantines_policy_rows_with_invalid_dates(spark, refreshed):
    assert "20210232" in values(
        spark.read.parquet(refreshed.quarantine("government_measures")), "date"
    )


def test_extract_starts_with_unnamed_index_column(refreshed):
    header, first_row, second_row, *_ = read_data_lines(
        refreshed.production("cases_deaths")
    )
    assert header.startswith(",date_reported,country_code,country_name,")
    assert first_row.startswith("0,") and second_row.startswith("1,")


@pytest.mark.parametrize(
    "name", sorted(WAREHOUSE_READER_JOBS.keys() & list_specifications())
)
def test_analysis_on_loaded_tables_matches_reference_query(
    spark, refreshed, awkward_dir, name
):
    assert_same_rows(
        WAREHOUSE_READER_JOBS[name](spark, awkward_dir, loaded=refreshed.path),
        run_reference_query(awkward_dir, name),
    )


def test_charts_on_loaded_tables_do_not_require_source_feeds(
    spark, refreshed, awkward_dir, tmp_path
):
    for job in (line_chart_series, vaccination_impact_panel):
        assert_same_rows(
            job(spark, str(tmp_path), refreshed.path),
            run_reference_query(awkward_dir, job.__name__),
        )


def test_serve_chart_returns_requested_data_and_rejects_invalid_requests(
    spark, refreshed, target
):
    assert "Arvandia" in values(
        serve_chart(spark, refreshed.path, "names"), "country_name"
    )
    growth_measure = "weekly_pct_growth_deaths"
    assert set(
        values(
            serve_chart(spark, refreshed.path, "deaths_map", growth_measure), "measure"
        )
    ) == {growth_measure}
    for chart, measure in (
        ("cases_map", growth_measure),
        ("vaccinations_map", growth_measure),
        ("line", "row_index"),
        ("pie", None),
    ):
        with pytest.raises(ValueError):
            serve_chart(spark, refreshed.path, chart, measure)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        serve_chart(spark, target.path, "impact")
    assert get_file_mtimes(target.path) == {}


def test_reconciliation_is_read_only_and_reports_mismatched_table(
    spark, refreshed, awkward_dir, tmp_path
):
    mtimes_before = get_file_mtimes(refreshed.path)
    assert reconcile_warehouse(spark, awkward_dir, refreshed.path).count() == 27
    assert get_file_mtimes(refreshed.path) == mtimes_before

    updated_feeds_dir = write_feed(
        shutil.copytree(awkward_dir, tmp_path / "feeds"),
        CASES,
        make_case_rows("LATE", [4]),
    )
    with pytest.raises(ImbalanceError, match="in cases_deaths$"):
        reconcile_warehouse(spark, updated_feeds_dir, refreshed.path)


def test_missing_source_column_fails_refresh_before_any_write(
    spark, awkward_dir, tmp_path, target
):
    feeds_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "feeds",
        ignore=shutil.ignore_patterns(f"{INDICATORS.name}*"),
    )

    with pytest.raises(MissingColumnsError, match="value"):
        full_refresh(
            spark, write_feed(feeds_dir, INDICATORS.leading(4), []), target.path
        )

    assert get_file_mtimes(target.path) == {}
