"""Tests for job options, side outputs and the CLI."""

import datetime

import pytest

from panelspark import cli
from panelspark.jobs import dashboard, warehouse
from panelspark.plans.dimensions import time_dim
from panelspark.sources.files import read_csv
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
    values,
)
from tests.feeds import read_data_lines


@pytest.fixture
def run(spark, monkeypatch):
    """Return a helper that invokes the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("job", "copy"),
    [
        (warehouse.build_cases_deaths, "cases_deaths"),
        (warehouse.build_vaccinations, "vaccinations"),
        (warehouse.build_government_measures, "government_measures"),
        (warehouse.build_location_dim, "location"),
        (warehouse.build_population, "population_data"),
    ],
)
def test_csv_export_matches_built_table(spark, awkward_dir, target, job, copy):
    df = job(spark, awkward_dir, target.path)
    assert_same_rows(
        read_csv(spark, target.wrangled(copy), df.schema),
        df.replace("", None),
        tolerance=0,
    )


def test_policy_rows_with_invalid_dates_are_quarantined(spark, awkward_dir, target):
    loaded_df = warehouse.build_government_measures(spark, awkward_dir, target.path)

    quarantined_df = spark.read.parquet(target.quarantine("government_measures"))
    assert {"2021-03-04", "20210232"} < set(values(quarantined_df, "date"))
    distinct_count = (
        spark.read.parquet(f"{awkward_dir}/government_measures.parquet")
        .distinct()
        .count()
    )
    assert loaded_df.count() + quarantined_df.count() == distinct_count


def test_union_of_conformed_and_quarantined_rows_equals_fact_table(
    spark, awkward_dir, target
):
    conformed_df = warehouse.conform_cases_schema(spark, awkward_dir, target.path)

    quarantined_df = spark.read.parquet(target.quarantine("cases_deaths_conformed"))
    reasons = {
        reason
        for row_reasons in values(quarantined_df, "reason")
        for reason in row_reasons.split("; ")
    }
    assert {
        "country_code is null",
        "country is longer than 255",
        "population does not fit int",
    } <= reasons
    expected = run_reference_query(awkward_dir, "build_cases_deaths")
    combined_df = conformed_df.unionByName(
        quarantined_df.drop("reason")
    ).withColumnRenamed("country", "country_name")
    assert_same_rows(combined_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("first_half", "semesters"), [(1, [2, 1, 1, 2]), (2, [1, 2, 2, 1])]
)
def test_time_dim_uses_iso_weeks_and_calendar_years(spark, first_half, semesters):
    rows_by_date = {
        row.date.isoformat(): row
        for row in time_dim(spark, first_half=first_half).collect()
    }

    rows = [
        rows_by_date[date]
        for date in ("2019-12-30", "2021-01-01", "2021-06-30", "2021-07-01")
    ]
    assert len(rows_by_date) == 1826
    assert [(row.week, row.trimester, row.year) for row in rows] == [
        (1, 4, 2019),
        (53, 1, 2021),
        (26, 2, 2021),
        (26, 3, 2021),
    ]
    assert [row.semester for row in rows] == semesters


def test_line_chart_rejects_more_than_five_names_and_ignores_unknown_names(
    spark, awkward_dir
):
    with pytest.raises(ValueError, match="at most 5"):
        dashboard.line_chart_series(spark, awkward_dir, names=list("abcdef"))
    assert dashboard.line_chart_series(spark, awkward_dir, names=["Nowhere"]).isEmpty()


def test_stride_samples_complete_frames_including_last(spark, awkward_dir):
    all_rows = [
        tuple(row.values())
        for row in run_reference_query(awkward_dir, "line_chart_frames").to_pylist()
    ]
    last_frame = max(frame for frame, *_ in all_rows)

    sampled_rows = collect_sorted_tuples(
        dashboard.line_chart_frames(spark, awkward_dir, stride=50)
    )

    assert sampled_rows == sorted(
        row for row in all_rows if (last_frame - row[0]) % 50 == 0
    )


def test_growth_map_legend_includes_underflow_bin(spark, awkward_dir):
    legend = dashboard.map_legend_counts(
        spark, awkward_dir, measure="weekly_pct_growth_deaths"
    )

    single_day_df = legend.filter(legend.date_reported == datetime.date(2021, 1, 1))
    assert values(single_day_df, "category", "ordinal")[:3] == [
        "missing data",
        "<-50%",
        "-50%--25%",
    ]
    assert sum(values(legend, "countries")) == len(
        run_reference_query(awkward_dir, "located_case_fact")
    )


def test_cli_passes_options_and_writes_output(spark, run, awkward_dir, tmp_path):
    run(
        "vaccination_impact_panel",
        awkward_dir,
        "--codes",
        "USA",
        "XXX",
        "--output",
        tmp_path,
    )
    assert set(
        values(
            spark.read.parquet(f"{tmp_path}/vaccination_impact_panel"), "country_code"
        )
    ) == {"USA", "XXX"}


def test_cli_queries_table_loaded_by_previous_command(run, target, tmp_path, capsys):
    run("build_time_dim", target.path, "--first-half", 1)
    assert "|2019-01-01|" in capsys.readouterr().out

    sql = "SELECT semester FROM time_table WHERE date = '2020-01-01'"
    run(
        "query_warehouse",
        target.path,
        "--sql",
        sql,
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert read_data_lines(f"{tmp_path}/query_warehouse") == ["semester", "1"]


def test_snapshot_after_last_update_matches_merged_feed(
    spark, run, awkward_dir, target, tmp_path
):
    run("case_revision_history", awkward_dir, "--target", target.path)

    run(
        "cases_as_of", target.path, "--moment", "2025-01-01T00:00", "--output", tmp_path
    )

    columns = ["country_code", "date_reported", "update_id", "new_cases", "new_deaths"]
    merged_df = spark.createDataFrame(
        run_reference_query(awkward_dir, "merge_case_updates")
    ).dropna(subset="country_code")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cases_as_of").select(columns),
        merged_df.select(columns),
    )


def test_cli_prints_help_for_every_job(run, capsys):
    for name, job in cli.get_all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            run(name, "--help")
        assert job.__doc__.split()[0] in capsys.readouterr().out
