"""Tests for stored tables, the warehouse and its catalog database."""

from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from panelspark.sources.folders import Folder
from panelspark.sources.tables import StoredTable
from panelspark.sources.target import Target
from tests.comparison import collect_sorted_tuples, values
from tests.feeds import day, make_df, poisoned


def make_daily_df(spark: SparkSession, *day_nums: int, x: int = 0) -> DataFrame:
    return make_df(
        spark, "date date, x int", [(day(day_num), x) for day_num in day_nums]
    )


def test_replace_partitions_drops_empty_partitions_and_preserves_unlisted_ones(
    spark, target
):
    table = target.table("t", "date", "month")
    table.replace(make_daily_df(spark, 1, 40, 70))
    january_files = table.read(["2021-01-01"]).inputFiles()

    for x in (1, 2, 3):
        table.replace_partitions(
            make_daily_df(spark, 41, x=x),
            ["2021-02-01", "2021-03-01"],
            load=f"load {x}",
        )

    assert collect_sorted_tuples(table.read()) == [(day(1), 0), (day(41), 3)]
    assert table.read(["2021-01-01"]).inputFiles() == january_files
    assert table.partitions() == ["2021-01-01", "2021-02-01"]
    assert table.loads() == ["load 1", "load 2", "load 3"]


def test_failed_or_out_of_partition_write_leaves_table_unchanged(spark, target):
    table = target.table("t", "date")
    table.replace(make_daily_df(spark, 1))

    with pytest.raises(PySparkException, match="made-up fault"):
        table.merge(make_daily_df(spark, 2), poisoned)
    with pytest.raises(ValueError, match="2022-01-01"):
        table.replace_partitions(
            make_daily_df(spark, 2, 400), ["2021-01-01"], load="stray"
        )

    assert collect_sorted_tuples(table.read()) == [(day(1), 0)]
    assert table.loads() == []


@pytest.mark.parametrize(("failing_write", "expected"), [(1, day(1)), (2, day(2))])
def test_replace_in_place_is_atomic_when_either_write_fails(
    spark, target, monkeypatch, failing_write, expected
):
    table = target.table("t")
    original_write = StoredTable._write
    write_counter = count(1)
    table.replace_in_place(make_daily_df(spark, 1))

    def write_with_injected_fault(self, df, *args):
        return original_write(
            self, poisoned(df) if next(write_counter) == failing_write else df, *args
        )

    monkeypatch.setattr(StoredTable, "_write", write_with_injected_fault)
    with pytest.raises(PySparkException, match="made-up fault"):
        table.replace_in_place(make_daily_df(spark, 2))

    assert values(table.read(), "date") == [expected]
    table.replace_in_place(make_daily_df(spark, 3))
    assert values(table.read(), "date") == [day(3)]


def test_reopened_table_uses_stored_partition_period(spark, target):
    target.table("t", "date", "month").replace(make_daily_df(spark, 1, 40))

    reopened = target.table("t", "date", "year")

    assert reopened.merge(make_daily_df(spark, 40, 41), lambda df: df.distinct()) == [
        "2021-02-01"
    ]
    assert values(reopened.read(), "date") == [day(1), day(40), day(41)]


def test_snapshot_remains_readable_after_next_write(spark, target):
    table = target.table("t")
    table.replace(make_daily_df(spark, 1))
    snapshot_df = table.read()

    table.replace(make_daily_df(spark, 2))

    assert values(snapshot_df, "date") == [day(1)]


def test_reading_nonexistent_table_raises(target):
    assert not target.table("t").exists()
    with pytest.raises(FileNotFoundError):
        target.table("t").read()
    with pytest.raises(FileNotFoundError):
        target.warehouse.sql("SELECT * FROM t")


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("commit-1.json", {"writer": 1})

    with pytest.raises(FileExistsError):
        folder.create_json("commit-1.json", {"writer": 2})

    assert folder.read_json(folder.last_name("commit-")) == {"writer": 1}


def test_catalog_reflects_data_and_schema_after_each_load(spark, target):
    qualified_name = f"{target.warehouse.database}.t"
    for df in (
        make_daily_df(spark, 1),
        make_daily_df(spark, 2, 3),
        make_daily_df(spark, 4),
        make_df(spark, "other string", [("NA",)]),
    ):
        target.warehouse.load("t", df)
        assert spark.table(qualified_name).columns == df.columns
        assert collect_sorted_tuples(
            spark.table(qualified_name)
        ) == collect_sorted_tuples(df)


def test_sql_binds_parameters_preserves_order_and_is_scoped_to_target(spark, tmp_path):
    first, second = (
        Target(spark, str(tmp_path / parent / "same_name")).warehouse for parent in "ab"
    )
    first.load("t", make_daily_df(spark, 1, 2, 3).repartition(3))
    second.load("t", make_daily_df(spark, 9))

    actual_df = first.sql(
        "SELECT date FROM t WHERE date > :after ORDER BY date DESC;", {"after": day(1)}
    )

    assert [row.date for row in actual_df.collect()] == [day(3), day(2)]


def test_targets_with_same_basename_use_separate_catalog_databases(spark, tmp_path):
    first, second = (
        Target(spark, str(tmp_path / parent / "my panel")).warehouse
        for parent in ("prod", "test")
    )
    first.load("t", make_daily_df(spark, 1, 2, 3))
    second.load("t", make_daily_df(spark, 9))

    with pytest.raises(ValueError, match="belongs to"):
        Target(spark, str(tmp_path / "third"), first.database).warehouse.load(
            "t", make_daily_df(spark)
        )

    assert [
        spark.table(f"{warehouse.database}.t").count() for warehouse in (first, second)
    ] == [3, 1]
