"""Tests that file scans are partitioned by row count, regardless of file size."""

import pytest
from pyspark.sql import functions as F

from panelspark.cli import get_all_jobs
from panelspark.operators.sizing import ROWS_PER_TASK_SETTING
from panelspark.sources.feeds import CASES
from tests.comparison import assert_same_rows
from tests.task_sizes import ROWS_PER_TASK, create_process_pool, write_splittable_feeds

JOBS = [
    "build_cases_deaths",
    "export_cases_extract",
    "full_refresh",
    "map_frames_cases",
    "warehouse_yearly_report",
    "load_warehouse",
    "reproduction_number",
    "daily_hotspot_ranking",
]


@pytest.fixture(scope="module")
def splittable_dir(tmp_path_factory) -> str:
    return write_splittable_feeds(tmp_path_factory.mktemp("splittable"))


@pytest.fixture(scope="module")
def process():
    with create_process_pool() as pool:
        yield pool


@pytest.fixture
def session(spark):
    """Return a session with a rows-per-task limit low enough that the feeds need more tasks than there are cores."""
    session = spark.newSession()
    session.conf.set(
        ROWS_PER_TASK_SETTING,
        str(max(1, ROWS_PER_TASK // spark.sparkContext.defaultParallelism)),
    )
    return session


def test_large_feed_is_split_by_row_count_without_changing_session_conf(
    session, splittable_dir
):
    original_conf = session.conf.getAll

    cases_df = CASES.read(session, splittable_dir)

    partition_sizes = dict(cases_df.groupBy(F.spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) <= ROWS_PER_TASK
    assert cases_df.sparkSession is session and session.conf.getAll == original_conf
    assert_same_rows(
        cases_df, session.read.parquet(f"{splittable_dir}/{CASES.name}.parquet")
    )


def test_split_feed_respects_session_conf_and_supports_predicate_pushdown(
    session, splittable_dir, capsys
):
    session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    cases_df = CASES.read(session, splittable_dir)
    session.conf.set("spark.sql.shuffle.partitions", "37")

    cases_df.filter(F.col("new_cases") > 5).groupBy("country_code").count().explain()

    plan = capsys.readouterr().out
    assert "Batched: false" in plan and ", 37)" in plan
    assert (
        "GreaterThan(new_cases,5)" in plan
        and "struct<country_code:string,new_cases:bigint>" in plan
    )
    assert plan.count("FileScan") == 1
