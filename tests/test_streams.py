"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import datetime
import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelspark.jobs import streams
from panelspark.sources.feeds import (
    CASES,
    CASE_UPDATES,
    DOWNLOADS,
    LOCATIONS,
    POPULATION,
    VACCINATIONS,
)
from panelspark.sources.files import read_documents
from panelspark.streaming import upserts
from panelspark.streaming.alerts import GrowthAlerts
from panelspark.streaming.doses import CasesWithDoses, WeeklyDoses
from panelspark.streaming.downloads import CaseDownloads
from panelspark.streaming.updates import LatestRevisions, UpdateActivity
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
    values,
)
from tests.feeds import (
    make_case_rows,
    day,
    make_feed_df,
    get_file_mtimes,
    read_feed,
    write_feed,
)

STREAMS = {
    "stream_download_ingest": (CaseDownloads, [DOWNLOADS]),
    "stream_upsert_cases": (LatestRevisions, [CASE_UPDATES]),
    "stream_update_activity": (UpdateActivity, [CASE_UPDATES]),
    "stream_weekly_doses": (WeeklyDoses, [VACCINATIONS]),
    "stream_growth_alerts": (GrowthAlerts, [CASES]),
    "stream_cases_with_doses": (CasesWithDoses, [CASES, VACCINATIONS]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_replay_match_single_batch_result(
    spark, awkward_dir, tmp_path, target, monkeypatch, name
):
    job, (view_cls, feeds) = getattr(streams, name), STREAMS[name]
    input_dir = tmp_path / "inbox"
    original_apply = view_cls.apply
    monkeypatch.setattr(upserts, "RECENT_BATCHES", 2)
    for static_feed in (LOCATIONS, POPULATION):
        write_feed(input_dir, static_feed, read_feed(awkward_dir, static_feed))

    def write_batch_and_run(batch_index: int):
        for feed in feeds:
            rows = read_feed(awkward_dir, feed)
            write_feed(
                input_dir, feed, Random(2).sample(rows, len(rows))[batch_index::3]
            )
        return job(spark, str(input_dir), target.path)

    def fail_before_checkpoint_commit(self, batch, batch_id):
        original_apply(self, batch, batch_id)
        raise OSError("made-up fault")

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        patch.setattr(view_cls, "apply", fail_before_checkpoint_commit)
        write_batch_and_run(1)
    result_df = write_batch_and_run(2)

    assert_same_rows(result_df, run_reference_query(awkward_dir, name))
    if view_cls is CaseDownloads:
        ingested_df = read_documents(spark, target.raw(CASES.name), CASES.schema)
        assert_same_rows(
            ingested_df,
            run_reference_query(awkward_dir, "ingest_cases_csv").drop_columns(
                "download_id"
            ),
        )
        assert spark.read.parquet(target.quarantine(view_cls.name)).count() == sum(
            values(result_df, "bad_lines")
        )


@pytest.mark.parametrize("name", list(STREAMS)[1:])
def test_small_batch_after_large_batch_has_bounded_write_amplification(
    spark, small_dir, tmp_path, target, name
):
    job, (_, feeds), input_dir = (
        getattr(streams, name),
        STREAMS[name],
        tmp_path / "inbox",
    )
    rows = read_feed(small_dir, feeds[0])
    Random(3).shuffle(rows)
    for feed in (LOCATIONS, POPULATION, *feeds[1:]):
        write_feed(input_dir, feed, read_feed(small_dir, feed))
    job(spark, write_feed(input_dir, feeds[0], rows[10:]), target.path)
    mtimes_before = get_file_mtimes(f"{target.path}/tables")

    result_df = job(spark, write_feed(input_dir, feeds[0], rows[:10]), target.path)

    mtimes_after = get_file_mtimes(f"{target.path}/tables")
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before
        if path.endswith(".parquet")
    )
    assert mtimes_before.items() <= mtimes_after.items() and rows_written <= 10 * 15
    assert_same_rows(result_df, run_reference_query(small_dir, name))


def test_late_row_retracts_alerts_for_same_country_in_later_partition(
    spark, tmp_path, target
):
    counts = [10] * 7 + [25] * 7
    rows = make_case_rows("NA", counts, "2020-12-22") + make_case_rows(
        "FR", counts, "2020-12-22"
    )
    late_row = {**rows.pop(2), "new_cases": 900}

    def run_and_collect_alerts(batch: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            streams.stream_growth_alerts(
                spark, write_feed(tmp_path, CASES, batch), target.path, "week"
            )
        )

    unaffected_alerts = [("FR", day(3), 160, 60), ("FR", day(4), 175, 70)]
    assert run_and_collect_alerts(rows) == [*unaffected_alerts, ("NA", day(4), 175, 60)]
    assert run_and_collect_alerts([late_row]) == unaffected_alerts


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path, target):
    rows = make_case_rows("NA", [10] * 7 + [20] * 7)
    streams.stream_growth_alerts(
        spark, write_feed(tmp_path, CASES, rows[7:]), target.path
    )

    input_dir = write_feed(tmp_path, CASES, rows[:7])
    old_timestamp = datetime.datetime(2001, 1, 1).timestamp()
    os.utime(
        f"{input_dir}/{CASES.name}.parquet/part-1.parquet",
        (old_timestamp, old_timestamp),
    )

    assert values(
        streams.stream_growth_alerts(spark, input_dir, target.path), "date_reported"
    ) == [day(13), day(14)]


def test_hive_partitioned_feed_supports_batch_and_streaming_reads(
    spark, tmp_path, target
):
    cases_df = make_feed_df(spark, CASES, make_case_rows("NA", [10] * 7 + [20] * 7))
    cases_df.write.parquet(
        f"{tmp_path}/{CASES.name}.parquet", partitionBy="country_code"
    )

    assert_same_rows(CASES.read(spark, str(tmp_path)), cases_df)
    alerts_df = streams.stream_growth_alerts(spark, str(tmp_path), target.path)
    assert values(alerts_df, "date_reported") == [day(13), day(14)]


def test_run_without_new_files_is_noop_and_partition_period_change_raises(
    spark, tmp_path, target
):
    input_dir = write_feed(tmp_path, CASES, make_case_rows("NA", [1]))
    streams.stream_growth_alerts(spark, input_dir, target.path)
    mtimes_before = get_file_mtimes(f"{target.path}/tables")

    streams.stream_growth_alerts(spark, input_dir, target.path)
    with pytest.raises(StreamingQueryException, match="stored by quarter"):
        streams.stream_growth_alerts(
            spark,
            write_feed(tmp_path, CASES, make_case_rows("FR", [1])),
            target.path,
            "week",
        )

    assert get_file_mtimes(f"{target.path}/tables") == mtimes_before


def test_running_query_updates_view_as_files_arrive(spark, tmp_path, target):
    rows = make_case_rows("NA", [10] * 7 + [20] * 7)
    view = GrowthAlerts(target)
    query = view.start(
        CASES.stream(spark, write_feed(tmp_path, CASES, rows[:9])),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert view.result().isEmpty()
        write_feed(tmp_path, CASES, rows[9:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(view.result()) == [
        ("NA", day(13), 130, 60),
        ("NA", day(14), 140, 70),
    ]
