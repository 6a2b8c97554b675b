"""Helpers to run a job on feeds that span many tasks and measure the maximum rows per task."""

import datetime
import json
import multiprocessing
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.session import build_session
from panelspark.sources.feeds import (
    CASES,
    CASE_UPDATES,
    LOCATIONS,
    POLICY,
    POPULATION,
    VACCINATIONS,
)
from tests.feeds import ALL_FEEDS, day, write_feed

ROWS_PER_TASK = 2_000
# Allow headroom: hash partitioning is uneven, and small aggregates for all countries may land in one task.
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK

_COUNTRIES, _DAYS = 400, 42


def write_feeds(output_dir: Path) -> str:
    """Write synthetic feeds. Each daily feed crosses a year boundary and has enough rows for at least eight tasks."""
    rng = Random(5)
    rows = {feed.name: [] for feed in ALL_FEEDS}
    for country_index in range(_COUNTRIES):
        alpha_2 = f"C{country_index}"
        alpha_3 = f"CC{country_index}"
        if country_index >= 2:
            rows[LOCATIONS.name].append(
                {
                    "alpha_2": alpha_2,
                    "alpha_3": alpha_3,
                    "name": f"Land {country_index}",
                    "region": "R",
                }
            )
        rows[POPULATION.name].append({"economy": alpha_3, "yr2020": 1e6, "yr2021": 1e6})
        for day_offset in range(_DAYS):
            date = day(day_offset, "2020-12-10")
            cases = rng.randint(10, 20) * (1 + day_offset // 7) ** 2
            report = {
                "country_code": alpha_2,
                "date_reported": date,
                "new_cases": cases,
                "new_deaths": cases // 9,
            }
            rows[CASES.name] += [report] * (1 + (day_offset == 3))
            if day_offset > 0 and country_index % 2:
                published_at = datetime.datetime(
                    2024 if date.year == 2021 else 2022, 1, 1
                )
                update_metadata = {
                    "update_id": country_index * _DAYS + day_offset,
                    "published_at": published_at,
                    "withdrawn": day_offset == 30,
                }
                rows[CASE_UPDATES.name].append(
                    {**report, **update_metadata, "new_cases": cases + 1}
                )
            for location_key in (alpha_2, f"{alpha_2}_A", f"{alpha_2}_B")[
                : 2 + country_index % 2
            ]:
                doses = {
                    "new_vaccine_doses_administered": rng.randint(0, 900),
                    "cumulative_vaccine_doses_administered": 9_000 * day_offset
                    + rng.randint(0, 900),
                }
                key_fields = {
                    "location_key": location_key,
                    "date": date,
                    "reporting_country": alpha_2,
                }
                rows[VACCINATIONS.name] += [key_fields | doses] * (
                    1 + (day_offset == 3)
                )
            policy = {
                "countrycode": alpha_3,
                "date": f"{date:%Y%m%d}",
                "stringencyindex_average": rng.randint(0, 99),
            }
            rows[POLICY.name].append(policy)
    for feed in ALL_FEEDS:
        write_feed(output_dir, feed, rows[feed.name])
    return str(output_dir)


def write_splittable_feeds(output_dir: Path) -> str:
    """Write the same feeds as `write_feeds`, with Parquet row groups smaller than `ROWS_PER_TASK`."""
    write_feeds(output_dir)
    for path in sorted(output_dir.glob("*/part-*")):
        pq.write_table(pq.read_table(path), path, row_group_size=ROWS_PER_TASK // 4)
    return str(output_dir)


def create_process_pool() -> ProcessPoolExecutor:
    """Create a single-worker pool for `run_logged`, because the shared test session has no event log."""
    return ProcessPoolExecutor(1, multiprocessing.get_context("spawn"))


def run_logged(job: Callable, data_dir: str, scratch: Path) -> tuple[pa.Table, int]:
    """Run the job with shuffle partitions set to 1; return its result and the maximum shuffle records read per task."""
    result, task_metrics = _run_with_metrics(job, data_dir, scratch)
    return result, max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def run_with_shuffle_write_metrics(
    job: Callable, data_dir: str, scratch: Path
) -> tuple[pa.Table, int]:
    """Run the job as in `run_logged`; return its result and the maximum shuffle records written per task."""
    result, task_metrics = _run_with_metrics(job, data_dir, scratch)
    return result, max(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def _run_with_metrics(
    job: Callable, data_dir: str, scratch: Path
) -> tuple[pa.Table, list[dict]]:
    (event_log_dir := scratch / "events").mkdir()
    spark_conf = {
        "spark.panelspark.rowsPerTask": str(ROWS_PER_TASK),
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.warehouse.dir": str(scratch / "catalog"),
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("task sizes", "local[2]", spark_conf) as spark:
        result = job(spark, data_dir).toArrow()
    (event_log,) = event_log_dir.iterdir()
    task_metrics = filter(
        None,
        (
            json.loads(line).get("Task Metrics")
            for line in event_log.read_bytes().splitlines()
        ),
    )
    return result, list(task_metrics)
