"""End-to-end tests from raw downloads to the warehouse, using small synthetic files."""

import datetime
import json

import pytest

from panelspark.jobs import ingestion, vaccination, warehouse
from panelspark.sources.feeds import (
    CASES,
    DOWNLOADS,
    INDICATORS,
    POLICY,
    POPULATION,
    VACCINATIONS,
)
from tests.comparison import collect_sorted_tuples, values
from tests.feeds import day, write_feed

HEADERS = {
    feed.name: ",".join(feed.columns)
    for feed in (CASES, VACCINATIONS.leading(11), POLICY)
}
COUNTRIES = [
    {"name": name, "alpha-2": "NA", "alpha-3": code}
    for name, code in (("Old", "OLD"), ("Nauvexia", "NAU"))
]


def make_download(
    download_id: int, hour: int, feed: str, *lines: str, status: int = 200
) -> dict:
    body = "\n".join([HEADERS[feed], *lines] if feed in HEADERS else lines)
    fetched_at = datetime.datetime(2021, 2, 1, hour)
    return {
        "download_id": download_id,
        "feed": feed,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


FILES = [
    make_download(
        9, 1, "cases_deaths", "2021-01-01,,NA,,100,,,", "2021-01-02,,NA,,2,,,"
    ),
    make_download(2, 2, "cases_deaths", "2021-01-01,,NA,,200,,,"),
    make_download(
        3,
        2,
        "cases_deaths",
        "2021-01-01,,NA,,300,,,",
        "2021-01-01,,NA,,1,,,",
        "2021-01-02,,NA,,n/a,,,",
    ),
    make_download(4, 3, "cases_deaths", "2021-01-01,,NA,,400,,,", status=500),
    make_download(
        5,
        1,
        "vaccinations",
        "2020-12-03,NA,,,,,10,10,,,7",
        "2020-12-03,NA_X,,,,,4,4,,,n/a",
    ),
    make_download(
        6, 1, "government_measures", "N,NAU,,20210101,50,,,", "N,,,20210101,60,,,"
    ),
    make_download(
        7, 1, "location", json.dumps([*COUNTRIES, {"alpha-2": "NA", "alpha-3": "BAD"}])
    ),
]


def write_sources(data_dir, downloads: list[dict]) -> str:
    write_feed(data_dir, POPULATION, [{"economy": "NAU", "yr2021": 1e6}])
    indicator = {"indicator": "SP.POP.TOTL", "economy": "NAU"}
    write_feed(
        data_dir,
        INDICATORS,
        [
            {**indicator, "year": year, "value": year * 1e3}
            for year in (2021, 2022, 2023)
        ],
    )
    return write_feed(data_dir, DOWNLOADS, downloads)


def test_refresh_loads_latest_valid_record_per_key(spark, tmp_path, target):
    report = warehouse.refresh_from_downloads(
        spark, write_sources(tmp_path, FILES), target.path, INDICATORS.name
    )

    metrics = {row[:3]: row[3:] for row in report.collect()}
    assert len(metrics) == 83
    assert metrics["staging", "cases_deaths", "new_cases"] == (2, 2, 3.0)
    assert metrics["staging", "vaccinations", "new_vaccine_doses_administered"] == (
        2,
        1,
        10.0,
    )
    assert metrics["staging", "government_measures", "economicsupportindex"] == (
        1,
        0,
        0.0,
    )
    assert metrics["production", "cases_deaths", "country_name"] == (2, 2, None)
    assert metrics["production", "cases_deaths", "row_index"] == (2, 2, 1.0)
    loaded_df = target.warehouse.sql(
        "SELECT DISTINCT country_code, population FROM cases_deaths"
    )
    assert collect_sorted_tuples(loaded_df) == [("NAU", 2_021_000)]
    for name, expected in {
        "cases_deaths": (3, "bad new_cases"),
        "government_measures": (6, "countrycode is null"),
        "location": (7, "name is null"),
    }.items():
        quarantined_df = spark.read.parquet(target.quarantine(f"{name}_lines"))
        assert collect_sorted_tuples(
            quarantined_df.select("download_id", "reason")
        ) == [expected]


def test_downstream_jobs_run_on_consolidated_feeds(spark, tmp_path, target):
    ingestion.consolidate_downloads(spark, write_sources(tmp_path, FILES), target.path)
    feeds_dir = f"{target.path}/feeds"

    assert values(
        warehouse.build_cases_deaths(spark, feeds_dir), "new_cases_per_million"
    ) == [1.0, 2.0]
    rollup_df = vaccination.subdivision_rollup(spark, feeds_dir).select(
        "date", "child_doses", "parent_doses"
    )
    assert collect_sorted_tuples(rollup_df) == [(day(3, "2020-12-01"), 4, 10)]
    extra_columns_df = VACCINATIONS.read(spark, feeds_dir).select(
        "location_key", "new_doses_product_b", "reporting_country"
    )
    assert collect_sorted_tuples(extra_columns_df) == [
        ("NA", 7, "NA"),
        ("NA_X", None, "NA"),
    ]


def test_population_from_indicators_forward_fills_from_2022(spark, tmp_path, target):
    population = warehouse.build_population_from_indicators(
        spark, write_sources(tmp_path, []), target.path
    )
    assert values(population, "population", "year") == [
        None,
        None,
        2_021_000,
        2_022_000,
        2_022_000,
    ]
