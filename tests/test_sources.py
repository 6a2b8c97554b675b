"""Tests for reading feeds and downloads, and for file write/read round trips.

All file contents are synthetic, and some are intentionally malformed.
"""

import datetime
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelspark.jobs import ingestion
from panelspark.sources.feeds import CASES, DOWNLOADS, LOCATIONS, MissingColumnsError
from panelspark.sources.files import (
    read_csv,
    read_documents,
    write_csv,
    write_documents,
)
from panelspark.sources.workspace import generate_run_path, get_shared_folder
from tests.comparison import assert_same_rows, collect_sorted_tuples, values
from tests.feeds import day, make_df, read_data_lines, write_feed

CASE_HEADER = "Date_reported,Country,Country_code,WHO_region,New_cases,Cumulative_cases,New_deaths,Cumulative_deaths"
EDGE_CASE_TEXTS = [
    "NA",
    "null",
    ' a, "b" ',
    "line\nbreak",
    "\r\n",
    "\r",
    "back\\",
    '\\"',
    "#1",
    '""',
    "岛",
    None,
]


def make_case_download(
    download_id: int, *lines: str, status: int | None = 200, hour: int = 0
) -> dict:
    metadata = {
        "feed": CASES.name,
        "fetched_at": datetime.datetime(2021, 6, 1, hour),
        "http_status": status,
    }
    return {"download_id": download_id, **metadata, "body": "\n".join(lines)}


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_source_csv_columns_are_mapped_by_name(spark, tmp_path):
    header = ",".join(["Extra", *reversed(CASE_HEADER.split(","))])
    (tmp_path / "cases_deaths.csv").write_text(
        f'{header}\nx,4,,5000000000,12.0,,NA,"Vor, ""the""",2021-01-02\n'
    )

    assert collect_sorted_tuples(CASES.read(spark, str(tmp_path))) == [
        (day(2), 'Vor, "the"', "NA", None, 12, 5 * 10**9, None, 4)
    ]


def test_hyphenated_keys_in_source_json_array_are_mapped_to_columns(spark, tmp_path):
    record = {name.replace("_", "-"): "007" for name in LOCATIONS.columns} | {
        "alpha-2": "NA",
        "region-code": 7,
    }
    (tmp_path / "locations.json").write_text(json.dumps([record], indent=1))

    actual_df = LOCATIONS.read(spark, str(tmp_path)).select(
        "alpha_2", "country_code", "region_code"
    )

    assert collect_sorted_tuples(actual_df) == [("NA", "007", "7")]


def test_json_lines_are_split_across_partitions_and_parsed_lazily(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "4096")
    record = {name.replace("_", "-").title(): None for name in LOCATIONS.columns}
    lines = [json.dumps(record | {"Country-Code": code}) for code in range(100)]
    (tmp_path / "locations.jsonl").write_text("\n".join(lines))

    rows = (
        LOCATIONS.read(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(int(row.country_code) for row in rows) == list(range(100))
    assert len({row.task for row in rows}) > 1

    # The last line is intentionally truncated.
    (tmp_path / "locations.jsonl").write_text("\n".join([*lines, '{"Name": ']))
    malformed_df = LOCATIONS.read(spark, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError)):
        malformed_df.collect()


def test_all_json_records_are_scanned_when_first_record_lacks_a_key(spark, tmp_path):
    partial_record = dict.fromkeys(LOCATIONS.columns.keys() - {"region"}, "x")
    (tmp_path / "locations.json").write_text(
        json.dumps([partial_record, partial_record | {"Region": "North"}])
    )
    assert set(values(LOCATIONS.read(spark, str(tmp_path)), "region")) == {
        None,
        "North",
    }

    (tmp_path / "locations.json").write_text(json.dumps([partial_record]))
    with pytest.raises(MissingColumnsError, match="region"):
        LOCATIONS.read(spark, str(tmp_path))


def test_missing_feed_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CASES.read(spark, str(tmp_path))
    write_feed(tmp_path, CASES.leading(6), [])
    for open_feed in (CASES.read, CASES.stream):
        with pytest.raises(MissingColumnsError, match="new_deaths, cumulative_deaths"):
            open_feed(spark, str(tmp_path))


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = "text string, count bigint, rate double, date date"
    rows = [
        (text, -(2**40), 71.39999999999999, day(i))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = make_df(spark, schema, [*rows, ("", None, 1e-7, None)])

    write_csv(input_df, str(tmp_path / "out"))

    expected_df = make_df(spark, schema, [*rows, (None, None, 1e-7, None)])
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), input_df.schema),
        expected_df,
        tolerance=0,
    )


def test_documents_have_unique_id_and_all_fields(spark, tmp_path):
    path = str(tmp_path / "out")
    input_df = make_df(
        spark,
        "text string, rate double",
        [(text, float("nan")) for text in ["", *EDGE_CASE_TEXTS]],
    )

    write_documents(input_df, path)

    assert {file.suffix for file in Path(path).glob("part-*")} == {".gz"}
    documents = [json.loads(line) for line in read_data_lines(path)]
    assert {tuple(document) for document in documents} == {("_id", "text", "rate")}
    assert len({document["_id"] for document in documents}) == len(documents)
    assert collect_sorted_tuples(read_documents(spark, path, input_df.schema)) == [
        (text, None) for text in values(input_df, "text")
    ]


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_documents, read_documents)]
)
def test_malformed_file_raises_instead_of_returning_nulls(spark, tmp_path, write, read):
    df = make_df(spark, "count bigint", [(1,)])
    path = str(tmp_path / "out")
    write(df, path)
    Path(path, "part-damaged").write_text("count\n{many")

    with pytest.raises((PySparkException, Py4JJavaError), match="part-damaged"):
        read(spark, path, df.schema).collect()


def test_ingest_loads_or_quarantines_every_line_and_reports_every_download(
    spark, tmp_path, target
):
    lines = [
        "2021-01-01,,NA,,1,,,",
        "2021-02-30,,NA,,1,,,",
        "2021-01-02,,NA,,n/a,,,",
        "2021-01-03",
        '2021-01-04,"',
    ]
    downloads = [
        make_case_download(1, CASE_HEADER, *lines),
        make_case_download(2, CASE_HEADER.replace("New_cases", "Country"), lines[0]),
        make_case_download(3, CASE_HEADER, lines[0], status=503),
        make_case_download(4, status=None),
        make_case_download(5, CASE_HEADER),
    ]

    ingested_df = ingestion.ingest_cases_csv(
        spark, write_feed(tmp_path, DOWNLOADS, downloads), target.path
    )

    assert collect_sorted_tuples(ingested_df) == [
        (1, day(1), None, "NA", None, 1, None, None, None)
    ]
    reasons = [
        "bad date_reported",
        "bad new_cases",
        "wrong number of fields",
        "broken quoting",
    ]
    quarantine_df = spark.read.parquet(target.quarantine("cases_deaths_lines"))
    assert collect_sorted_tuples(quarantine_df) == [
        (1, i + 1, lines[i], reason) for i, reason in enumerate(reasons, start=1)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(target.report("cases_deaths_downloads")).drop("fetched_at")
    ) == [
        (1, "loaded", 1, 4, None),
        (2, "rejected", 0, 0, "missing or repeated: country, new_cases"),
        (3, "failed", 0, 0, "HTTP status 503"),
        (4, "failed", 0, 0, "no answer"),
        (5, "loaded", 0, 0, None),
    ]


def test_consolidated_downloads_keep_latest_fetch_and_are_readable_as_feed(
    spark, tmp_path, target
):
    downloads = [
        make_case_download(
            2, CASE_HEADER, "2021-01-01,,NA,,1,,,", "2021-01-02,,NA,,99,,,", hour=1
        ),
        make_case_download(
            1, CASE_HEADER, "2021-01-02,,NA,,50,,,", "2021-01-02,,NA,,2,,,", hour=2
        ),
    ]

    counts_df = ingestion.consolidate_downloads(
        spark, write_feed(tmp_path, DOWNLOADS, downloads), target.path
    )

    assert collect_sorted_tuples(counts_df)[0] == (CASES.name, 4, 2, 1)
    assert values(
        CASES.read(spark, f"{target.path}/feeds"), "new_cases", "date_reported"
    ) == [1, 2]


def test_run_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert generate_run_path(session).startswith("hdfs:///shared/")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
