"""Helpers for building small test feeds and inspecting output files. Columns omitted from a row are null."""

import datetime
import gzip
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.sources.feeds import (
    CASES,
    CASE_UPDATES,
    DOWNLOADS,
    INDICATORS,
    LOCATIONS,
    POLICY_LEVELS,
    POPULATION,
    VACCINATIONS,
    Feed,
)

ALL_FEEDS = (
    CASES,
    VACCINATIONS,
    POLICY_LEVELS,
    LOCATIONS,
    POPULATION,
    INDICATORS,
    CASE_UPDATES,
    DOWNLOADS,
)


def day(number: int, start: str = "2021-01-01") -> datetime.date:
    """Return the date of day `number`, where `start` is day 1."""
    return datetime.date.fromisoformat(start) + datetime.timedelta(number - 1)


def make_case_rows(
    country_code: str | None, new_cases: Sequence[int | None], start: str = "2021-01-01"
) -> list[dict]:
    """Build one case feed row per daily count."""
    return [
        {
            "country_code": country_code,
            "date_reported": day(number, start),
            "new_cases": count,
        }
        for number, count in enumerate(new_cases, start=1)
    ]


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows, using the feed's schema."""
    return spark.createDataFrame(_table(feed, rows), feed.schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow avoids a round trip to Python workers on every action."""
    feed = Feed(
        "", {field.name: field.dataType for field in StructType.fromDDL(schema)}
    )
    return make_feed_df(spark, feed, (dict(zip(feed.columns, row)) for row in rows))


def write_feed(folder: Path, feed: Feed, rows: Iterable[dict]) -> str:
    """Append the rows to the feed in `folder` as a new part file, and return the folder."""
    feed_dir = folder / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(feed_dir.iterdir()))}.parquet"
    # Spark ignores hidden files, so a running stream never sees a partially written file.
    pq.write_table(_table(feed, rows), feed_dir / f".{file_name}")
    (feed_dir / f".{file_name}").rename(feed_dir / file_name)
    return str(folder)


def read_feed(folder: str, feed: Feed) -> list[dict]:
    """Read a feed's rows from a data folder."""
    return pq.read_table(
        f"{folder}/{feed.name}.parquet", columns=list(feed.columns)
    ).to_pylist()


def _table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Map every file under a folder to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_data_lines(folder: str) -> list[str]:
    """Read the lines of a folder's part files, in file name order."""
    paths = sorted(Path(folder).glob("part-*"))
    contents = (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in paths
    )
    return [line for content in contents for line in content.decode().splitlines()]


def poisoned(rows: DataFrame) -> DataFrame:
    """Inject a fault by adding a partition whose task fails when the rows are written."""
    failing_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.raise_error("made-up fault").alias(rows.columns[0])
    )
    return rows.unionByName(failing_df, allowMissingColumns=True)
