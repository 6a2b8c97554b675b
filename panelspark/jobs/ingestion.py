"""Jobs that ingest feeds and downloads into raw collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns
from panelspark.operators.checks import column_counts
from panelspark.operators.joins import union_all
from panelspark.refresh.downloads import (
    FETCHED_CASES,
    FETCHED_FEEDS,
    FETCHED_LOCATIONS,
    FETCHED_POLICY,
    FETCHED_VACCINATIONS,
    FetchedFeed,
)
from panelspark.refresh.landing import (
    RAW_CASES,
    RAW_COLLECTIONS,
    RAW_GDP_GROWTH,
    STAGED_COLLECTIONS,
    landing_tasks,
)
from panelspark.refresh.tasks import side_by_side
from panelspark.sources.feeds import CASE_UPDATES, DOWNLOADS, INDICATORS, POPULATION
from panelspark.sources.files import read_csv, write_csv
from panelspark.sources.target import Target, save


def land_raw_collections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the six raw collections and return document and null counts for each written field."""
    out = Target(spark, target)
    side_by_side(
        spark, lambda task: task.write(), landing_tasks(data_dir, out, RAW_COLLECTIONS)
    )
    counts = union_all(
        column_counts(collection.read(out)).withColumn(
            "collection", F.lit(collection.name)
        )
        for collection in RAW_COLLECTIONS
    )
    null_count = F.col("row_count") - F.col("known_values")
    return counts.select(
        "collection",
        *alias_columns(
            field="column_name", documents="row_count", null_values=null_count
        )
    )


def stage_raw_collections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land five collections, stage them as CSV for tools without JSON support, and read back the staged cases."""
    out = Target(spark, target)
    side_by_side(
        spark,
        lambda task: task.write(),
        landing_tasks(data_dir, out, STAGED_COLLECTIONS),
    )
    side_by_side(
        spark,
        lambda raw: write_csv(raw.read(out), out.staged(raw.name)),
        STAGED_COLLECTIONS,
    )
    return read_csv(spark, out.staged(RAW_CASES.name), RAW_CASES.schema)


def ingest_cases_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw cases with valid rows from the downloaded case files, accepting any column order."""
    return FETCHED_CASES.land(DOWNLOADS.read(spark, data_dir), Target(spark, target))


def ingest_vaccinations_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw vaccinations with the first nine fields of the valid country-level rows in the downloads."""
    return FETCHED_VACCINATIONS.land(
        DOWNLOADS.read(spark, data_dir), Target(spark, target)
    )


def ingest_policy_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw policy collection with the identifier columns and four indexes from the downloaded files."""
    return FETCHED_POLICY.land(DOWNLOADS.read(spark, data_dir), Target(spark, target))


def ingest_locations_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw locations with the country records from the downloaded JSON arrays."""
    return FETCHED_LOCATIONS.land(
        DOWNLOADS.read(spark, data_dir), Target(spark, target)
    )


def ingest_gdp_growth(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw GDP growth collection with one document per economy and one field per year."""
    out = Target(spark, target)
    RAW_GDP_GROWTH.land(RAW_GDP_GROWTH.source.read(spark, data_dir), out)
    return RAW_GDP_GROWTH.read(out)


def consolidate_downloads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate overlapping downloads into feeds for other jobs, keeping the most recently fetched row per key.

    Writes the feeds to `<target>/feeds` with all locations and columns, alongside copies of the feeds that are not
    fetched. Returns each fetched feed's counts of valid lines, output rows, and rows with conflicts in landed columns.
    """
    downloads = DOWNLOADS.read(spark, data_dir)
    out = Target(spark, target)

    def consolidate_feed(fetched_feed: FetchedFeed) -> DataFrame:
        name = fetched_feed.feed.name
        counts = alias_columns(
            lines=total("lines"),
            row_count=F.count("*"),
            contested_rows=F.count_if("contested"),
        )
        return save(fetched_feed.consolidate(downloads), out.feed(name)).agg(
            F.lit(name).alias("feed"), *counts
        )

    passthrough_feeds = [
        feed
        for feed in (POPULATION, INDICATORS, CASE_UPDATES)
        if feed.is_in(spark, data_dir)
    ]
    side_by_side(
        spark,
        lambda feed: save(feed.read(spark, data_dir), out.feed(feed.name)),
        passthrough_feeds,
    )
    return union_all(side_by_side(spark, consolidate_feed, FETCHED_FEEDS))
