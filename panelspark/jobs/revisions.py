"""Jobs that apply and audit revisions to the case feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.panel import open_panel
from panelspark.plans import revisions
from panelspark.refresh.incremental import (
    IncrementalCaseFact,
    RevisedFeed,
    YearlyCaseFact,
    compute_load_id,
)
from panelspark.sources.feeds import CASES, CASE_UPDATES
from panelspark.sources.target import Target

DEFAULT_CUTOFF = datetime.date(2023, 12, 1)

_HISTORY_TABLE = "case_history"


def merge_case_updates(
    spark: SparkSession, data_dir: str, target: str | None = None, period: str = "year"
) -> DataFrame:
    """Merge corrections, late-arriving rows and deletes into the stored case feed, initializing it if needed."""
    feed = RevisedFeed(Target(spark, target), period)
    if not feed.exists():
        feed.reset(CASES.read(spark, data_dir))
    feed.merge(CASE_UPDATES.read(spark, data_dir))
    return feed.rows().select(*CASES.columns, "update_id")


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    period: str = "year",
) -> DataFrame:
    """Refresh the case fact table in two incremental loads: updates published before `cutoff`, then the rest."""
    panel = open_panel(spark, data_dir)
    fact = IncrementalCaseFact(
        Target(spark, target), panel.location, panel.population, period
    )
    if not fact.exists():
        fact.reset(panel.feed(CASES))
    before_cutoff = F.col("published_at") < F.lit(cutoff).cast("timestamp_ntz")
    for load_filter in (before_cutoff, ~before_cutoff):
        updates_df = panel.feed(CASE_UPDATES).filter(load_filter)
        fact.apply(compute_load_id(updates_df), updates_df)
    return fact.rows()


def backfill_fact_year(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2021
) -> DataFrame:
    """Backfill one year of the case fact table from the revised feed, leaving other years unchanged."""
    panel = open_panel(spark, data_dir)
    fact = YearlyCaseFact(Target(spark, target), panel.location, panel.population)
    if not fact.exists():
        fact.reset(panel.feed(CASES))
    fact.restate(year, panel.feed(CASES), panel.feed(CASE_UPDATES))
    return fact.rows()


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the country-day records that a reload would insert, delete or update."""
    return revisions.compute_changes(
        CASES.read(spark, data_dir), CASE_UPDATES.read(spark, data_dir)
    )


def case_revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every version of each country-day with its validity interval (SCD Type 2) for point-in-time queries."""
    table = Target(spark, target).table(_HISTORY_TABLE)
    table.replace(
        revisions.build_version_history(
            CASES.read(spark, data_dir), CASE_UPDATES.read(spark, data_dir)
        )
    )
    return table.read()


def cases_as_of(
    spark: SparkSession, target: str, moment: datetime.datetime
) -> DataFrame:
    """Return a snapshot of the daily counts as of `moment`, from the history stored by `case_revision_history`."""
    return revisions.get_snapshot_as_of(
        Target(spark, target).table(_HISTORY_TABLE).read(), moment
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cases and deaths added or removed by revisions, per country and publication month."""
    history_df = revisions.build_version_history(
        CASES.read(spark, data_dir), CASE_UPDATES.read(spark, data_dir)
    )
    return revisions.compute_monthly_impact(history_df)


def publication_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision delays per country, to help size the lookback window of a refresh."""
    return revisions.compute_publication_delays(CASE_UPDATES.read(spark, data_dir))
