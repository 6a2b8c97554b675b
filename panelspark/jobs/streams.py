"""Streaming jobs. Each processes the files that arrived since its last run on the same target, then stops."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.panel import open_panel
from panelspark.sources.feeds import CASES, CASE_UPDATES, DOWNLOADS, VACCINATION_TOTALS
from panelspark.sources.target import Target
from panelspark.streaming.alerts import GrowthAlerts
from panelspark.streaming.doses import CasesWithDoses, WeeklyDoses
from panelspark.streaming.downloads import CaseDownloads
from panelspark.streaming.updates import LatestRevisions, UpdateActivity
from panelspark.streaming.views import DEFAULT_PERIOD


def stream_download_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each downloaded case file exactly once and record its status in an audit log."""
    return CaseDownloads(Target(spark, target)).catch_up(
        DOWNLOADS.stream(spark, data_dir)
    )


def stream_upsert_cases(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert the latest revision for each country and date, handling out-of-order updates."""
    return LatestRevisions(Target(spark, target), period).catch_up(
        CASE_UPDATES.stream(spark, data_dir)
    )


def stream_update_activity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain revision counts by country and publication date, handling late and duplicate events."""
    return UpdateActivity(Target(spark, target), period).catch_up(
        CASE_UPDATES.stream(spark, data_dir)
    )


def stream_weekly_doses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally update each country's weekly doses per hundred people."""
    panel = open_panel(spark, data_dir)
    view = WeeklyDoses(Target(spark, target), panel.location, panel.population, period)
    return view.catch_up(VACCINATION_TOTALS.stream(spark, data_dir))


def stream_growth_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Raise an alert when a country's weekly cases double, and correct the alerts when late data arrives."""
    return GrowthAlerts(Target(spark, target), period).catch_up(
        CASES.stream(spark, data_dir)
    )


def stream_cases_with_doses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain a joined view of cases, deaths and doses by country and date from two independent streams."""
    partial_rows_df = CasesWithDoses.half_rows(
        CASES.stream(spark, data_dir), VACCINATION_TOTALS.stream(spark, data_dir)
    )
    return CasesWithDoses(Target(spark, target), period).catch_up(partial_rows_df)
