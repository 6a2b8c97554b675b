"""Jobs that analyse epidemic spread and its impact by country."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.dates import FIRST_HALF_SEMESTER
from panelspark.panel import open_panel
from panelspark.plans import outbreaks, star, trends
from panelspark.plans.dimensions import time_dim
from panelspark.sources.feeds import CASES, POLICY, VACCINATION_TOTALS


def star_join(
    spark: SparkSession,
    data_dir: str,
    loaded: str | None = None,
    first_half: int = FIRST_HALF_SEMESTER,
) -> DataFrame:
    """Join the case fact table with vaccinations, policy, regions and the calendar into one wide table."""
    panel = open_panel(spark, data_dir, loaded)
    calendar = time_dim(spark, first_half=first_half)
    return star.build_wide_table(
        panel.case_fact, panel.doses, panel.policy, panel.location, calendar
    )


def region_period_rollup(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Roll up totals and rates for the world, regions and sub-regions by year, semester, trimester and month."""
    panel = open_panel(spark, data_dir, loaded)
    return star.rollup_by_region_and_period(panel.case_fact, panel.location)


def country_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its latest non-null cases, deaths, doses and stringency, and the date of each."""
    panel = open_panel(spark, data_dir)
    return star.get_latest_status(
        panel.location,
        panel.feed(CASES),
        panel.feed(VACCINATION_TOTALS),
        panel.feed(POLICY),
    )


def rolling_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day rolling means of new cases and deaths per country, tolerating one missing or negative report."""
    return trends.compute_weekly_means(CASES.read(spark, data_dir))


def calendar_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sums and growth over calendar days rather than rows, to handle missing dates."""
    return trends.compute_calendar_weekly_growth(CASES.read(spark, data_dir))


def spread_case_backlogs(
    spark: SparkSession, data_dir: str, min_daily_cases: int = 0
) -> DataFrame:
    """Redistribute each reporting backlog over the preceding zero-case days to avoid false spikes in charts."""
    return trends.redistribute_backlogs(CASES.read(spark, data_dir), min_daily_cases)


def global_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global daily, weekly and cumulative totals of cases and deaths."""
    return trends.compute_global_totals(CASES.read(spark, data_dir))


def region_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cases and deaths per health region, with their change and the share of global cases."""
    return trends.aggregate_by_health_region_and_week(CASES.read(spark, data_dir))


def case_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case fatality rate by country and quarter, as deaths per hundred cases two weeks earlier."""
    return trends.compute_quarterly_fatality_rate(CASES.read(spark, data_dir))


def most_affected_countries(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Return the top ten countries by cases per million and by deaths per million, as of their latest report."""
    return outbreaks.find_most_affected_countries(
        open_panel(spark, data_dir, loaded).case_fact
    )


def spread_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's outbreak onset date and its onset rank within its region."""
    panel = open_panel(spark, data_dir)
    return outbreaks.compute_outbreak_onsets(panel.feed(CASES), panel.location)


def outbreak_aligned_curves(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compute each region's typical epidemic curve, aligned on days since each country's hundredth case."""
    panel = open_panel(spark, data_dir, loaded)
    return outbreaks.compute_aligned_curves(panel.case_fact, panel.location)


def epidemic_waves(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Detect each country's epidemic waves, with their start, end, peak and totals."""
    return outbreaks.detect_waves(open_panel(spark, data_dir, loaded).case_fact)


def daily_hotspot_ranking(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Return each day's top ten countries by weekly incidence, with their rank a week earlier."""
    return outbreaks.rank_hotspots(open_panel(spark, data_dir, loaded).case_fact)
