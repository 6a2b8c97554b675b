"""Jobs that analyze vaccination campaigns at the country, province and district levels."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.panel import open_panel
from panelspark.plans import campaign, places
from panelspark.sources.feeds import VACCINATIONS, VACCINATION_TOTALS


def vaccination_milestones(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compute the time each country took to reach milestones of 50, 100 and more doses per hundred people."""
    return campaign.compute_dose_milestones(open_panel(spark, data_dir, loaded).doses)


def region_vaccination_coverage(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compute the fully vaccinated share of the population by region and date."""
    panel = open_panel(spark, data_dir, loaded)
    return campaign.compute_regional_coverage(panel.vaccinations, panel.location)


def vaccination_outcome_correlation(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Correlate vaccination progress with new cases and new deaths per country."""
    panel = open_panel(spark, data_dir, loaded)
    return campaign.compute_outcome_correlations(panel.vaccinations, panel.case_fact)


def outcomes_by_vaccination_level(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Aggregate cases, deaths and case fatality rate by region and vaccination level."""
    panel = open_panel(spark, data_dir, loaded)
    return campaign.aggregate_outcomes_by_dose_level(
        panel.doses, panel.case_fact, panel.location
    )


def interpolate_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each country, province and district to the campaign calendar and interpolate missing totals."""
    return places.interpolate_totals(VACCINATION_TOTALS.read(spark, data_dir))


def subdivision_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up districts to provinces and provinces to countries, and compare with each parent's reported totals."""
    return places.compare_child_and_parent_totals(
        VACCINATION_TOTALS.read(spark, data_dir)
    )


def subdivision_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly doses, their growth and the share of the country total for each province and district."""
    return places.compute_subdivision_growth(VACCINATIONS.read(spark, data_dir))


def subdivision_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten daily dose counts at the province or district level."""
    return places.find_peak_dose_days(VACCINATIONS.read(spark, data_dir))


def subdivision_rollout_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vaccine rollout lead or lag of each province and district relative to the rest of its country."""
    return places.compute_rollout_lag(VACCINATION_TOTALS.read(spark, data_dir))


def vaccine_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vaccine product's dose count and share by location and month."""
    return places.compute_product_mix(VACCINATIONS.read(spark, data_dir))


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of locations reporting vaccinations by country and month, with totals over both."""
    return places.approx_count_reporting_places(VACCINATIONS.read(spark, data_dir))
