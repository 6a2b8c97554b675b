"""Vaccination campaign progress and its relationship to case and death outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import first_date_where, total
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.numbers import HUNDRED, safe_divide
from panelspark.operators.correlation import compute_correlations
from panelspark.operators.series import asof_join
from panelspark.plans.facts import (
    CASE_SERIES,
    DOSES_PER_HUNDRED,
    TOTAL_DOSES,
    get_country_series_spec,
    filter_known_countries,
    with_regions,
)
from panelspark.plans.map_classes import SCHEMES
from panelspark.plans.star import (
    COUNTRY_DAY_KEYS,
    join_daily_tables,
    select_vaccination_measures,
)

DOSE_MILESTONES = (50, 100, 150, 200, 250, 300)


def compute_dose_milestones(
    vaccinations: DataFrame, levels: Sequence[int] = DOSE_MILESTONES
) -> DataFrame:
    """Return the date each country first reached each level of doses per hundred, and the days since campaign start."""
    campaigns = (
        filter_known_countries(vaccinations)
        .groupBy(*get_country_series_spec(vaccinations, "date").keys)
        .agg(
            first_date_where(F.col(TOTAL_DOSES) > 0, "date").alias("campaign_start"),
            *(
                first_date_where(F.col(DOSES_PER_HUNDRED) >= level, "date").alias(
                    f"on_{level}"
                )
                for level in levels
            ),
        )
    )
    stacked_milestones = stack_rows(
        {
            "milestone": F.lit(level),
            "campaign_start": "campaign_start",
            "reached_on": f"on_{level}",
        }
        for level in levels
    )
    milestones = campaigns.filter(F.col("campaign_start").isNotNull()).select(
        "country_code", stacked_milestones
    )
    return milestones.withColumn(
        "days_needed", F.datediff("reached_on", "campaign_start")
    )


def compute_regional_coverage(
    vaccinations: DataFrame, location: DataFrame
) -> DataFrame:
    """Compute the fully vaccinated share of the population per region and day.

    Each country's last report is forward-filled so that coverage does not drop on days without a report.
    """
    forward_filled = get_country_series_spec(vaccinations, "date").carried_forward(
        "cumulative_persons_fully_vaccinated"
    )
    daily_totals = filter_known_countries(vaccinations).withColumn(
        "figure", forward_filled
    )
    return (
        with_regions(
            daily_totals.filter(
                F.col("figure").isNotNull() & (F.col("population") > 0)
            ),
            location,
        )
        .groupBy("region", "date")
        .agg(
            *alias_columns(
                countries=F.count("*"),
                fully_vaccinated=F.sum("figure"),
                population=F.sum("population"),
            )
        )
        .withColumn(
            "per_hundred", safe_divide("fully_vaccinated", "population", HUNDRED)
        )
    )


def compute_outcome_correlations(
    vaccinations: DataFrame, case_fact: DataFrame
) -> DataFrame:
    """Correlate three vaccination measures with same-day new cases and new deaths for each country."""
    measures = [
        DOSES_PER_HUNDRED,
        "weekly_persons_vaccinated_per_hundred",
        "weekly_persons_fully_vaccinated_per_hundred",
    ]
    outcomes = ["new_cases_per_million", "new_deaths_per_million"]
    joined = join_daily_tables(
        case_fact, select_vaccination_measures(vaccinations, measures)
    )
    correlations = compute_correlations(
        joined, ["country_code"], {measure: measure for measure in measures}, outcomes
    )
    return correlations.withColumnRenamed("factor", "vaccination_measure")


def aggregate_outcomes_by_dose_level(
    vaccinations: DataFrame, case_fact: DataFrame, location: DataFrame
) -> DataFrame:
    """Aggregate cases, deaths and case fatality rate by region and each country-day's cumulative dose level."""
    daily_cases = filter_known_countries(case_fact).select(
        *COUNTRY_DAY_KEYS, "new_cases", "new_deaths"
    )
    doses = select_vaccination_measures(vaccinations, [DOSES_PER_HUNDRED]).dropna()
    country_totals = (
        asof_join(daily_cases, doses, CASE_SERIES)
        .groupBy(
            "country_code",
            SCHEMES[DOSES_PER_HUNDRED].label(DOSES_PER_HUNDRED).alias("level"),
        )
        .agg(
            *alias_columns(
                days=F.count("*"), cases=total("new_cases"), deaths=total("new_deaths")
            )
        )
    )
    return (
        with_regions(country_totals, location)
        .groupBy("region", "level")
        .agg(
            *alias_columns(
                country_days=F.sum("days"),
                countries=F.count("*"),
                cases=F.sum("cases"),
                deaths=F.sum("deaths"),
            )
        )
        .withColumn("deaths_per_hundred_cases", safe_divide("deaths", "cases", HUNDRED))
    )
