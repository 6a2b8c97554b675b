"""Vaccination metrics for all reporting places: countries, provinces and districts.

The feed can be heavily skewed towards one country. Windows are therefore partitioned by place, and per-country
computations are either also partitioned by day or use map-side aggregation.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.aggregates import (
    first_date_where,
    latest_non_null_value,
    total,
)
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.functions.numbers import non_negative, pct_growth, safe_divide
from panelspark.functions.places import country_key, depth, is_subdivision, parent_key
from panelspark.operators.joins import join_null_safe, with_group_aggregates
from panelspark.operators.quantiles import (
    cumulative_counts,
    median_summary,
    percentile_of_counts,
)
from panelspark.operators.ranking import top_k
from panelspark.operators.series import fill_missing_dates, interpolate, rolling_sum
from panelspark.operators.sizing import repartition_by_keys, compute_group_sizes
from panelspark.plans.facts import (
    CAMPAIGN_END,
    CAMPAIGN_START,
    NEW_DOSES,
    PLACE_SERIES,
    TOTAL_DOSES,
)
from panelspark.sources.feeds import VACCINATION_MEASURES, VACCINE_PRODUCTS
from panelspark.sources.workspace import materialize

# 2**15 HyperLogLog registers give a standard error below 0.5%. Small sets are stored exactly and use less space.
_SKETCH_BITS = 15


def interpolate_totals(
    vaccinations: DataFrame,
    start: datetime.date = CAMPAIGN_START,
    end: datetime.date = CAMPAIGN_END,
) -> DataFrame:
    """Fill missing campaign dates for each place and interpolate gaps in its three cumulative measures."""
    cumulative_columns = [f"cumulative_{measure}" for measure in VACCINATION_MEASURES]
    date_bounds = F.lit(start), F.lit(end)
    reports = PLACE_SERIES.gather_to_fill(
        vaccinations.select("location_key", "date", *cumulative_columns), *date_bounds
    )
    return interpolate(
        fill_missing_dates(reports, PLACE_SERIES, *date_bounds),
        PLACE_SERIES,
        cumulative_columns,
    )


def compare_child_and_parent_totals(vaccinations: DataFrame) -> DataFrame:
    """Compare each parent place's cumulative doses with the sum over its children, per day.

    Each report is emitted under both its parent's key and its own, so a single aggregation replaces a self-join.
    """
    non_null_reports = vaccinations.filter(F.col(TOTAL_DOSES).isNotNull())
    deduplicated = PLACE_SERIES.drop_copies(non_null_reports)
    child_row = {"parent_key": parent_key("location_key"), "is_child": F.lit(True)}
    parent_row = {"parent_key": "location_key", "is_child": F.lit(False)}
    is_child = F.col("is_child")
    doses = F.col(TOTAL_DOSES)
    stacked = deduplicated.select(
        "date", doses, stack_rows([child_row, parent_row])
    ).filter(F.col("parent_key").isNotNull())
    return (
        repartition_by_keys(
            stacked, ["parent_key", "date"], 2 * non_null_reports.count()
        )
        .groupBy("parent_key", "date")
        .agg(
            F.count_if(is_child).alias("children"),
            *alias_columns(
                child_doses=F.sum(F.when(is_child, doses)),
                parent_doses=F.max(F.when(~is_child, doses)),
            ),
        )
        .filter(F.col("children") > 0)
        .withColumn("difference", F.col("parent_doses") - F.col("child_doses"))
    )


def compute_subdivision_growth(vaccinations: DataFrame) -> DataFrame:
    """Compute each subdivision's doses over seven calendar days, weekly growth, and share by country and depth."""
    doses = non_negative(NEW_DOSES)
    current_week_doses = rolling_sum(doses, PLACE_SERIES.days(1 - DAYS_PER_WEEK, 0))
    previous_week_doses = rolling_sum(
        doses, PLACE_SERIES.days(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    weekly_totals = _get_subdivision_daily_doses(vaccinations).select(
        "location_key",
        "date",
        "reporting_country",
        *alias_columns(
            depth=depth("location_key"),
            weekly_doses=current_week_doses,
            week_before=previous_week_doses,
        ),
    )
    group_cols = ["reporting_country", "depth", "date"]
    group_total = F.sum("weekly_doses").alias("peers")
    # Compute group sizes from the feed, which contains every row of `weekly_totals` and is cheaper to count.
    reports = vaccinations.filter(is_subdivision("location_key")).withColumn(
        "depth", depth("location_key")
    )
    group_sizes = compute_group_sizes(reports, group_cols)
    with_group_totals = with_group_aggregates(
        weekly_totals,
        group_cols,
        group_total,
        spread_by="location_key",
        sizes=group_sizes,
    )
    return with_group_totals.withColumns(
        {
            "weekly_pct_growth": pct_growth("weekly_doses", "week_before"),
            "share_of_country": safe_divide("weekly_doses", "peers"),
        }
    ).drop("week_before", "peers")


def find_peak_dose_days(vaccinations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` subdivision-days by doses per country and depth, with the group's median daily doses."""
    group_cols = ["reporting_country", "depth"]
    valid_reports = vaccinations.filter(
        F.col("reporting_country").isNotNull() & (F.col(NEW_DOSES) >= 0)
    )
    daily_doses = _get_subdivision_daily_doses(valid_reports).withColumns(
        {"depth": depth("location_key"), "doses": F.col(NEW_DOSES)}
    )
    peak_days = top_k(
        daily_doses, group_cols, [F.desc("doses"), "date", "location_key"], k
    )
    # A regular equi-join would add null filters to only some plan branches, preventing reuse of the feed's shuffle.
    return join_null_safe(
        peak_days,
        median_summary(daily_doses, group_cols, "doses", spread_by="location_key"),
        group_cols,
    ).select(
        *group_cols,
        "rank",
        "location_key",
        "date",
        "doses",
        F.col("median").alias("median_doses"),
    )


def compute_rollout_lag(vaccinations: DataFrame) -> DataFrame:
    """Find when each subdivision reached half its final vaccinated count, and the lag in days.

    The lag is relative to the median date among subdivisions of the same country and depth.
    """
    persons = F.col("cumulative_persons_vaccinated")
    final_persons = F.col("final_persons")
    group_cols = ["country_key", "depth"]
    halfway_dates = materialize(
        PLACE_SERIES.gather(
            vaccinations.filter(is_subdivision("location_key") & persons.isNotNull())
        )
        .withColumn(
            "final_persons",
            latest_non_null_value(persons, "date").over(PLACE_SERIES.whole),
        )
        .filter(final_persons > 0)
        .groupBy("location_key", final_persons)
        .agg(
            first_date_where(
                persons >= final_persons - F.shiftright(final_persons, 1), "date"
            ).alias("halfway_on")
        )
        .withColumns(
            {"country_key": country_key("location_key"), "depth": depth("location_key")}
        )
    )
    # Compute the lag per distinct date. Including the date in the join key reduces skew from large countries.
    median_date = percentile_of_counts("halfway_on", 50).over(
        Window.partitionBy(*group_cols)
    )
    lags = cumulative_counts(halfway_dates, group_cols, "halfway_on").withColumn(
        "lag_days", F.datediff("halfway_on", median_date)
    )
    return halfway_dates.join(lags, [*group_cols, "halfway_on"]).select(
        "location_key", *group_cols, final_persons, "halfway_on", "lag_days"
    )


def compute_product_mix(vaccinations: DataFrame) -> DataFrame:
    """Compute monthly doses per place and vaccine product, with each product's share of the monthly total."""
    doses_by_product = {
        product: non_negative(f"new_doses_product_{product}")
        for product in VACCINE_PRODUCTS
    }
    monthly_totals = (
        PLACE_SERIES.gather_identified(
            vaccinations.filter(F.coalesce(*doses_by_product.values()).isNotNull())
        )
        .groupBy("location_key", F.trunc("date", "month").alias("month_start"))
        .agg(
            *(
                F.count(doses).cast("int").alias(f"days_{product}")
                for product, doses in doses_by_product.items()
            ),
            *(
                total(doses).alias(f"doses_{product}")
                for product, doses in doses_by_product.items()
            ),
        )
    )
    total_doses = sum(F.col(f"doses_{product}") for product in doses_by_product)
    stacked_products = stack_rows(
        {
            "product": F.lit(name),
            "days": f"days_{name}",
            "doses": f"doses_{name}",
            "all": total_doses,
        }
        for name in doses_by_product
    )
    reported_products = monthly_totals.select(
        "location_key", "month_start", stacked_products
    ).filter(F.col("days") > 0)
    return reported_products.withColumn("share", safe_divide("doses", "all")).drop(
        "all"
    )


def approx_count_reporting_places(vaccinations: DataFrame) -> DataFrame:
    """Estimate the number of distinct places reporting cumulative doses per country and month.

    A null in either grouping column means "all". HyperLogLog sketches are built once at the finest grain and
    merged for the coarser cube levels.
    """
    group_cols = ["reporting_country", "month_start"]
    # Hash the key first: sketches ignore empty strings, which are valid keys here.
    sketch = F.hll_sketch_agg(F.xxhash64("location_key"), _SKETCH_BITS)
    has_keys = (
        F.col("reporting_country").isNotNull() & F.col("location_key").isNotNull()
    )
    return (
        vaccinations.filter(has_keys & F.col(TOTAL_DOSES).isNotNull())
        .groupBy("reporting_country", F.trunc("date", "month").alias("month_start"))
        .agg(sketch.alias("sketch"))
        .cube(*group_cols)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("places"))
    )


def _get_subdivision_daily_doses(vaccinations: DataFrame) -> DataFrame:
    """Return daily doses for provinces and districts, deduplicated to one row per place and day."""
    subdivision_rows = vaccinations.filter(is_subdivision("location_key"))
    return PLACE_SERIES.gather(
        subdivision_rows.select("location_key", "date", "reporting_country", NEW_DOSES)
    )
