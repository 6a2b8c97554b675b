"""Corrections, late-arriving records and withdrawals in the case feed.

The originally published row and each of its updates are versions of one country-day. The latest publication time
takes precedence, with ties broken by the highest update ID. Both are null for an original row, so any update
supersedes it.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.operators.quantiles import cumulative_counts, percentile_of_counts
from panelspark.operators.ranking import with_row_number_and_lead
from panelspark.operators.sizing import repartition_by_keys, aggregate_groups
from panelspark.operators.skew import build_hot_key_filter
from panelspark.operators.versions import get_latest_versions
from panelspark.plans.facts import CASE_SERIES
from panelspark.plans.star import COUNTRY_DAY_KEYS, join_daily_tables
from panelspark.sources.feeds import CASE_COUNTS, CASE_MEASURES

MAX_VERSIONS_PER_WINDOW = 10_000

_VERSION_ORDER = ["published_at", "update_id"]


def to_initial_versions(cases: DataFrame) -> DataFrame:
    """Add default version columns to the case feed so that it matches the update schema."""
    null_version_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "published_at": F.lit(None).cast("timestamp_ntz"),
    }
    return cases.withColumns({**null_version_columns, "withdrawn": F.lit(False)})


def newest(versions: DataFrame) -> DataFrame:
    """Return each country-day's latest version. Withdrawals remain as tombstones so older updates cannot undo them."""
    return get_latest_versions(versions, COUNTRY_DAY_KEYS, _VERSION_ORDER)


def newest_of_stored(versions: DataFrame) -> DataFrame:
    """Return the latest versions using bounded partition sizes. Intended for tables whose keys are cheap to count."""
    return aggregate_groups(versions, COUNTRY_DAY_KEYS, newest)


def newest_of_few(versions: DataFrame, rows: int | None = None) -> DataFrame:
    """Return the latest versions, partitioned by country code. Intended for tables with few versions per country-day.

    Triggers a count unless an estimated row count is passed as `rows`.
    """
    partitioned = repartition_by_keys(
        versions, CASE_SERIES.keys, versions.count() if rows is None else rows
    )
    return CASE_SERIES.first_of_each_day(
        partitioned, *(F.desc_nulls_last(name) for name in _VERSION_ORDER)
    )


def filter_active_versions(latest_versions: DataFrame) -> DataFrame:
    """Filter out withdrawn versions and drop the `withdrawn` flag."""
    return latest_versions.filter(~F.col("withdrawn")).drop("withdrawn")


def apply_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all `updates` to the case feed and return the result partitioned by country code."""
    return merge_latest_updates(
        CASE_SERIES.without_floods(cases), newest_of_stored(updates)
    )


def merge_latest_updates(
    cases: DataFrame, latest_updates: DataFrame, rows: int | None = None
) -> DataFrame:
    """Merge updates like `apply_updates`, given no heavily duplicated keys in `cases` and only the latest update per key."""
    return filter_active_versions(
        newest_of_few(to_initial_versions(cases).unionByName(latest_updates), rows)
    )


def compute_changes(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the country-days that `updates` add, remove or restate, with their counts before and after.

    Only updated keys can differ, so the latest updates are joined to the feed without building a revised copy.
    """
    before = CASE_SERIES.drop_copies(cases).select(
        *COUNTRY_DAY_KEYS, F.struct(*CASE_COUNTS).alias("before")
    )
    latest_updates = newest_of_stored(
        updates.select(*COUNTRY_DAY_KEYS, *_VERSION_ORDER, "withdrawn", *CASE_COUNTS)
    )
    after = latest_updates.select(
        *COUNTRY_DAY_KEYS,
        F.when(~F.col("withdrawn"), F.struct(*CASE_COUNTS)).alias("after"),
    )
    change_type = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .otherwise("restated")
    )
    counts = (
        F.col(side)[count].alias(f"{side}_{count}")
        for side in ("before", "after")
        for count in CASE_COUNTS
    )
    changed = join_daily_tables(after, before, "left").filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    )
    return changed.select(*COUNTRY_DAY_KEYS, change_type.alias("change"), *counts)


def build_version_history(
    cases: DataFrame, updates: DataFrame, max_window_rows: int = MAX_VERSIONS_PER_WINDOW
) -> DataFrame:
    """Build an SCD Type 2 history per country-day, with each numbered version valid until the next is published.

    The number of updates per key is unbounded, so the versions of hot keys are numbered in chunks.
    """
    payload = ["withdrawn", "new_cases", "new_deaths"]
    versions = to_initial_versions(
        cases.filter(F.col("country_code").isNotNull())
    ).unionByName(updates)
    deduplicated = versions.select(
        *COUNTRY_DAY_KEYS, *_VERSION_ORDER, *payload
    ).distinct()
    is_hot_key = build_hot_key_filter(updates, COUNTRY_DAY_KEYS, max_window_rows)
    return with_row_number_and_lead(
        deduplicated, COUNTRY_DAY_KEYS, _VERSION_ORDER, "published_at", is_hot_key
    ).select(
        *COUNTRY_DAY_KEYS,
        F.col("position").cast("int").alias("version"),
        *alias_columns(
            update_id="update_id", valid_from="published_at", valid_to="following"
        ),
        *payload,
    )


def get_snapshot_as_of(versions: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the rows from `build_version_history` that were active at `as_of`, a naive datetime in UTC.

    Original rows have no publication time, so they are treated as valid from the start of their report date.
    """
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_published = (
        F.coalesce("valid_from", F.col("date_reported").cast("timestamp_ntz"))
        <= as_of_ts
    )
    is_unexpired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return filter_active_versions(versions.filter(is_published & is_unexpired))


def compute_monthly_impact(versions: DataFrame) -> DataFrame:
    """Compute the net change in cases and deaths caused by updates, per country and publication month.

    `versions` is the output of `build_version_history`. Each version's counts are added at `valid_from` and
    subtracted at `valid_to`, which avoids pairing it with its predecessor.
    """
    events = stack_rows(
        [
            {"moment": "valid_from", "sign": F.lit(1)},
            {"moment": "valid_to", "sign": F.lit(-1)},
        ]
    )
    weight = F.when(~F.col("withdrawn"), F.col("sign"))
    net_changes = (
        total(weight * F.col(f"new_{measure}")).alias(f"net_{measure}")
        for measure in CASE_MEASURES
    )
    return (
        versions.select("*", events)
        .filter(F.col("moment").isNotNull())
        .groupBy(
            "country_code", F.trunc(F.to_date("moment"), "month").alias("month_start")
        )
        .agg(F.count_if(F.col("sign") > 0).alias("updates"), *net_changes)
    )


def compute_publication_delays(updates: DataFrame) -> DataFrame:
    """Compute per-country statistics on the delay in days between the report date and an update's publication.

    Delays are whole days, so their histogram is small even for the most updated country and gives exact percentiles.
    """
    delay = F.datediff(F.to_date("published_at"), "date_reported").alias("delay")
    deduplicated = updates.select("update_id", "country_code", delay).distinct()
    statistics = {
        "mean_delay": F.sum(F.col("delay") * F.col("rows")) / F.sum("rows"),
        "median_delay": percentile_of_counts("delay", 50),
        "p95_delay": percentile_of_counts("delay", 95),
        "max_delay": F.max("delay"),
    }
    histogram = cumulative_counts(deduplicated, ["country_code"], "delay")
    country_stats = histogram.groupBy("country_code").agg(
        *alias_columns(updates=F.sum("rows"), **statistics)
    )
    revised_days = updates.groupBy("country_code").agg(
        F.count_distinct("date_reported").alias("revised_days")
    )
    return country_stats.join(revised_days, "country_code").select(
        "country_code", "updates", "revised_days", *statistics
    )
