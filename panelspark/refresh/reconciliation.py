"""Reconcile row counts and case and dose totals between the daily feeds and the warehouse."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.functions.places import is_country
from panelspark.functions.text import parse_compact_date
from panelspark.operators.joins import union_all
from panelspark.operators.series import TimeSeriesSpec
from panelspark.operators.sizing import repartition_by_keys, aggregate_groups
from panelspark.panel import Panel
from panelspark.plans.facts import (
    CAMPAIGN_START,
    CASE_SERIES,
    NEW_DOSES,
    PLACE_SERIES,
    POLICY_SERIES,
)
from panelspark.sources.feeds import CASES, POLICY, VACCINATION_TOTALS
from panelspark.sources.warehouse import Warehouse

ITEMS = (
    "received",
    "repeated",
    "not_country",
    "too_early",
    "bad_date",
    "negative",
    "kept",
    "added",
    "loaded",
)


class ImbalanceError(RuntimeError):
    """Raised when a warehouse table's row count or total does not reconcile with its source feed."""


def reconcile(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` and case or dose `total` for each daily `feed` and each `item` in `ITEMS`.

    Each `received` row is classified as the first match among the next six items. The `loaded` row count must equal
    the sum of the `negative`, `kept` and `added` (gap-filled) counts, and the `loaded` total must equal the `kept`
    total. Otherwise, a `ImbalanceError` lists the mismatched tables. Nothing is written, and at most 27 aggregate
    rows are collected to the driver.
    """
    location_rule = F.when(~is_country("location_key").eqNullSafe(True), "not_country")
    rules = [
        (CASES, CASE_SERIES, F.col("new_cases"), F.lit(None)),
        (
            VACCINATION_TOTALS,
            PLACE_SERIES,
            F.col(NEW_DOSES),
            location_rule.when(~_in_campaign(), "too_early"),
        ),
        (
            POLICY,
            POLICY_SERIES,
            F.lit(None).cast("bigint"),
            F.when(parse_compact_date("date").isNull(), "bad_date"),
        ),
    ]
    audit_dfs = [
        _count_added_days(panel).withColumn("feed", F.lit(VACCINATION_TOTALS.name))
    ]
    for feed, series, amount, exclusion_reason in rules:
        received_df = _classify_rows(
            _count_rows_per_key(panel.feed(feed), series, amount), exclusion_reason
        )
        loaded_df = warehouse.table(feed.name).select(F.lit("loaded"), F.lit(1), amount)
        audit_dfs.append(
            received_df.union(loaded_df).withColumn("feed", F.lit(feed.name))
        )

    totals = defaultdict(lambda: (0, 0))
    for row in (
        union_all(audit_dfs)
        .groupBy("feed", "item")
        .agg(total("rows"), total("amount"))
        .collect()
    ):
        totals[row[:2]] = row[2:]

    def is_reconciled(name: str) -> bool:
        expected_rows = sum(
            totals[name, item][0] for item in ("negative", "kept", "added")
        )
        return totals[name, "loaded"] == (expected_rows, totals[name, "kept"][1])

    feed_names = [feed.name for feed, *_ in rules]
    if mismatched_tables := [name for name in feed_names if not is_reconciled(name)]:
        raise ImbalanceError(
            f"rows or totals do not balance in {', '.join(mismatched_tables)}"
        )
    report = [
        (name, item, *totals[name, item]) for name in feed_names for item in ITEMS
    ]
    return audit_dfs[0].sparkSession.createDataFrame(
        report, "feed string, item string, row_count long, total long"
    )


def _in_campaign() -> Column:
    return F.col("date") >= CAMPAIGN_START


def _count_rows_per_key(
    feed_df: DataFrame, series: TimeSeriesSpec, amount: Column
) -> DataFrame:
    """Return the row count (`copies`) and maximum `amount` for each series key and date."""
    agg_exprs = alias_columns(copies=F.count("*"), amount=F.max(amount))
    return aggregate_groups(
        feed_df,
        series.keys,
        lambda df: df.groupBy(*series.keys, series.date).agg(*agg_exprs),
    )


def _classify_rows(deduplicated_df: DataFrame, exclusion_reason: Column) -> DataFrame:
    """Expand each row into three `item` rows: all received copies, the duplicates, and the first copy's status."""
    copies, amount = F.col("copies"), F.col("amount")
    status = F.coalesce(
        exclusion_reason, F.when(amount < 0, "negative").otherwise("kept")
    )
    counts = [
        (F.lit("received"), copies),
        (F.lit("repeated"), copies - 1),
        (status, F.lit(1).cast("bigint")),
    ]
    return deduplicated_df.select(
        stack_rows(
            {"item": item, "rows": n, "amount": amount * n} for item, n in counts
        )
    )


def _count_added_days(panel: Panel) -> DataFrame:
    """Count campaign days with no report across all alpha-3 codes. Unmatched codes are grouped under null."""
    reports_df = panel.feed(VACCINATION_TOTALS).filter(is_country("location_key"))
    code = F.col("location_key").alias("alpha_2")
    dates = F.collect_set("date").alias("dates")
    dates_by_code_df = aggregate_groups(
        reports_df, PLACE_SERIES.keys, lambda df: df.groupBy(code).agg(dates)
    )
    joined_df = dates_by_code_df.join(
        panel.location.hint("shuffle_hash"), "alpha_2", "left"
    )
    exploded_df = joined_df.select("alpha_3", F.explode("dates").alias("date"))
    country_days_df = repartition_by_keys(
        exploded_df, exploded_df.columns, reports_df.count()
    ).distinct()
    campaign_days = F.greatest(
        F.datediff(F.max("date"), F.lit(CAMPAIGN_START)) + 1, F.lit(0)
    )
    missing_days = F.count_distinct(F.struct("alpha_3")) * campaign_days - F.count_if(
        _in_campaign()
    )
    return country_days_df.agg(
        *alias_columns(
            item=F.lit("added"), rows=missing_days, amount=F.lit(0).cast("bigint")
        )
    )
