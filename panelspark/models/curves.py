"""Similarity search, grouping and clustering of countries by their monthly case curves."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import array_literal, alias_columns
from panelspark.operators.cells import TILE_ROWS
from panelspark.operators.clustering import cluster_points
from panelspark.operators.joins import with_group_aggregates
from panelspark.operators.linkage import linked_components
from panelspark.operators.neighbours import nearest_neighbours
from panelspark.plans.facts import partition_daily_cases_by_code
from panelspark.sources.workspace import materialize


def monthly_curves(cases: DataFrame) -> DataFrame:
    """Return one row per country code (`id`) with a `curve` of case totals for every month in the feed, 0 if missing."""
    month = F.unix_date(F.trunc("date_reported", "month")).alias("month")
    months = sorted(
        epoch_day for (epoch_day,) in cases.select(month).distinct().collect()
    )
    monthly_cases = (
        partition_daily_cases_by_code(cases)
        .groupBy(F.col("country_code").alias("id"), month)
        .agg(total("new_cases").alias("cases"))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias(
                "by_month"
            )
        )
    )
    curve = F.transform(
        array_literal(months, "int"),
        lambda key: F.coalesce(F.col("by_month")[key], F.lit(0)),
    )
    return monthly_cases.select("id", curve.alias("curve"))


def find_similar_countries(cases: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's `k` approximate nearest neighbours, ranked by the correlation of their case curves."""
    neighbours = nearest_neighbours(_standardize_curves(monthly_curves(cases)), k)
    return neighbours.select(
        F.col("id").alias("country_code"),
        "rank",
        *alias_columns(neighbour_code="neighbour"),
        "similarity"
    )


def find_synchronous_groups(
    cases: DataFrame,
    location: DataFrame,
    threshold: float = 0.9,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find connected components per sub-region, linking countries whose curve correlation is at least `threshold`.

    Each group is identified by its smallest country code. An unlinked country forms a singleton group.
    """
    sub_regions = location.select(
        *alias_columns(id="alpha_2", group="sub_region")
    ).dropna()
    curves = materialize(monthly_curves(cases).join(sub_regions, "id"))
    components = linked_components(_standardize_curves(curves), threshold, tile_rows)
    members = curves.join(components, "id", "left").select(
        *alias_columns(
            country_code="id",
            sub_region="group",
            component=F.coalesce("component", "id"),
        )
    )
    aggregates = alias_columns(
        group_code=F.min("country_code"), group_size=F.count("*")
    )
    grouped = with_group_aggregates(
        materialize(members), ["component"], *aggregates, spread_by="country_code"
    )
    return grouped.drop("component")


def cluster_curve_shapes(cases: DataFrame, k: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Cluster curves by each month's share of total cases. Return the country assignments and the centroids."""
    curves = monthly_curves(cases).filter(F.array_max("curve") > 0)
    totals = curves.withColumn("total_cases", _array_sum(F.col("curve"), "bigint"))
    shares = F.transform("curve", lambda count: count / F.col("total_cases")).alias(
        "vector"
    )
    clustered, centroids = cluster_points(totals.select("id", "total_cases", shares), k)
    return (
        clustered.select(
            F.col("id").alias("country_code"), "cluster", "total_cases", "distance"
        ),
        centroids,
    )


def _standardize_curves(curves: DataFrame) -> DataFrame:
    """Drop constant curves and add a mean-centred unit `vector`, so that dot products equal Pearson correlations."""
    return (
        curves.filter(F.array_min("curve") < F.array_max("curve"))
        .withColumn("mean", _array_sum(F.col("curve"), "double") / F.size("curve"))
        .withColumn(
            "centred", F.transform("curve", lambda count: count - F.col("mean"))
        )
        .withColumn(
            "length",
            F.sqrt(
                _array_sum(
                    F.transform("centred", lambda value: value * value), "double"
                )
            ),
        )
        .select(
            *curves.columns,
            F.transform("centred", lambda value: value / F.col("length")).alias(
                "vector"
            )
        )
    )


def _array_sum(values: Column, data_type: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
