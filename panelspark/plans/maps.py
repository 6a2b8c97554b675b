"""Datasets for the dashboard's animated world maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import array_literal, alias_columns, stack_rows
from panelspark.functions.dates import format_iso_date
from panelspark.operators.series import interpolate
from panelspark.operators.sizing import repartition_by_keys
from panelspark.plans.facts import (
    DOSES_PER_HUNDRED,
    get_country_series_spec,
    filter_known_countries,
)
from panelspark.plans.map_classes import SCHEMES, VACCINATION_MAPS
from panelspark.sources.workspace import materialize


def build_map_frames(
    df: DataFrame, date_col: str, measures: Sequence[str], compat: bool = False
) -> DataFrame:
    """Classify each measure for every country and day, and append padding rows.

    An animated map builds its legend from the first frame, so every frame is padded with one empty row for each
    class observed for the measure on any date. For `compat`, see `ClassScheme.label`.
    """
    stacked_measures = stack_rows(
        {
            "measure": F.lit(name),
            "value": name,
            "category": SCHEMES[name].label(name, compat),
        }
        for name in measures
    )
    classified = df.select(
        F.col(date_col).alias("day"),
        "country_code",
        stacked_measures,
        F.lit(False).alias("is_padding"),
    )
    padded = classified.unionByName(
        _build_padding_rows(df, date_col, measures, compat), allowMissingColumns=True
    )
    return padded.select(
        "measure",
        format_iso_date("day").alias("frame"),
        "country_code",
        "value",
        "category",
        "is_padding",
    )


def with_interpolated_totals(vaccinations: DataFrame) -> DataFrame:
    """Return rows for known countries with missing total doses per hundred interpolated to prevent map flicker."""
    return interpolate(
        filter_known_countries(vaccinations),
        get_country_series_spec(vaccinations, "date"),
        [DOSES_PER_HUNDRED],
    )


def build_vaccination_frames(
    vaccinations: DataFrame,
    compat: bool = False,
    measures: Sequence[str] = VACCINATION_MAPS,
) -> DataFrame:
    """Run `build_map_frames` on daily and total doses, interpolating totals once for both data and padding rows."""
    unmatched = vaccinations.filter(F.col("country_code").isNull())
    matched = filter_known_countries(vaccinations)
    repartitioned = repartition_by_keys(
        matched, get_country_series_spec(matched, "date").keys, matched.count()
    )
    interpolated = (
        with_interpolated_totals(repartitioned)
        .unionByName(unmatched)
        .select("date", "country_code", *measures)
    )
    return build_map_frames(materialize(interpolated), "date", measures, compat)


def build_legends(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    underflow: bool = True,
) -> DataFrame:
    """Return every class of each measure with its legend `ordinal`, `colour` and `country_days` count.

    Counts are grouped by `group_cols` in a single pass. `underflow` includes the class below the first bin edge.
    """
    classes = [
        {"measure": measure, "category": label, "ordinal": ordinal, "colour": colour}
        for measure in measures
        for ordinal, (label, colour) in enumerate(
            SCHEMES[measure].legend(underflow).items()
        )
    ]
    legend = array_literal(
        classes, "struct<measure string, category string, ordinal int, colour string>"
    )
    stacked_measures = stack_rows(
        {"measure": F.lit(name), "category": SCHEMES[name].label(name)}
        for name in measures
    )
    class_key = F.struct("measure", "category")
    return (
        filter_known_countries(df)
        .select(*group_cols, stacked_measures)
        .groupBy(*group_cols, "measure", "category")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(class_key, "count"))).alias(
                "counts"
            )
        )
        .select("*", F.inline(legend))
        .withColumn(
            "country_days", F.coalesce(F.try_element_at("counts", class_key), F.lit(0))
        )
        .drop("counts")
    )


def compute_yearly_deciles(
    df: DataFrame, date_col: str, measures: Sequence[str], accuracy: int = 2_500
) -> DataFrame:
    """Approximate the nine deciles per measure and year with a mergeable sketch, as candidate bin edges.

    Each decile is an observed value with a rank error of at most the non-null count divided by `accuracy`.
    """
    probabilities = [decile / 10 for decile in range(1, 10)]
    yearly_stats = df.groupBy(F.year(date_col).alias("year")).agg(
        *(F.count(measure).alias(f"count_{measure}") for measure in measures),
        *(
            F.percentile_approx(measure, probabilities, accuracy).alias(measure)
            for measure in measures
        ),
    )
    stacked_measures = stack_rows(
        {"measure": F.lit(name), "known_values": f"count_{name}", "deciles": name}
        for name in measures
    )
    return (
        yearly_stats.select("year", stacked_measures)
        .select("*", F.posexplode("deciles").alias("offset", "value"))
        .select(
            "measure",
            "year",
            (F.col("offset") + 1).alias("decile"),
            "known_values",
            "value",
        )
    )


def _build_padding_rows(
    df: DataFrame, date_col: str, measures: Sequence[str], compat: bool
) -> DataFrame:
    """Build one row per observed day and class. Output size is bounded by the calendar and the class schemes."""
    labels = (SCHEMES[name].label(name, compat).alias(name) for name in measures)
    combinations = df.select(F.col(date_col).alias("day"), *labels).distinct()
    distinct_values = combinations.agg(
        *(F.collect_set(name).alias(name) for name in combinations.columns)
    )
    return (
        distinct_values.select(
            "day",
            stack_rows(
                {"measure": F.lit(name), "categories": name} for name in measures
            ),
        )
        .withColumn("day", F.explode("day"))
        .select(
            "measure",
            "day",
            *alias_columns(category=F.explode("categories"), is_padding=F.lit(True)),
        )
    )
