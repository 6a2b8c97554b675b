"""Datasets for the dashboard's line charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import days_from_to
from panelspark.operators.joins import scalar_aggregate
from panelspark.operators.ranking import with_row_index
from panelspark.plans.facts import DOSES_PER_HUNDRED, get_country_series_spec
from panelspark.plans.map_classes import CASE_MAPS, DEATH_MAPS
from panelspark.plans.star import COUNTRY_DAY_KEYS, select_vaccination_measures

# The dashboard's default country selection.
FEATURED_COUNTRIES = ("USA", "FRA", "ITA", "DEU", "GBR", "RUS", "BRA", "IND")
MAX_SELECTED_COUNTRIES = 5
LINE_MEASURES = CASE_MAPS + DEATH_MAPS
IMPACT_MEASURES = ("new_deaths_per_million", DOSES_PER_HUNDRED, "new_cases_per_million")


def resolve_measures(measure: str | None, choices: Sequence[str]) -> Sequence[str]:
    """Validate `measure` against `choices` and return it as a list, or return all choices if it is None."""
    if measure is not None and measure not in choices:
        raise ValueError(f"this chart offers {', '.join(choices)}, not {measure!r}")
    return choices if measure is None else [measure]


def get_country_names(cases: DataFrame, location: DataFrame) -> DataFrame:
    """Return the distinct names of the countries in the case feed, with their `position` in code point order."""
    reporting_countries = location.join(
        cases.select(F.col("country_code").alias("alpha_2")).distinct(), "alpha_2"
    )
    return rank_country_names(
        reporting_countries.select(F.col("country").alias("country_name"))
    )


def rank_country_names(df: DataFrame) -> DataFrame:
    """Return each distinct `country_name` with its 1-based `position` in code point order."""
    names = df.select("country_name").distinct()
    return with_row_index(names, ["country_name"], "position", start=1).select(
        "country_name", "position"
    )


def compute_date_axis(cases: DataFrame) -> DataFrame:
    """Return the date range of the case feed or case fact table as a single row of `x_min` and `x_max`."""
    return cases.agg(
        *alias_columns(x_min=F.min("date_reported"), x_max=F.max("date_reported"))
    )


def build_line_series(
    case_fact: DataFrame, axis: DataFrame, country_names: Sequence[str], measure: str
) -> DataFrame:
    """Build the time series of `measure` for every country matching `country_names`, with axis ranges on each row."""
    resolve_measures(measure, LINE_MEASURES)
    if len(set(country_names)) > MAX_SELECTED_COUNTRIES:
        raise ValueError(
            f"a line chart shows at most {MAX_SELECTED_COUNTRIES} names, got {len(set(country_names))}"
        )
    selected = case_fact.filter(F.col("country_name").isin(list(country_names))).select(
        *COUNTRY_DAY_KEYS, *alias_columns(value=measure)
    )
    axis_ranges = alias_columns(
        axis=axis.select(F.struct("x_min", "x_max")).scalar(),
        y_max=scalar_aggregate(selected, F.max("value")),
    )
    return selected.select("*", *axis_ranges).select(
        *selected.columns, "axis.*", "y_max"
    )


def build_frame_points(
    case_fact: DataFrame,
    country_codes: Sequence[str],
    measure: str,
    paced_by: str | None = None,
    stride: int = 1,
) -> DataFrame:
    """Build the points of an animated line chart, where frame k contains each selected country's first k points.

    The frame count is the series length of the `paced_by` country, or of the longest selected series by default.
    The output grows quadratically with the frame count; `stride` keeps every nth frame, counting back from the last.
    """
    resolve_measures(measure, LINE_MEASURES)
    selected = case_fact.filter(F.col("country_code").isin(list(country_codes)))
    reference_rows = (
        case_fact.filter(F.col("country_code") == paced_by) if paced_by else selected
    )
    points = selected.select(
        *COUNTRY_DAY_KEYS,
        *alias_columns(
            value=measure,
            first_frame=F.row_number().over(
                get_country_series_spec(selected, "date_reported").in_order
            ),
            last_frame=scalar_aggregate(
                reference_rows.groupBy("country_code").count(),
                F.max("count").cast("int"),
            ),
        ),
    ).filter(F.col("first_frame") <= F.col("last_frame"))
    # Repartition across all cores first: the input is small, but each point explodes into many rows.
    repartitioned = points.repartition(
        case_fact.sparkSession.sparkContext.defaultParallelism, *COUNTRY_DAY_KEYS
    )
    frame = F.explode(F.sequence("last_frame", "first_frame", F.lit(-stride)))
    return repartitioned.select(frame.alias("frame"), *COUNTRY_DAY_KEYS, "value")


def summarize_frames(points: DataFrame) -> DataFrame:
    """Summarize `build_frame_points` output per frame and country: point count, last point and maximum value."""
    return points.groupBy("frame", "country_code").agg(
        *alias_columns(
            points=F.count("*"),
            last_date=F.max("date_reported"),
            last_value=F.max_by("value", "date_reported"),
            max_value=F.max("value"),
        )
    )


def build_impact_panel(
    case_fact: DataFrame,
    vaccinations: DataFrame,
    axis: DataFrame,
    country_codes: Sequence[str],
) -> DataFrame:
    """Return new death, total dose and new case rates per selected country and axis date, leaving gaps null."""
    date_spine = axis.select(
        F.explode(days_from_to("x_min", "x_max")).alias("date_reported")
    )
    grid = date_spine.withColumn(
        "country_code",
        F.explode(F.lit(sorted(set(country_codes))).cast("array<string>")),
    )
    is_selected = F.col("country_code").isin(list(country_codes))
    return (
        grid.join(case_fact.filter(is_selected), COUNTRY_DAY_KEYS, "left")
        .join(
            select_vaccination_measures(
                vaccinations.filter(is_selected), [DOSES_PER_HUNDRED]
            ),
            COUNTRY_DAY_KEYS,
            "left",
        )
        .select("country_code", F.col("date_reported").alias("date"), *IMPACT_MEASURES)
    )
