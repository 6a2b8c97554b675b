"""Jobs that produce data for the dashboard's maps and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.dashboard import Dashboard
from panelspark.functions.columns import alias_columns, stack_rows
from panelspark.jobs.warehouse import export_cases_extract, export_vaccinations_extract
from panelspark.operators.joins import union_all
from panelspark.panel import open_panel
from panelspark.plans import charts, maps
from panelspark.plans.facts import DOSES_PER_HUNDRED
from panelspark.plans.map_classes import CASE_MAPS, DEATH_MAPS, VACCINATION_MAPS
from panelspark.refresh.tasks import side_by_side
from panelspark.sources.feeds import CASES
from panelspark.sources.target import Target, save
from panelspark.sources.workspace import materialize

DEFAULT_MEASURE = "new_cases_per_million"
DEFAULT_NAMES = ("Arvandia", "Belquoré", "Cindrath", "Dovrenmark", "Nauvexia")


def serve_chart(
    spark: SparkSession,
    target: str,
    chart: str,
    measure: str | None = None,
    names: Sequence[str] = DEFAULT_NAMES,
    codes: Sequence[str] = charts.FEATURED_COUNTRIES,
) -> DataFrame:
    """Return one chart's data from a target's published extracts, without reading the feeds or the warehouse.

    `chart` is cases_map, deaths_map, vaccinations_map, names, line, line_frames or impact.
    """
    dashboard = Dashboard(Target(spark, target))
    chart_builders = {
        "cases_map": lambda: dashboard.cases_map(measure),
        "deaths_map": lambda: dashboard.deaths_map(measure),
        "vaccinations_map": lambda: dashboard.vaccinations_map(measure),
        "names": dashboard.names,
        "line": lambda: dashboard.line(names, measure or DEFAULT_MEASURE),
        "line_frames": lambda: dashboard.line_frames(codes, measure or DEFAULT_MEASURE),
        "impact": lambda: dashboard.impact(codes),
    }
    if chart not in chart_builders:
        raise ValueError(
            f"chart must be one of {', '.join(chart_builders)}, got {chart!r}"
        )
    return chart_builders[chart]()


def dashboard_from_extracts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cases_measure: str = DEFAULT_MEASURE,
    deaths_measure: str = "cumulative_deaths_per_million",
    vaccinations_measure: str = DOSES_PER_HUNDRED,
    line_measure: str = "weekly_pct_growth_deaths",
    names: Sequence[str] = DEFAULT_NAMES,
) -> DataFrame:
    """Publish both extracts and build the three maps, line chart and impact panel from them as one DataFrame."""
    out = Target(spark, target)
    exports = (export_cases_extract, export_vaccinations_extract)
    side_by_side(spark, lambda export: export(spark, data_dir, out.path), exports)

    dashboard = Dashboard(out)
    map_frames = {
        "cases_map": dashboard.cases_map(cases_measure),
        "deaths_map": dashboard.deaths_map(deaths_measure),
        "vaccinations_map": dashboard.vaccinations_map(vaccinations_measure),
    }
    default_columns = alias_columns(
        category=F.lit(None).cast("string"), is_padding=F.lit(False)
    )
    line_df = dashboard.line(names, line_measure)
    unpivoted_measures = stack_rows(
        {"measure": F.lit(name), "value": name} for name in charts.IMPACT_MEASURES
    )
    chart_dfs = {
        chart: df.withColumn("date", F.col("frame").cast("date"))
        for chart, df in map_frames.items()
    } | {
        "line": line_df.select(
            "*",
            *alias_columns(measure=F.lit(line_measure), date="date_reported"),
            *default_columns,
        ),
        "impact": dashboard.impact().select("*", unpivoted_measures, *default_columns),
    }
    columns = ["measure", "date", "country_code", "value", "category", "is_padding"]
    return union_all(
        df.select(F.lit(chart).alias("chart"), *columns)
        for chart, df in chart_dfs.items()
    )


def map_frames_cases(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    compat: bool = False,
    measure: str | None = None,
) -> DataFrame:
    """Publish the case extract and bin its values per country and day for one or all three case maps."""
    out = Target(spark, target)
    export_cases_extract(spark, data_dir, out.path)
    return Dashboard(out).cases_map(measure, compat)


def map_frames_deaths(
    spark: SparkSession,
    data_dir: str,
    loaded: str | None = None,
    compat: bool = False,
    measure: str | None = None,
) -> DataFrame:
    """Bin values per country and day for one or all three animated death maps."""
    measures = charts.resolve_measures(measure, DEATH_MAPS)
    deaths_df = open_panel(spark, data_dir, loaded).case_fact.select(
        "date_reported", "country_code", *measures
    )
    # Data rows and padding rows both read these columns, so materialize them unless the fact table is already stored.
    return maps.build_map_frames(
        deaths_df if loaded else materialize(deaths_df),
        "date_reported",
        measures,
        compat,
    )


def map_frames_vaccinations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    compat: bool = False,
    measure: str | None = None,
) -> DataFrame:
    """Publish the vaccination extract and bin its values per country and day for one or both dose maps."""
    out = Target(spark, target)
    export_vaccinations_extract(spark, data_dir, out.path)
    return Dashboard(out).vaccinations_map(measure, compat)


def map_legend_counts(
    spark: SparkSession,
    data_dir: str,
    loaded: str | None = None,
    measure: str = "new_deaths_per_million",
) -> DataFrame:
    """Build the legend for a case or death map, with each bin's order, colour and daily country count."""
    # Cleaned daily counts are never negative, so only the other measures need an underflow bin.
    underflow = not measure.startswith("new_")
    legend_df = maps.build_legends(
        open_panel(spark, data_dir, loaded).case_fact,
        [measure],
        ["date_reported"],
        underflow,
    )
    return legend_df.drop("measure").withColumnRenamed("country_days", "countries")


def map_legends(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Build the legends for all eight maps, with country-day counts per bin to show how well the bin edges fit."""
    panel = open_panel(spark, data_dir, loaded)
    dose_legends = maps.build_legends(
        maps.with_interpolated_totals(panel.vaccinations), VACCINATION_MAPS
    )
    return maps.build_legends(panel.case_fact, CASE_MAPS + DEATH_MAPS).unionByName(
        dose_legends
    )


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    """Compute approximate yearly deciles of the six case and death map measures, for choosing bin edges."""
    return maps.compute_yearly_deciles(
        open_panel(spark, data_dir, loaded).case_fact,
        "date_reported",
        CASE_MAPS + DEATH_MAPS,
    )


def country_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted country names that can be selected in the dashboard."""
    panel = open_panel(spark, data_dir)
    return charts.get_country_names(panel.feed(CASES), panel.location)


def line_chart_series(
    spark: SparkSession,
    data_dir: str,
    loaded: str | None = None,
    names: Sequence[str] = DEFAULT_NAMES,
    measure: str = DEFAULT_MEASURE,
) -> DataFrame:
    """Return one measure's time series for up to five country names, with both axis ranges."""
    panel = open_panel(spark, data_dir, loaded)
    filtered_panel = panel.narrowed(F.col("country").isin(list(names)))
    return charts.build_line_series(
        filtered_panel.case_fact,
        charts.compute_date_axis(panel.case_days),
        names,
        measure,
    )


def line_chart_frames(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded: str | None = None,
    codes: Sequence[str] = charts.FEATURED_COUNTRIES,
    measure: str = DEFAULT_MEASURE,
    stride: int = 1,
) -> DataFrame:
    """Write and summarize the animated line chart's points per frame. The first code determines the frames."""
    filtered_panel = open_panel(spark, data_dir, loaded).narrowed(
        F.col("alpha_3").isin(list(codes))
    )
    points = charts.build_frame_points(
        filtered_panel.case_fact, codes, measure, paced_by=codes[0], stride=stride
    )
    return charts.summarize_frames(
        save(points, Target(spark, target).production("line_chart_points"))
    )


def vaccination_impact_panel(
    spark: SparkSession,
    data_dir: str,
    loaded: str | None = None,
    codes: Sequence[str] = charts.FEATURED_COUNTRIES,
) -> DataFrame:
    """Align the selected countries' new deaths, total doses and new cases by date for the three-panel chart."""
    panel = open_panel(spark, data_dir, loaded)
    filtered_panel = panel.narrowed(F.col("alpha_3").isin(list(codes)))
    return charts.build_impact_panel(
        filtered_panel.case_fact,
        filtered_panel.doses,
        charts.compute_date_axis(panel.case_days),
        codes,
    )
