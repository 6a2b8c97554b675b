"""Jobs that build, load and export the star schema tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import FIRST_HALF_SEMESTER
from panelspark.operators.checks import column_counts
from panelspark.operators.joins import union_all
from panelspark.panel import open_panel
from panelspark.plans.dimensions import time_dim
from panelspark.plans.facts import CASE_FACT_DECLARATION, select_warehouse_columns
from panelspark.plans.star import YEARLY_REPORT_SQL
from panelspark.refresh import staging
from panelspark.refresh.daily import DailyRefresh, DownloadRefresh
from panelspark.refresh.extracts import CASES_EXTRACT, VACCINATIONS_EXTRACT, Extract
from panelspark.refresh.reconciliation import reconcile
from panelspark.refresh.tasks import Journal, run_steps
from panelspark.sources.database import MAX_CONNECTIONS, JdbcDatabase
from panelspark.sources.feeds import INDICATORS, POPULATION
from panelspark.sources.files import write_csv
from panelspark.sources.target import Target, save
from panelspark.sources.workspace import cached


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    population: str = POPULATION.name,
) -> DataFrame:
    """Run the daily refresh: ingest feeds, rebuild the star schema, publish extracts and return output row counts."""
    refresh = DailyRefresh(data_dir, Target(spark, target), population=population)
    refresh.run()
    return refresh.report().select("stage", "dataset", "row_count")


def resume_refresh(
    spark: SparkSession, data_dir: str, target: str, population: str = POPULATION.name
) -> DataFrame:
    """Resume an interrupted `full_refresh`, skipping completed outputs, and report the attempts made."""
    refresh = DailyRefresh(data_dir, Target(spark, target), population=population)
    refresh.resume()
    return refresh.report()


def refresh_from_downloads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    population: str = POPULATION.name,
) -> DataFrame:
    """Run the pipeline from downloads to extracts, keeping the latest download per key. Return column summaries."""
    refresh = DownloadRefresh(data_dir, Target(spark, target), population=population)
    refresh.run()
    return refresh.column_report()


def load_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite all five warehouse tables directly from the feeds and return non-null counts per column."""
    destination = Target(spark, target)
    _load_all(data_dir, destination)
    return union_all(
        column_counts(destination.warehouse.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in staging.TABLES
    )


def reconcile_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse and reconcile row, case and dose counts with the daily feeds. Fail on a mismatch."""
    destination = Target(spark, target)
    _load_all(data_dir, destination)
    return reconcile_warehouse(spark, data_dir, destination.path)


def reconcile_warehouse(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Reconcile a loaded warehouse's row, case and dose counts with the feeds (read-only). Fail on a mismatch."""
    return reconcile(open_panel(spark, data_dir), Target(spark, target).warehouse)


def query_warehouse(spark: SparkSession, target: str, sql: str) -> DataFrame:
    """Run a SELECT against the target's warehouse tables, referenced by unqualified name."""
    return Target(spark, target).warehouse.sql(sql)


def warehouse_yearly_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Query cases, deaths, doses and stringency by region and year, loading the warehouse first if needed."""
    destination = Target(spark, target)
    if not set(staging.TABLES) <= set(destination.warehouse.table_names()):
        _load_all(data_dir, destination)
    return destination.warehouse.sql(YEARLY_REPORT_SQL)


def copy_warehouse_to_database(
    spark: SparkSession, target: str, url: str, connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Overwrite the five tables in a JDBC database from the target's warehouse and return the loaded row counts."""
    warehouse = Target(spark, target).warehouse
    database = JdbcDatabase(url, connections=connections)
    tables = {name: warehouse.table(name) for name in staging.TABLES}
    for name, df in tables.items():
        database.load(name, df)
    row_counts = {
        name: database.sql(spark, f"SELECT count(*) AS row_count FROM {name}")
        for name in tables
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "row_count")
        for name, df in row_counts.items()
    )


def build_cases_deaths(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the case fact table: cleaned counts, weekly sums and growth, alpha-3 codes, population, per-million rates."""
    return _load_with_csv_copy(
        "cases_deaths", open_panel(spark, data_dir).case_fact, Target(spark, target)
    )


def build_vaccinations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the vaccination table: countries on a shared calendar, with weekly sums, growth and rates per hundred."""
    return _load_with_csv_copy(
        "vaccinations", open_panel(spark, data_dir).vaccinations, Target(spark, target)
    )


def build_government_measures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the policy table, with four indexes per country and date, and quarantine rows with invalid dates."""
    destination = Target(spark, target)
    return _load_with_csv_copy(
        "government_measures",
        staging.screened_policy(open_panel(spark, data_dir), destination),
        destination,
    )


def build_location_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the location dimension: both country codes, the country name and the region hierarchy."""
    return _load_with_csv_copy(
        "location", open_panel(spark, data_dir).location, Target(spark, target)
    )


def build_time_dim(
    spark: SparkSession, target: str, first_half: int = FIRST_HALF_SEMESTER
) -> DataFrame:
    """Load the time dimension for 2019 to 2023, with the week, month, trimester, semester and year of each date."""
    return _load_with_csv_copy(
        "time_table", time_dim(spark, first_half=first_half), Target(spark, target)
    )


def build_population(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the population by economy and year for 2019 to 2023, used as the denominator of all rates."""
    population_df = open_panel(spark, data_dir).population
    write_csv(population_df, Target(spark, target).wrangled("population_data"))
    return population_df


def build_population_from_indicators(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Like `build_population`, but from the long-format indicator extract, staging its raw population rows first."""
    return staging.indicated_population(
        INDICATORS.read(spark, data_dir), Target(spark, target)
    )


def conform_cases_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the case fact table with the relational schema (names, 32-bit counts, key) and quarantine invalid rows."""
    destination = Target(spark, target)
    with cached(
        select_warehouse_columns(open_panel(spark, data_dir).case_fact)
    ) as case_fact_df:
        valid_df, invalid_df = CASE_FACT_DECLARATION.split(case_fact_df)
        save(invalid_df, destination.quarantine("cases_deaths_conformed"))
        return destination.warehouse.load("cases_deaths_conformed", valid_df)


def export_cases_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the case fact table, publish its dashboard CSV extract with a row index, and read the extract back."""
    return _export(
        CASES_EXTRACT, open_panel(spark, data_dir).case_fact, Target(spark, target)
    )


def export_vaccinations_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the vaccination table, publish its dashboard CSV extract, and read the extract back."""
    return _export(
        VACCINATIONS_EXTRACT,
        open_panel(spark, data_dir).vaccinations,
        Target(spark, target),
    )


def _load_all(data_dir: str, target: Target) -> None:
    steps = staging.staging_steps(open_panel(target.spark, data_dir), target)
    run_steps(target.spark, steps, Journal.new(target.journal("load_warehouse")))


def _load_with_csv_copy(name: str, rows: DataFrame, target: Target) -> DataFrame:
    """Overwrite a warehouse table, then rewrite its wrangled CSV copy from the loaded files."""
    loaded_df = target.warehouse.load(name, select_warehouse_columns(rows))
    write_csv(loaded_df, target.wrangled(name))
    return loaded_df


def _export(extract: Extract, rows: DataFrame, target: Target) -> DataFrame:
    target.warehouse.load(extract.table, select_warehouse_columns(rows))
    extract.publish(target)
    return extract.read(target)
