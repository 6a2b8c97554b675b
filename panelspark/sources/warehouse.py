"""Warehouse tables, registered in the Spark catalog for SQL access."""

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.folders import Folder
from panelspark.sources.tables import StoredTable

# Tables partitioned by year, mapped to their date columns.
DAILY_TABLES = {
    "cases_deaths": "date_reported",
    "vaccinations": "date",
    "government_measures": "date",
}


class Warehouse:
    """A directory of tables, registered in the session catalog as external tables in a single database.

    Each file in a daily table covers one year, so date filters can skip other years using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str, database: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.database = database

    def load(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema and return it. A failed load leaves the previous version intact."""
        self._claim_database()
        date_column = DAILY_TABLES.get(name)
        self._stored(
            name, date_column if date_column in df.columns else None
        ).replace_in_place(df)
        self._register(name)
        return self.table(name)

    def table(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of a table, regardless of which process loaded it.

        For daily tables, `years` prunes all other partitions before file listing.
        """
        return self._stored(name).read(
            None if years is None else [f"{year:04d}-01-01" for year in years]
        )

    def table_names(self) -> list[str]:
        """Return the names of all loaded tables."""
        return [name for name in self._folder.names("") if self._stored(name).exists()]

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a query with unqualified table names, binding `:name` markers from `parameters`."""
        names = self.table_names()
        if not names:
            raise FileNotFoundError(
                f"no table has been loaded into {self._folder.path}"
            )
        self._claim_database()
        for name in names:
            self._register(name)
        ctes = ", ".join(
            f"`{name}` AS (TABLE {self._qualified(name)})" for name in names
        )
        return self._spark.sql(
            f"WITH {ctes} ({query.strip().rstrip(';')}\n)", dict(parameters or {})
        )

    def _claim_database(self) -> None:
        """Create the database if needed. Raise `ValueError` if it already exists at a different location."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{at}}",
            at=self._folder.uri,
        )
        location = unquote(
            self._spark.catalog.getDatabase(f"`{self.database}`").locationUri
        )
        if Folder(self._spark, location).uri != self._folder.uri:
            raise ValueError(
                f"the database {self.database} belongs to {location}, not to {self._folder.uri}"
            )

    def _register(self, name: str) -> None:
        """Register the table's current location in the catalog. It is external, so dropping it deletes no files."""
        spark = self._spark
        stored_table = self._stored(name)
        qualified_name = self._qualified(name)
        schema = stored_table.schema()
        location = stored_table.location()
        if (
            spark.catalog.tableExists(qualified_name)
            and spark.table(qualified_name).schema == schema.toNullable()
        ):
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {{at}}", at=location)
            return
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name, location, "parquet", schema, recursiveFileLookup="true"
        )

    def _stored(self, name: str, date_column: str | None = None) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder.path}/{name}", date_column)

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
