"""Directory layout for job output."""

import re
import zlib

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import ColumnOrName
from panelspark.sources.folders import Folder
from panelspark.sources.tables import StoredTable
from panelspark.sources.warehouse import Warehouse
from panelspark.sources.workspace import generate_run_path


class Target:
    """A job output directory. Defaults to a new path under the shared directory.

    The warehouse is registered in the catalog as `database`, which defaults to `panel_<basename>_<path checksum>`.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.path = (path or generate_run_path(spark)).rstrip("/")
        uri = Folder(spark, self.path).uri
        basename = re.sub("[^a-z0-9]", "_", uri.rsplit("/", 1)[-1].lower())
        database = database or f"panel_{basename}_{zlib.crc32(uri.encode()):08x}"
        self.warehouse = Warehouse(spark, f"{self.path}/warehouse", database)

    def feed(self, name: str) -> str:
        """Return the path of a feed built from downloads. Other jobs can use its parent as their data directory."""
        return f"{self.path}/feeds/{name}.parquet"

    def raw(self, name: str) -> str:
        """Return the landing path of a raw JSON document collection."""
        return f"{self.path}/raw/{name}"

    def staged(self, name: str) -> str:
        """Return the path of a raw collection's CSV copy."""
        return f"{self.path}/staged/{name}"

    def wrangled(self, name: str) -> str:
        """Return the path of a cleaned table's CSV copy."""
        return f"{self.path}/wrangled/{name}"

    def production(self, name: str) -> str:
        """Return the path of a dataset published for the dashboard."""
        return f"{self.path}/production/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for quarantined rows and their rejection reasons."""
        return f"{self.path}/quarantine/{name}"

    def report(self, name: str) -> str:
        """Return the path of a run report, such as a download audit log or model evaluation metrics."""
        return f"{self.path}/reports/{name}"

    def model(self, name: str) -> str:
        """Return the path of a trained model."""
        return f"{self.path}/models/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.path}/checkpoints/{name}"

    def journal(self, name: str) -> Folder:
        """Return the directory that records a job's task results."""
        return Folder(self.spark, f"{self.path}/journal/{name}")

    def table(
        self, name: str, date: ColumnOrName | None = None, period: str = "year"
    ) -> StoredTable:
        """Return a table maintained by incremental merges, partitioned by `period` if `date` is given."""
        return StoredTable(self.spark, f"{self.path}/tables/{name}", date, period)


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
