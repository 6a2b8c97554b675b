"""Export warehouse tables to a relational database such as PostgreSQL, for tools that cannot read Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MAX_CONNECTIONS = 8

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed through a JDBC `url`. The JDBC driver must be on Spark's classpath.

    `options`, such as `user` and `password`, are passed to Spark's JDBC data source. `connections` limits the
    number of concurrent writers, regardless of cluster parallelism.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def load(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Each task commits independently, so readers may see a partially loaded table."""
        default_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(_JDBC_BATCH_SIZE),
        }
        df.write.jdbc(self.url, name, "overwrite", {**default_options, **self.options})

    def sql(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database. The result is fetched over one connection, so it should be small."""
        default_options = {"fetchsize": str(_JDBC_BATCH_SIZE)}
        return spark.read.jdbc(
            self.url,
            f"({query}) answer",
            properties={**default_options, **self.options},
        )
