"""File scans with input partitions sized by row count.

Spark splits files by size, and daily series take only a few bytes per row, so a split can hold tens of millions of
rows. A map task for a shuffle with more than 200 partitions buffers all of its output in memory until it spills.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.operators.sizing import estimate_num_partitions
from panelspark.sources.folders import Folder


def read_parquet_sized(folder: Folder, schema: StructType, *names: str) -> DataFrame:
    """Read the named Parquet files or subdirectories with partitions sized by row count. Row groups are never split.

    Rows are counted eagerly from the file footers, unless the default parallelism suffices even at one row per byte.
    """

    def read_files(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).parquet(
            *(f"{folder.path}/{name}" for name in names)
        )

    df = read_files(folder.spark)
    if _fits_default_parallelism(folder.spark, sum(map(folder.size, names))):
        return df
    return scan_with_sized_partitions(folder.spark, read_files, df.count())


def scan_with_sized_partitions(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], num_rows: int
) -> DataFrame:
    """Return the scan built by `read` as a DataFrame in `spark`, with enough partitions for about `num_rows` rows.

    File splits depend on the config of the session that opened the files. A separate session is used so that the
    caller's config and other scans are unaffected.
    """
    if _fits_default_parallelism(spark, num_rows):
        return read(spark)
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", estimate_num_partitions(spark, num_rows)
    )
    # The file open cost also acts as the minimum split size.
    scan_session.conf.set("spark.sql.files.openCostInBytes", 1)
    # A union inherits the session of its left input, which binds the result to the caller's session.
    return read(spark).limit(0).union(read(scan_session))


def _fits_default_parallelism(spark: SparkSession, num_rows: int) -> bool:
    return (
        estimate_num_partitions(spark, num_rows) or 1
    ) <= spark.sparkContext.defaultParallelism
