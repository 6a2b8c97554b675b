"""Read and write JSON document collections and CSV directories, preserving values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelspark.functions.numbers import finite

DOCUMENT_ID = "_id"

# RFC 4180 quoting with no whitespace trimming. An explicit line separator preserves line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Limit file size because gzipped and multiline files are not splittable.
_ROWS_PER_FILE = 1_000_000


def write_documents(df: DataFrame, path: str) -> None:
    """Overwrite a collection with one JSON document per row, including a generated ID and all fields.

    JSON does not support NaN or infinity, so these are written as explicit nulls. The files are gzip-compressed.
    """
    finite_columns = {
        name: finite(name) for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    documents_df = df.withColumns(finite_columns).select(
        F.uuid().alias(DOCUMENT_ID), "*"
    )
    writer = documents_df.write.options(**_FAST_GZIP, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.json(path, mode="overwrite", ignoreNullFields=False)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read a JSON document collection using `schema`. Malformed records raise an error."""
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)


def write_csv(df: DataFrame, path: str, index: str | None = None) -> None:
    """Overwrite `path` with CSV files that include headers. The optional `index` column gets an empty header."""
    output_df = df.withColumnRenamed(index, "") if index else df
    output_df.write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path, "overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, index: str | None = None
) -> DataFrame:
    """Read `write_csv` output. Empty strings become null. Mismatched headers or malformed rows raise an error."""
    csv_schema = StructType(
        [
            StructField("" if field.name == index else field.name, field.dataType)
            for field in schema
        ]
    )
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, csv_schema).toDF(*schema.names)
