"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "12345 !!!",
    "Ça va?  Très   bien.\r\nΟΔΟΣ. İstanbul, don't… <|endoftext|> end ",
    "😀 e\u0301 \u0301x \u00a0 中文。没有空格\u3000 \x00\x1f \ufeffz.",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "range",
    "block",
    "hash",
    "position",
    "levels",
    "rate",
    "class_id",
    "id",
    "place",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it needs no Python worker."""
    empty_table = (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .toArrow()
    )
    records = [dict(zip(empty_table.column_names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, empty_table.schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus extra columns whose names collide with internal ones."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_words(
    seed: int, num_words: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_prose(
    seed: int, num_sentences: int, letters: str = "abcdefghijklmnop"
) -> str:
    lengths = random.Random(seed).choices(range(3, 14), k=num_sentences)
    return " ".join(
        " ".join(generate_words(seed * 10_000 + i, n, letters)).capitalize() + "."
        for i, n in enumerate(lengths)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
