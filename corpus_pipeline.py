"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.jobs import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    read_table,
    vocabulary_path,
)
from panelspark.llm.mixing import Dimension, calibrate_mixture, lexical_topic
from panelspark.llm.near_duplicates import drop_near_duplicates
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import train_quality_model
from panelspark.llm.secrets import PLACEHOLDER, redact, find_secret_spans
from panelspark.llm.tokenizing import token_count
from panelspark.sources.workspace import generate_run_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for the redacted documents."""
    redacted = docs.withColumn("text", redact("text", find_secret_spans("text")))
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted.withColumn("n_chars", redacted_length.otherwise(F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing sources, languages and topics towards a uniform distribution."""
    dimensions = [
        Dimension("source", "source"),
        Dimension("lang", "lang"),
        Dimension("topic", lexical_topic("text")),
    ]
    n_tokens = token_count(spark, F.col("text"), vocabulary_path(BYTE_TOKENIZER))
    return calibrate_mixture(docs, dimensions, n_tokens).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments packed into 2,048-token sequences."""
    return pack_documents(docs, vocabulary_path(BYTE_TOKENIZER), EOS_TOKEN_ID)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`. Each stage writes to `<target>/<stage>`, which the next stage reads."""
    output_dir = target or generate_run_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
