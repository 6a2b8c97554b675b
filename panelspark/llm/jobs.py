"""Jobs that apply the corpus operators to a directory of `documents`, `labels` or `embeddings` Parquet tables.

Jobs that need a vocabulary read it from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import evaluate_once, alias_columns
from panelspark.llm.language import train_language_model
from panelspark.llm.mixing import Dimension, calibrate_mixture, lexical_topic
from panelspark.llm.near_duplicates import find_duplicate_clusters
from panelspark.llm.neighbours import nearest_neighbours
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import train_quality_model
from panelspark.llm.secrets import RULES, find_secret_spans
from panelspark.llm.token_files import read_token_files, write_token_files
from panelspark.llm.tokenizing import token_count
from panelspark.sources.workspace import materialize, generate_run_path

EOS_TOKEN_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def token_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to seekable token id files, then read back each document's offset, length and checksum."""
    output_dir = target or generate_run_path(spark)
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df,
        output_dir,
        vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    summary_cols = alias_columns(
        n_tokens=(F.length("tokens") / 4).cast("bigint"), ids_crc32=F.crc32("tokens")
    )
    return read_token_files(spark, output_dir, as_binary=True).select(
        "doc_id", "start", *summary_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters_df = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampling rate and draw for a 50% token budget, balanced by source, language and topic."""
    n_tokens = token_count(
        spark, F.col("text"), vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    feature_cols = alias_columns(topic=lexical_topic("text"), n_tokens=n_tokens)
    docs_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", *feature_cols
        )
    )
    dimensions = [Dimension(name, name) for name in ("source", "lang", "topic")]
    return calibrate_mixture(docs_df, dimensions, "n_tokens").draw(docs_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id", *alias_columns(held_out=is_held_out, score=model.score(spark, "text"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is a multiple of `query_step`."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % query_step == 0), k
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, with counts and a digest of the rule-matched spans."""
    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", evaluate_once(found=find_secret_spans("text"))
    )
    rule_kinds = [rule.kind for rule in RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*rule_kinds)), 256),
            spans=format_spans(F.col("found")),
        ),
        (F.size("found") - F.size(filter_spans(*rule_kinds)))
        .cast("bigint")
        .alias("n_entropy"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    packed_df = pack_documents(
        docs_df,
        vocabulary_path(BYTE_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        as_binary=True,
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language classifier with a quarter of the documents held out, then predict every document's language."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = train_language_model(
        docs_df.filter(~is_held_out), vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    predictions_df = docs_df.select(
        "doc_id",
        *alias_columns(held_out=is_held_out, guess=model.identify(spark, "text")),
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        *alias_columns(lang_pred="guess.lang", score="guess.score"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
