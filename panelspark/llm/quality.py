"""A quality classifier: a linear SVM on n-gram indicators scaled by Naive Bayes ratios (Wang and Manning, 2012).

Features are word n-grams and longer word-shape n-grams. A shape encodes case, digits, punctuation and whether the
word repeats the previous one, but not its letters, so it generalises to unseen vocabulary.
"""

import math
import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, alias_columns
from panelspark.llm.batches import (
    Words,
    encode_utf8,
    hash_strings,
    ngram_hashes,
    lengths_to_offsets,
    iter_text_slices,
    value_counts,
)
from panelspark.llm.partitioning import join_lookup_table
from panelspark.sources.workspace import materialize

FEATURE_BITS = 20
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 4, 6)

_N_FEATURES = 1 << FEATURE_BITS
_ENTRIES_PER_SHARD = 4 << 20


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a `bias` and one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray = field(repr=False)
    bias: float

    def score(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Score the full text from 0 to 1, where 0.5 is the decision boundary. Null is treated as empty."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        def compute_margins(texts: pa.Array) -> np.ndarray:
            text_indices, features = _ngram_indicators(texts)
            return (
                np.bincount(text_indices, broadcast_weights.value[features], len(texts))
                + bias
            )

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    1
                    + np.tanh(
                        np.concatenate(
                            [
                                compute_margins(chunk)
                                for chunk in iter_text_slices(texts)
                            ]
                        )
                    )
                )
                / 2
            )

        return quality_score(text)

    def keep(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows scoring at least `min_score`, unchanged and including duplicates."""
        return docs.filter(self.score(docs.sparkSession, text_col) >= min_score)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 20_000,
    cost: float = 0.1,
    smoothing: float = 1.0,
    min_count: int = 3,
) -> QualityModel:
    """Train on documents labelled 0 or 1, sampling at most `max_examples` ids by hash.

    N-grams are counted per class in Spark; those in fewer than `min_count` examples get zero weight. The examples are
    then hash-partitioned into shards of bounded size. Each shard is fitted by dual coordinate descent, with `cost` as
    the hinge-loss penalty (the SVM's C parameter), and the resulting weights are averaged.

    Null ids, null labels and ids with conflicting labels are dropped. Null text is treated as empty, and examples are
    deduplicated. Other columns are ignored. With no examples every score is 0.5; with one class it is always predicted.
    """
    label = F.col(label_col).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(F.col(id_col).alias("id"))
    labels_by_id = (
        labels_by_id.agg(
            *alias_columns(label=F.min(label), agreed=F.min(label) == F.max(label))
        )
        .filter("agreed")
        .dropna()
    )
    sampled_labels = materialize(
        labels_by_id.orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
        .select("id", "label")
    )
    texts = join_lookup_table(
        docs.select(*alias_columns(id=id_col, text=text_col)),
        sampled_labels,
        "id",
        spread_by="id",
    ).dropna(subset="label")
    examples = materialize(
        texts.select(
            "id", "label", _extract_features("text").alias("features")
        ).distinct()
    )

    n_examples, n_positive, n_entries = examples.agg(
        F.count("*"), F.sum("label"), F.sum(F.size("features"))
    ).first()
    if n_positive in (None, 0, n_examples):
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32),
            0.0 if n_positive is None else 1.0 if n_positive else -1.0,
        )
    ratios = _compute_log_count_ratios(
        examples, n_positive, n_examples - n_positive, smoothing, min_count
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        features = shard["features"].combine_chunks()
        rows = np.split(
            features.flatten().to_numpy(),
            lengths_to_offsets(features.value_lengths().to_numpy())[1:-1],
        )
        targets = 2.0 * shard["label"].to_numpy() - 1
        weights = dual_coordinate_descent(
            rows, targets, broadcast_ratios.value, cost
        ) * (len(rows) / n_examples)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    shards = examples.withColumn(
        "shard",
        F.pmod(F.hash("id"), F.lit(math.ceil((n_entries + 1) / _ENTRIES_PER_SHARD))),
    )
    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "feature long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(_N_FEATURES + 1, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights[:-1] * ratios, float(weights[-1]))


def dual_coordinate_descent(
    rows: list[np.ndarray],
    targets: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit an L2-regularised hinge-loss SVM (Hsieh et al., 2008) and return its weights, with the bias last.

    Each row lists an example's feature indices, and feature `j` has value `scales[j]`. Each step optimises one dual
    variable. Passes iterate over the active set until a full pass finds no projected gradient above `tolerance`.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    values = [scales[row].astype(np.float64) for row in rows]
    hessian_diag = [value @ value + 1 for value in values]
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(rows))
    active = all_indices
    while True:
        max_gradient = 0.0
        for index in rng.permutation(active):
            row, value, target, dual = (
                rows[index],
                values[index],
                targets[index],
                duals[index],
            )
            gradient = target * (weights[row] @ value + bias) - 1
            duals[index] = min(max(dual - gradient / hessian_diag[index], 0.0), cost)
            if step := (duals[index] - dual) * target:
                weights[row] += step * value
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance and active is all_indices:
            return np.append(weights, bias)
        active = (
            all_indices
            if max_gradient <= tolerance
            else np.flatnonzero((duals > 0) & (duals < cost))
        )


def _compute_log_count_ratios(
    examples: DataFrame,
    n_positive: int,
    n_negative: int,
    smoothing: float,
    min_count: int,
) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio of positive to negative examples. Collects one row per feature hash.

    Pseudo-counts are proportional to class size, so that rare n-grams do not favour the minority class.
    """
    exploded = examples.select("label", F.explode("features").alias("feature"))
    counts = exploded.groupBy("feature").agg(
        *alias_columns(good=F.sum("label"), seen=F.count("*"))
    )
    counts = counts.filter(F.col("seen") >= min_count).toArrow()
    positives = counts["good"].to_numpy()
    totals = counts["seen"].to_numpy()
    prior = smoothing / min(n_positive, n_negative)
    ratios = np.zeros(_N_FEATURES, np.float32)
    ratios[counts["feature"].to_numpy()] = np.log(
        (positives / n_positive + prior) / ((totals - positives) / n_negative + prior)
    )
    return ratios


def _extract_features(text: ColumnOrName) -> Column:
    def build_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = _ngram_indicators(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            features,
        )

    @F.arrow_udf("array<int>")
    def ngram_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [build_feature_lists(chunk) for chunk in iter_text_slices(texts)]
        )

    return ngram_features(text)


def _ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs as two parallel arrays."""
    words = Words.of(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shape_hashes = _shape_hashes(words.vocabulary)[words.codes]
    text_word_keys = words.owners * len(words.vocabulary) + words.codes
    shape_hashes[1:] += text_word_keys[1:] == text_word_keys[:-1]

    keys = []
    for namespace, (hashes, sizes) in enumerate(
        [(word_hashes, WORD_NGRAMS), (shape_hashes, SHAPE_NGRAMS)]
    ):
        for n in sizes:
            features = (
                ngram_hashes(hashes + np.uint64(namespace << 32), n)
                >> (64 - FEATURE_BITS)
            ).astype(np.int64)
            start_text_indices = words.owners[: len(features)]
            end_text_indices = words.owners[n - 1 :]
            keys.append(
                (start_text_indices << FEATURE_BITS | features)[
                    start_text_indices == end_text_indices
                ]
            )
    unique_keys, _ = value_counts(np.concatenate(keys))
    return unique_keys >> FEATURE_BITS, (unique_keys % _N_FEATURES).astype(np.int32)


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: the character classes it starts with, ends with and contains, and an uppercase flag."""
    encoded = encode_utf8(vocabulary)
    offsets = lengths_to_offsets(list(map(len, encoded)))
    masks = _CHARACTER_KINDS[np.frombuffer(b"".join(encoded), np.uint8)]
    is_upper = (
        pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False).astype(np.uint64)
    )
    shape_features = (
        masks[offsets[:-1]],
        masks[offsets[1:] - 1],
        np.bitwise_or.reduceat(masks, offsets[:-1]),
        is_upper,
    )
    return ngram_hashes(np.column_stack(shape_features), len(shape_features))[:, 0]


def _character_kinds() -> np.ndarray:
    """Map each byte to a bitmask with one bit per class: uppercase, digit, each ASCII punctuation mark, and other."""
    groups = [string.ascii_uppercase, string.digits, *string.punctuation]
    masks = np.ones(256, np.uint64)
    for bit, group in enumerate(groups, start=1):
        masks[list(group.encode())] = 1 << bit
    return masks


_CHARACTER_KINDS = _character_kinds()
