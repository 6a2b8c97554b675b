"""Language identification with unigram models, marginalising over segmentations.

Each language assigns a probability to every piece in a fixed, public vocabulary. The likelihood of a text is the sum
over all of its segmentations into pieces. Pieces never span whitespace, so the likelihood factorises over words, and
both training and scoring operate on distinct words. Words are lowercased and stripped of leading and trailing digits
and punctuation.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, alias_columns
from panelspark.llm.batches import WordCache, Words, encode_utf8, iter_text_slices
from panelspark.llm.segmentation import Lattice, Vocabulary, read_pieces
from panelspark.llm.workers import WorkerSingleton
from panelspark.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

_TRIM_CHARS = string.punctuation + string.digits
_LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per piece and one column per language. `languages` is sorted."""

    languages: Sequence[str]
    pieces: Sequence[bytes] = field(repr=False)
    log_probabilities: np.ndarray = field(repr=False)

    def identify(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a struct with the full text's most likely `lang` and its posterior `score` under a uniform prior.

        Ties are broken alphabetically. Null texts and texts with no letters get `und` with score 0, as do all texts
        if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        scorer = WorkerSingleton(
            spark, _TextScorer, self.pieces, self.log_probabilities
        )

        @F.arrow_udf("struct<lang:string,score:double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            has_letters = pc.match_substring_regex(
                texts.fill_null(""), r"\pL"
            ).to_numpy(zero_copy_only=False)
            if len(labels) > 1:
                log_likelihoods = np.concatenate(
                    [
                        scorer.get()(chunk)
                        for chunk in iter_text_slices(texts.filter(has_letters))
                    ]
                )
                label_indices[has_letters] = log_likelihoods.argmax(axis=1)
                scores[has_letters] = 1 / np.exp(
                    log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), scores], ["lang", "score"]
            )

        return identify_language(text)


def train_language_model(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities on the full corpus by expectation maximisation, starting from a uniform distribution.

    `vocabulary_file` is a SentencePiece model; only its pieces are used. `smoothing` is the fraction of each language's
    probability mass distributed uniformly over all pieces. Rows with a null language or no words are skipped, and
    duplicate rows are all counted. Other columns are ignored. Empty input produces a model with no languages.
    """
    spark = docs.sparkSession
    pieces = read_pieces(vocabulary_file)
    labelled_docs = docs.select(
        *alias_columns(lang=F.col(lang_col).cast("string"), text=text_col)
    ).dropna()
    word_counts = labelled_docs.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts = materialize(
        word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        lang
        for (lang,) in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} values")

    vocabulary = WorkerSingleton(spark, Vocabulary, pieces)
    probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(iterations):
        counts = _compute_expected_counts(
            word_counts, vocabulary, languages, np.log(probabilities)
        )
        probabilities = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
            pieces
        )
    return LanguageModel(languages, pieces, np.log(probabilities))


class _TextScorer:
    """Computes the log likelihood of each text under each language."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: np.ndarray) -> None:
        self._vocabulary = Vocabulary(pieces)
        self._log_probabilities = log_probabilities
        self._cache = WordCache(self._score_words)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = _extract_words(texts)
        word_scores = self._cache(words.vocabulary).flatten().to_numpy()
        by_language = word_scores.reshape(
            len(words.vocabulary), self._log_probabilities.shape[1]
        ).T
        return np.column_stack(
            [
                np.bincount(words.owners, scores[words.codes], len(texts))
                for scores in by_language
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = [
            lattice.log_likelihoods(self._log_probabilities)
            for lattice, _ in _iter_lattices(words, self._vocabulary)
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores, dtype=np.float32).ravel(), scores[0].shape[1]
        )


def _extract_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _TRIM_CHARS)


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[Lattice, slice]]:
    """Yield size-bounded lattices over the space-prefixed words, each with the slice of `words` it covers."""
    start = 0
    for chunk in iter_text_slices(words, _LATTICE_BYTES):
        yield Lattice([b" " + word for word in encode_utf8(chunk)], vocabulary), slice(
            start, start + len(chunk)
        )
        start += len(chunk)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for lang in pc.unique(batch["lang"]).to_pylist()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, docs in _group_by_language(batch):
            for words in map(_extract_words, iter_text_slices(docs["text"])):
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": words.vocabulary,
                        "n": counts,
                    }
                )


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary: WorkerSingleton[Vocabulary],
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step in one pass over the distinct words, collecting at most one row per piece and language."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(broadcast_log_probs.value)
        for batch in batches:
            for lang, rows in _group_by_language(batch):
                lang_idx = [languages.index(lang)]
                for lattice, word_slice in _iter_lattices(
                    rows["word"], vocabulary.get()
                ):
                    counts[:, lang_idx] += lattice.expected_counts(
                        broadcast_log_probs.value[:, lang_idx],
                        rows["n"].to_numpy()[word_slice],
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    totals = (
        word_counts.mapInArrow(count_pieces, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.size)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(log_probabilities.shape)
