"""TF-IDF vectors of word shingles, with MinHash signatures from improved consistent weighted sampling (Ioffe, 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.batches import (
    Words,
    find_sorted,
    hash_strings,
    ngram_hashes,
    lengths_to_offsets,
    positions_within_runs,
    value_counts,
)

_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 256


def count_shingles(texts: pa.Array, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sorted shingle hashes and their counts. A shingle is `width` consecutive lowercased words.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts))
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = hash_strings(
        words.vocabulary
    )[words.codes]
    shingles = ngram_hashes(padded, width)
    spans = zip(lengths_to_offsets(lengths + width), np.maximum(lengths - width + 1, 1))
    return [value_counts(shingles[start : start + count]) for start, count in spans]


def inverse_document_frequency(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute smoothed IDF, scaled from 1 for a shingle in every document to nearly 2 for a shingle in only one.

    Without scaling, the shingles of a large near-duplicate cluster would get almost no weight, leaving it undetected.
    """
    return 1 + np.log((1 + n_texts) / (1 + doc_freqs)) / np.log(1 + n_texts)


@dataclass(frozen=True)
class Vector:
    """A document's sparse vector: sorted shared `shingles`, their `weights`, and the `total` weight of all shingles."""

    shingles: np.ndarray
    weights: np.ndarray
    total: float

    def similarity(self, other: "Vector") -> float:
        """Return the weighted Jaccard similarity to `other`: the sum of minimum weights over the sum of maximums."""
        is_match, indices = find_sorted(other.shingles, self.shingles)
        intersection = np.minimum(self.weights[is_match], other.weights[indices]).sum(
            dtype=np.float64
        )
        return intersection / (self.total + other.total - intersection)


class InvertedIndex:
    """Indexes vectors by shingle, so that a query vector can be compared with all of them at once."""

    def __init__(self, vectors: list[Vector]) -> None:
        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(vector.shingles for vector in vectors)]
        )
        weights = np.concatenate(
            [np.empty(0, np.float32), *(vector.weights for vector in vectors)]
        )
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.shingles) for vector in vectors]
        )
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._weights = weights[order]
        self._owners = vector_ids[order]
        self._totals = np.array([vector.total for vector in vectors])

    def similarities(self, query: Vector) -> np.ndarray:
        """Return the `Vector.similarity` of each indexed vector to `query`."""
        starts = np.searchsorted(self._shingles, query.shingles)
        lengths = np.searchsorted(self._shingles, query.shingles, side="right") - starts
        indices = np.repeat(starts, lengths) + positions_within_runs(lengths)
        min_weights = np.minimum(
            self._weights[indices], np.repeat(query.weights, lengths)
        )
        intersection = np.bincount(
            self._owners[indices], min_weights, len(self._totals)
        )
        return intersection / (self._totals + query.total - intersection)


class WeightedMinHashSampler:
    """Draws samples whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    A shingle's random values must be the same in every document. Each is looked up in a seeded table, indexed by a
    different bit range of the shingle's hash.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, bands * rows_per_band)
        draws = (
            rng.gamma(2, size=shape),
            rng.random(shape),
            *rng.exponential(size=(2, *shape)),
        )
        self._tables = [draw.astype(np.float32) for draw in draws]
        self._bands = bands

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: for each sample, a hash of the selected shingle and its quantized weight."""
        samples = np.arange(self._tables[0].shape[1])
        min_log_a = np.full(len(samples), np.inf, np.float32)
        hashes = np.zeros(len(samples), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            r, beta, exp1, exp2 = (
                table.take(
                    (shingles[batch] >> (index * _TABLE_BITS)).astype(np.uint16)
                    % len(table),
                    axis=0,
                )
                for index, table in enumerate(self._tables)
            )
            level = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(exp1 + exp2) - r * (level - beta + 1)
            argmin = log_a.argmin(axis=0)
            is_new_min = log_a[argmin, samples] < min_log_a
            min_log_a[is_new_min] = log_a[argmin, samples][is_new_min]
            hashes[is_new_min] = (
                shingles[batch][argmin]
                + level[argmin, samples].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return hashes

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one signed LSH key per signature band, offset by the band index so keys differ across bands."""
        bands = self.signature(shingles, weights).reshape(self._bands, -1)
        return (
            ngram_hashes(bands, bands.shape[1])[:, 0]
            + np.arange(self._bands, dtype=np.uint64)
        ).view(np.int64)
