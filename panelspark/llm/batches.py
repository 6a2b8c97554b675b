"""Helpers for the Arrow batches of text that a task receives."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_MAX_CACHED_CALLS = 512


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in order, null as empty, in runs of about `max_bytes`. This bounds memory; no text is cut."""
    texts = texts.fill_null("")
    run = np.cumsum(pc.binary_length(texts).to_numpy()) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in zip(edges, edges[1:]))


@dataclass(frozen=True)
class Words:
    """The words of several texts in reading order: word `i` is `vocabulary[codes[i]]`, of text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, trim: str = "") -> "Words":
        """Split at white space, and take the ASCII characters in `trim` off both ends of each word."""
        # On trailing white space, Arrow's split depends on the byte after the text, so that goes first.
        lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
        words = pc.ascii_trim(lists.flatten(), trim) if trim else lists.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(filled).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lists.value_parent_indices().to_numpy()[filled],
        )


class WordCache:
    """Remembers a costly function of words. It starts afresh beyond `max_bytes`, which changes no result."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """The value of each of some distinct words."""
        if (
            len(self._known) >= _MAX_CACHED_CALLS
            or sum(part.nbytes for part in self._known) > self._max_bytes
        ):
            self._known = []
        places = []
        values = []
        missing = np.ones(len(words), bool)
        if self._known:
            known = pa.Table.from_batches(self._known)
            asked_at = pc.index_in(known["word"], words)
            places = [asked_at.drop_null().to_numpy()]
            values = known["value"].filter(asked_at.is_valid()).chunks
            missing[places[0]] = False
        new = words.filter(missing)
        self._known.append(pa.record_batch({"word": new, "value": self._compute(new)}))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([*places, np.flatnonzero(missing)])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*values, self._known[-1]["value"]]).take(order)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(strings)), np.uint64, len(strings)
    )


def encode_utf8(strings: pa.Array) -> list[bytes]:
    """Each string in UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of `n` consecutive values along the last axis."""
    count = max(hashes.shape[-1] - n + 1, 0)
    combined = hashes[..., :count]
    for shift in range(1, n):
        combined = combined * 0x9E3779B97F4A7C15 + hashes[..., shift : shift + count]
    return splitmix64(combined)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, … counted anew in each of several runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def find_sorted(
    haystack: np.ndarray, needles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which needles a sorted array holds, and the places of those."""
    places = np.searchsorted(haystack, needles)
    found = places < len(haystack)
    found[found] = haystack[places[found]] == needles[found]
    return found, places[found]
