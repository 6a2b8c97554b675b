"""Subword segmentation lattices over a fixed vocabulary, marginalized with the forward algorithm."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import sentencepiece

from panelspark.llm.batches import lengths_to_offsets, positions_within_runs


def read_pieces(model_file: str) -> list[bytes]:
    """Return a SentencePiece model's lowercase pieces as UTF-8, plus all single bytes so any word can be segmented."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        index
        for index in range(model.get_piece_size())
        if not any(check(index) for check in special_checks)
    )
    pieces = (model.id_to_piece(index).replace("▁", " ") for index in regular_ids)
    return sorted(
        {piece.encode() for piece in pieces if piece == piece.lower()}
        | {bytes([b]) for b in range(256)}
    )


class Vocabulary:
    """A trie of subword pieces, with vectorized matching from every position of a text."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in list(nodes)[1:]]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in `data` no longer than `max_lengths` at its start position."""
        matches = [(np.empty(0, np.int64),) * 3]
        starts = np.flatnonzero(max_lengths)
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
            is_active = (nodes > 0) & (max_lengths[starts] > length)
            starts = starts[is_active]
            nodes = nodes[is_active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """The segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Methods take the log probability of each piece, with one column per language.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary) -> None:
        self._sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._last = lengths_to_offsets(self._sizes)[1:] - 1
        self._from_start = positions_within_runs(self._sizes)
        self._to_end = np.repeat(self._sizes - 1, self._sizes) - self._from_start
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        self._starts, self._ends, self._pieces = vocabulary.occurrences(
            data, self._to_end
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all of its segmentations."""
        return self._sweep(
            self._starts, self._ends, self._from_start, log_probabilities
        )[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by word `frequencies`."""
        forward = self._sweep(
            self._starts, self._ends, self._from_start, log_probabilities
        )
        backward = self._sweep(
            self._ends, self._starts, self._to_end, log_probabilities
        )
        word_indices = np.repeat(np.arange(len(self._sizes)), self._sizes)[self._starts]
        edge_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._last][word_indices])
            * frequencies[word_indices, None]
        )
        return np.column_stack(
            [
                np.bincount(self._pieces, column, len(log_probabilities))
                for column in edge_counts.T
            ]
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths from depth 0 to each node, vectorized across nodes of equal depth."""
        order = np.argsort(depths[targets] * len(depths) + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        is_first_edge = np.diff(targets, prepend=-1) != 0
        depth_offsets = [
            *np.flatnonzero(np.diff(depths[targets], prepend=0)),
            len(targets),
        ]
        node_scores = np.zeros((len(depths), weights.shape[1]))
        for start, stop in zip(depth_offsets, depth_offsets[1:]):
            is_first = is_first_edge[start:stop]
            first_edges = np.flatnonzero(is_first)
            node_indices = np.cumsum(is_first) - 1
            path_scores = node_scores.take(sources[start:stop], axis=0) + weights.take(
                piece_ids[start:stop], axis=0
            )
            # Paths into a node differ by at most a few pieces, so any of them is a numerically safe log-sum-exp shift.
            shift = path_scores.take(first_edges, axis=0)
            sums = np.add.reduceat(
                np.exp(path_scores - shift.take(node_indices, axis=0)), first_edges
            )
            node_scores[targets[start:stop][first_edges]] = shift + np.log(sums)
        return node_scores
