"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors (Andoni et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each length-n column in O(n log n); n must be a power of two."""
    num_rows, num_cols = matrix.shape
    stride = 1
    while stride < num_rows:
        pairs = matrix.reshape(num_rows // (2 * stride), 2, stride * num_cols)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return matrix.reshape(num_rows, num_cols) * num_rows**-0.5


class CrossPolytopeTables:
    """LSH tables with `2**bits` buckets each.

    Each hash function applies a pseudo-random rotation (three rounds of sign flips and Hadamard transforms) and
    selects the nearest signed axis. A table concatenates enough hashes to fill `bits` bits, so the last hash may use
    only a subset of the axes.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int) -> None:
        self.tables, self.buckets = tables, 1 << bits
        self._size = 1 << (dimension - 1).bit_length()
        num_full_hashes, remaining_bits = divmod(bits, self._size.bit_length())
        self._axes = [self._size] * num_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return, per unit vector and table, the `num_probes` buckets most likely to contain its neighbours.

        The vector's own bucket comes first. Bucket ids are unique across tables. The cost of a signed axis is the
        squared gap between its projection and the largest one; the cost of a bucket is the sum over its hashes.
        """
        buckets_by_table = []
        for table in range(self.tables):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1), np.float32)
            for projections in self._closeness(vectors, table):
                axis_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
                costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(vectors), costs.shape[1] * axis_costs.shape[1]
                )
                best_idx = (
                    costs.argmin(axis=1)[:, None]
                    if num_probes == 1
                    else costs.argsort(axis=1, kind="stable")[:, :num_probes]
                )
                prefix_idx, axis_idx = np.divmod(best_idx, axis_costs.shape[1])
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1)
                    * axis_costs.shape[1]
                    + axis_idx
                )
                costs = np.take_along_axis(costs, best_idx, axis=1)
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)

    def _closeness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield, for each hash function of a table, the projections of the rotated vectors onto each signed axis."""
        padded = np.zeros((self._size, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        for num_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = padded
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
