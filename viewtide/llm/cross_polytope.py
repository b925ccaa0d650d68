"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

import math

import numpy as np

_MIN_WIDTH = 32
_ROTATION_ROUNDS = 3
_SCORES_PER_BATCH = 2**21


class CrossPolytopeHash:
    """LSH with ``n_tables`` tables of about ``n_buckets`` buckets each, for unit vectors of up to ``dimension`` components.

    Each vector is pseudo-randomly rotated by sign flips and Hadamard transforms, then hashed to its nearest signed axis.
    A table that needs more buckets than there are signed axes combines several rotations; the last uses fewer axes.
    """

    def __init__(
        self, dimension: int, n_buckets: int, n_tables: int, seed: int
    ) -> None:
        self.n_tables = n_tables
        self._width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        self._axes = []
        while n_buckets > 1 or not self._axes:
            self._axes.append(min(self._width, math.ceil(n_buckets / 2)))
            n_buckets = round(n_buckets / (2 * self._axes[-1]))
        self.n_buckets = math.prod(2 * n_axes for n_axes in self._axes)
        shape = (n_tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(
        self, unit_vectors: np.ndarray, table_index: int, n_probes: int
    ) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest buckets in a table, nearest first, starting with its own bucket.

        Bucket IDs are unique across tables.
        """
        batch_size = max(1, _SCORES_PER_BATCH // (n_probes * 2 * self._width))
        batches = [
            self._nearest(
                unit_vectors[start : start + batch_size], table_index, n_probes
            )
            for start in range(0, len(unit_vectors), batch_size)
        ]
        return np.concatenate(batches) * self.n_tables + table_index

    def _nearest(
        self, unit_vectors: np.ndarray, table_index: int, n_probes: int
    ) -> np.ndarray:
        """Find the nearest buckets by beam search. Scores are additive over rotations, so the top partial sums suffice."""
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        for n_axes, signs in zip(self._axes, self._signs[table_index]):
            rotated = self._rotate(unit_vectors, signs)[:, :n_axes]
            candidate_scores = (
                scores[:, :, None] + np.hstack([rotated, -rotated])[:, None, :]
            ).reshape(len(unit_vectors), -1)
            top_indices = (
                np.argsort(-candidate_scores, axis=1)[:, :n_probes]
                if n_probes > 1
                else candidate_scores.argmax(axis=1, keepdims=True)
            )
            parent_indices, signed_axes = np.divmod(top_indices, 2 * n_axes)
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
            buckets = (
                np.take_along_axis(buckets, parent_indices, axis=1) * 2 * n_axes
                + signed_axes
            )
        return buckets

    def _rotate(self, unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        columns = np.zeros((self._width, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        for sign_flips in signs:
            columns = hadamard_transform(columns * sign_flips)
        return columns.T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Column length must be a power of two."""
    result = columns / np.sqrt(len(columns), dtype=columns.dtype)
    for level in range(len(columns).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result
