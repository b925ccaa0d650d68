"""Locality-sensitive filtering with spherical caps from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice
sieving" (2016). A filter is a direction that accepts unit vectors whose inner product with it meets a threshold (the
cap height). A product code splits the space into orthogonal blocks and samples a few codewords in each; its filters
are all sums of one codeword per block. List decoding finds the filters that accept a vector without scanning the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from viewtide.llm.support.vectors import normalize_rows

_MIN_BLOCK_WIDTH = 8
_MIN_WORDS, _MAX_WORDS = 16, 256
_CALIBRATION_PAIRS = 4000


class ProductCode:
    """Random product code with ``n_words ** n_blocks`` filters for vectors of up to ``n_blocks * block_width`` dimensions."""

    def __init__(
        self, n_blocks: int, block_width: int, n_words: int, rng: np.random.Generator
    ) -> None:
        dimension = n_blocks * block_width
        block_bases = np.linalg.qr(rng.normal(size=(dimension, dimension))).Q.reshape(
            n_blocks, block_width, dimension
        )
        codewords = normalize_rows(
            rng.normal(size=(n_blocks, n_words, block_width))
        ) / math.sqrt(n_blocks)
        self.words = (codewords @ block_bases).astype(np.float32)

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inner products, indexed by block, vector and codeword."""
        return unit_vectors.astype(np.float32) @ self.words[
            :, :, : unit_vectors.shape[1]
        ].transpose(0, 2, 1)

    def decode(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, filter)`` pairs with an inner product of at least ``threshold``, or a row's best filter if it has none.

        Codewords are selected block by block. A candidate is pruned once its cumulative gap to the best codewords
        exceeds the margin of the row's best filter over the threshold, so every remaining candidate yields a result.
        """
        scores = self.scores(unit_vectors)
        max_scores = scores.max(axis=2)
        slack = np.maximum(max_scores.sum(axis=0) - threshold, 0)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for score_gaps in max_scores[:, :, None] - scores:
            candidate_indices, codeword_ids = (
                score_gaps[rows] <= slack[:, None]
            ).nonzero()
            rows = rows[candidate_indices]
            filter_ids = filter_ids[candidate_indices] * scores.shape[2] + codeword_ids
            slack = slack[candidate_indices] - score_gaps[rows, codeword_ids]
        return rows, filter_ids


class CapFilters:
    """Independent product codes, sized so that two vectors at ``cosine`` share no filter with probability ``miss_rate``.

    Each code has about ``n_filters`` filters. The threshold is the median best-filter score over random directions.
    The collision probability of one code is estimated from random pairs at that cosine similarity. The codes are
    randomly rotated, so the estimate holds for any pair at that angle, and closer pairs collide more often.
    """

    def __init__(
        self, dimension: int, n_filters: int, cosine: float, miss_rate: float, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        n_blocks = max(2, math.ceil(math.log(max(n_filters, 1), _MAX_WORDS)))
        n_words = max(_MIN_WORDS, math.ceil(n_filters ** (1 / n_blocks)))
        block_width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))
        calibration_code = ProductCode(n_blocks, block_width, n_words, rng)
        left, right = _sample_pairs_at_cosine(cosine, n_blocks * block_width, rng)
        self.height = float(
            np.median(calibration_code.scores(left).max(axis=2).sum(axis=0))
        )
        collisions = set(zip(*calibration_code.decode(left, self.height))) & set(
            zip(*calibration_code.decode(right, self.height))
        )
        collision_rate = (len({row for row, _ in collisions}) + 1) / (
            _CALIBRATION_PAIRS + 2
        )
        n_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
        self.codes = [
            ProductCode(n_blocks, block_width, n_words, rng) for _ in range(n_codes)
        ]

    def passing(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the IDs of the filters that accept each unit vector, across all codes."""
        decoded = [code.decode(unit_vectors, self.height) for code in self.codes]
        rows = np.concatenate([rows for rows, _ in decoded])
        global_filter_ids = np.concatenate(
            [
                filter_ids * len(decoded) + code_index
                for code_index, (_, filter_ids) in enumerate(decoded)
            ]
        )
        end_offsets = np.bincount(rows, minlength=len(unit_vectors)).cumsum()
        return pa.ListArray.from_arrays(
            np.r_[0, end_offsets], global_filter_ids[rows.argsort(kind="stable")]
        )


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    left, other = normalize_rows(rng.normal(size=(2, _CALIBRATION_PAIRS, dimension)))
    orthogonal = normalize_rows(
        other - left * (left * other).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal
