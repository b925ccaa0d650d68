"""Union-find for reducing the edges found by a task to a spanning forest."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Union-find over the members of one batch, where a member may appear in several rows.

    ``members`` holds the distinct members in ascending order, and ``node_of_row`` maps each row to an index into it.
    """

    def __init__(self, member_ids: np.ndarray) -> None:
        self.members, self.node_of_row = np.unique(member_ids, return_inverse=True)
        self._root = np.arange(len(self.members))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the members of each pair of rows, given as two equal-length arrays of row indices."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while True:
            left, right = self._root[left], self._root[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._root, grandparents := self._root[self._root]
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest member of the connected component of each entry in ``members``."""
        return self.members[self._root]
