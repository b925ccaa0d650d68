"""Constant-time longest common extension queries using suffix trees.

Trees are built with the algorithm from Ukkonen, "On-line Construction of Suffix Trees" (1995). The longest common
prefix of two suffixes is as long as the string depth of their lowest common ancestor, which is the shallowest node
between them on the tree's Euler tour (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).
"""

from __future__ import annotations

import numpy as np

END = 0

_BLOCK_BITS = 4
_BLOCK_SIZE = 2**_BLOCK_BITS


class SuffixTrees:
    """One suffix tree per sequence, for concatenated sequences of positive symbols, each terminated by ``END``.

    A suffix is identified by its start index in ``symbols``. ``ranks`` orders a sequence's suffixes lexicographically.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        parent, depth, head = _build_trees(symbols.tolist())
        entries, exits = _euler_tour(
            parent, symbols[head + depth[parent]], root=len(symbols)
        )
        depths = np.empty(2 * len(parent), np.int32)
        depths[entries], depths[exits] = depth, depth[parent]
        self.ranks = entries[: len(symbols)]
        self._depths = RangeMinimumQuery(depths)

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of distinct suffixes; 0 across different sequences."""
        left, right = self.ranks[left], self.ranks[right]
        return self._depths.between(np.minimum(left, right), np.maximum(left, right))


class RangeMinimumQuery:
    """Range minimum queries in four lookups: two for the ends of the range and two for the full blocks in between."""

    def __init__(self, values: np.ndarray) -> None:
        self._of_values = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._of_values[-1, ::_BLOCK_SIZE]
        self._of_blocks = _build_sparse_table(
            block_minima, len(block_minima).bit_length()
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range ``[start, end)``."""
        minima = _query_sparse_table(self._of_values, starts, ends)
        long = np.flatnonzero(ends - starts > 2 * _BLOCK_SIZE)
        interior = _query_sparse_table(
            self._of_blocks, -(-starts[long] // _BLOCK_SIZE), ends[long] // _BLOCK_SIZE
        )
        minima[long] = np.minimum(minima[long], interior)
        return minima


def next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's next smaller element, or ``len(values)`` if none. Values must be distinct."""
    table = _build_sparse_table(
        np.append(values, values.min()).astype(np.int32), len(values).bit_length()
    )
    indices = np.arange(1, len(values) + 1)
    for level in reversed(range(len(table))):
        indices += (table[level].take(indices) > table[0, :-1]) * 2**level
    return indices


def _build_trees(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the trees and return each node's ``parent``, ``depth`` and ``head``. The trees share a root but no edges.

    Node ``i`` is the leaf of suffix ``i``, followed by the root and the other internal nodes. A node's path label is
    the ``depth`` symbols starting at ``head``. Leaves are open-ended, so their depth is the total input length.
    ``suffix`` is the first suffix without a leaf, and ``node`` is an internal node on its path.
    """
    root, root_edges = len(symbols), {}
    parent = [root] * (root + 1)
    link = [root] * (root + 1)
    depth = [root] * root + [0]
    head = [*range(root), 0]
    children = [None] * root + [root_edges]
    node, suffix = root, 0
    for end, symbol in enumerate(symbols):
        unlinked = 0  # The internal node awaiting its suffix link, or else a leaf, whose link is never followed.
        while suffix < end:
            edges = children[node]
            first_symbol = symbols[suffix + depth[node]]
            child = edges.setdefault(first_symbol, suffix)
            if child == suffix:
                parent[suffix] = link[unlinked] = node
                unlinked = 0
            elif depth[child] <= (match_length := end - suffix):
                node = child
                continue
            elif (expected := symbols[head[child] + match_length]) == symbol:
                link[unlinked] = node
                break
            else:
                edges[first_symbol] = parent[child] = parent[suffix] = link[
                    unlinked
                ] = len(parent)
                unlinked = len(parent)
                parent.append(node)
                link.append(root)
                depth.append(match_length)
                head.append(suffix)
                children.append({expected: child, symbol: suffix})
            node, suffix = link[node], suffix + 1
        else:
            child = root_edges.setdefault(symbol, suffix)
            if child == suffix:
                suffix += 1
                if symbol == END:
                    root_edges.clear()
            elif depth[child] == 1:
                node = child
    parents, depths, heads = (
        np.fromiter(nodes, np.int64, len(nodes))
        for nodes in (parent, depth[root:], head[root:])
    )
    return parents, np.r_[np.full(root, root), depths], np.r_[np.arange(root), heads]


def _euler_tour(
    parent: np.ndarray, label: np.ndarray, root: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit times in an Euler tour that visits children in label order.

    A subtree takes two steps per node. Pointer jumping accumulates subtree sizes upward and offsets downward, so even
    a tree whose depth equals its text length needs only a few passes.
    """
    non_root = np.flatnonzero(np.arange(len(parent)) != root)
    ancestor = parent.copy()
    nodes = non_root
    jumps = []
    ancestor[root] = -1
    while len(nodes):
        jumps.append((nodes, ancestor[nodes]))
        ancestor[nodes] = ancestor[ancestor[nodes]]
        nodes = nodes[ancestor[nodes] >= 0]
    steps = np.full(len(parent), 2)
    for nodes, jump_targets in jumps:
        np.add.at(steps, jump_targets, steps[nodes])

    ordered = non_root[np.argsort(parent[non_root] << 32 | label[non_root])]
    prefix_sums = steps[ordered].cumsum() - steps[ordered]
    is_first_child = np.diff(parent[ordered], prepend=-1) != 0
    entries = np.zeros(len(parent), np.int64)
    entries[ordered] = (
        1 + prefix_sums - np.maximum.accumulate(prefix_sums * is_first_child)
    )
    for nodes, jump_targets in jumps:
        entries[nodes] += entries[jump_targets]
    return entries, entries + steps - 1


def _build_sparse_table(values: np.ndarray, n_levels: int) -> np.ndarray:
    """Build a sparse table where ``table[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""
    table = np.empty((n_levels, len(values)), values.dtype)
    table[0] = values
    for level in range(1, n_levels):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
        table[level, -half:] = table[level - 1, -half:]
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum over the widest sparse table windows that fit at the start and end of each range."""
    level = np.minimum(np.frexp(ends - starts)[1], len(table)).astype(np.int64) - 1
    row_offset = level * table.shape[1]
    return np.minimum(
        table.take(row_offset + starts), table.take(row_offset + ends - (1 << level))
    )
