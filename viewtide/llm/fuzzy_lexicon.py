"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

_MAX_STATES = 50_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A prefix in the trie. ``edits`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    edits: int = 0


@dataclass(eq=False, slots=True)
class _AutomatonState:
    """The trie nodes reachable from the input consumed so far, with the minimum edit distance to each.

    ``swaps`` holds pending transpositions as (expected next character, target node, edit distance).
    """

    reach: dict[_TrieNode, int]
    swaps: frozenset[tuple[str, _TrieNode, int]]
    matches: list[tuple[str, int]]
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyLexicon:
    """Fuzzy matcher that intersects a word's Levenshtein automaton with a trie of all terms.

    An insertion, a deletion, a substitution and a transposition of adjacent characters each count as one edit.

    A state of the product automaton consists of an input position, a trie node and an edit count. The product is
    explored one character at a time, and a trie branch is pruned as soon as it exceeds its edit limit. The set of
    active states depends only on the input consumed, so each transition is computed once and then cached.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.edits = max(node.edits, max_edit_distance(term))
        self._forget_steps()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return ``(term, edit distance)`` for every term within its allowed distance of ``word``."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._step(state, char)
            if not state.reach:
                break
        return state.matches

    def _forget_steps(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)], frozenset())

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        if len(self._states) > _MAX_STATES:
            self._forget_steps()
        inserted = [(node, edits + 1) for node, edits in state.reach.items()]
        matched_or_substituted = [
            (child, edits + (label != char))
            for node, edits in state.reach.items()
            for label, child in node.children.items()
        ]
        pending_swaps = frozenset(
            (label, grandchild, edits + 1)
            for node, edits in state.reach.items()
            if edits < node.edits
            for label, child in node.children.items()
            if (grandchild := child.children.get(char)) and edits < grandchild.edits
        )
        transposed = [
            (node, edits) for label, node, edits in state.swaps if label == char
        ]
        state.moves[char] = self._state(
            inserted + matched_or_substituted + transposed, pending_swaps
        )
        return state.moves[char]

    def _state(
        self,
        frontier: list[tuple[_TrieNode, int]],
        swaps: frozenset[tuple[str, _TrieNode, int]],
    ) -> _AutomatonState:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deleting term characters."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.edits + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        key = swaps.union(min_edits.items())
        if key not in self._states:
            candidates = [
                (node.term, edits) for node, edits in min_edits.items() if node.term
            ]
            self._states[key] = _AutomatonState(
                min_edits,
                swaps,
                sorted(
                    match
                    for match in candidates
                    if match[1] <= max_edit_distance(match[0])
                ),
            )
        return self._states[key]
