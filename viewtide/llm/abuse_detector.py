"""Scoring of abusive terms in a document using fuzzy lexicon matching and context cues."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np

from viewtide.llm.fuzzy_lexicon import FuzzyLexicon

FINDING_SCHEMA = (
    "evidence double, n_terms int, n_misspelled int, n_quoted int, terms array<string>"
)

# Multiplier applied to a term's weight once per edit.
EDIT_PENALTY_FACTOR = 0.5

# Prior weight multipliers for the cues in a term's context window, used before any labels are seen. A term can be
# enclosed in quotation marks or a quoted reply line, reported as someone else's speech, near a reporting word that
# does not govern it, or addressed to the reader.
CUE_FACTORS = {"enclosed": 0.08, "reported": 0.15, "near_report": 0.6, "addressed": 2.5}

# Cue vocabularies in English, German, French and Spanish: naming verbs, other reporting verbs, nouns that refer to
# words, the articles that precede those nouns, and first- and second-person words.
NAMING_VERBS = frozenset("called calls calling nannte traité llamó".split())
REPORTING_VERBS = NAMING_VERBS.union(
    "said says wrote writes quoted sagte schrieb disait écrit dijo escribió".split()
)
METALINGUISTIC_NOUNS = frozenset(
    "word words term terms insult slur wort mot palabra".split()
)
ARTICLES = frozenset("the a an das ein le un la una".split())
FIRST_PERSON_WORDS = frozenset("i we ich wir je j nous yo".split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein toi vous eres tú usted".split()
)

_WINDOW_CHARACTERS, _WINDOW_WORDS = 160, 4
_WORD_CACHE_SIZE = 2**18
# Symbols commonly substituted for letters are treated as part of the surrounding word.
_WORD = re.compile(r"\w++(?:[@$*!]\w++)*+")
_OPEN_QUOTE = re.compile(r'(?:(?<![^\s(:])["“](?!\s)|[„«])[^"“”„«»\n]*\Z')
_CLOSE_QUOTE = re.compile(r'[^"“”„«»\n]*(?:(?<!\s)["“]|[”»])')
_REPLY_LINE = re.compile(r"\n>[^\n]*\Z")
_SENTENCE_END = re.compile(r"[.!?]\s")


class _TermMatch(NamedTuple):
    weight: float
    term: str
    edits: int


class _ContextCues(NamedTuple):
    enclosed: bool
    reported: bool
    near_report: bool
    addressed: bool


class _Hit(NamedTuple):
    place: int
    match: _TermMatch
    weight: float
    cues: _ContextCues


def split_words(text: str) -> list[str]:
    """Split text into lowercase words."""
    return _WORD.findall(text.lower())


@dataclass(frozen=True)
class AbuseDetector:
    """Detector with a ``(term, weight)`` lexicon, an ``innocent`` allowlist of false fuzzy matches, and a multiplier per cue."""

    lexicon: tuple[tuple[str, float], ...]
    innocent: frozenset[str] = frozenset()
    cue_factors: tuple[float, ...] = tuple(CUE_FACTORS.values())
    passage_words: int = 200

    def near_misses(self, text: str) -> list[str]:
        """Return the distinct words in the text that match a lexicon term with at least one edit."""
        match_word = _get_cached_matcher(self)
        return [
            word
            for word in set(split_words(text))
            if (match := match_word(word)) and match.edits
        ]

    def contexts(self, text: str) -> list[tuple[list[bool], float]]:
        """Return each matched term's cue flags, in ``CUE_FACTORS`` order, and its weight before cues are applied."""
        return [(list(hit.cues), hit.weight) for hit in self._hits(text)]

    def examine(self, text: str) -> tuple[float, int, int, int, list[str]]:
        """Return the ``FINDING_SCHEMA`` fields. Evidence is the maximum total weight in any window of ``passage_words`` words.

        The sliding window detects a short abusive passage in a long document without summing isolated terms that are
        far apart. The factors of all cues present for a term are multiplied together.
        """
        if not (hits := self._hits(text)):
            return 0.0, 0, 0, 0, []
        positions = [hit.place for hit in hits]
        prefix_sums = np.cumsum(
            [
                0,
                *(
                    hit.weight * math.prod(compress(self.cue_factors, hit.cues))
                    for hit in hits
                ),
            ]
        )
        window_scores = (
            prefix_sums[
                np.searchsorted(positions, np.add(positions, self.passage_words))
            ]
            - prefix_sums[:-1]
        )
        n_misspelled = sum(hit.match.edits > 0 for hit in hits)
        terms = sorted({hit.match.term for hit in hits})
        n_quoted = sum(hit.cues.enclosed or hit.cues.reported for hit in hits)
        return float(window_scores.max()), len(hits), n_misspelled, n_quoted, terms

    def _hits(self, text: str) -> list[_Hit]:
        """Find lexicon matches. A consecutive repeat inherits the previous hit's cues, and its weight decays by ``match.weight / 2``."""
        words, hits = split_words(text), []
        matches = list(map(_get_cached_matcher(self), words))
        if not any(matches):
            return hits
        lowercase_text = f"\n{text.lower()}"
        for position, token in compress(
            enumerate(_WORD.finditer(lowercase_text)), matches
        ):
            match = matches[position]
            if position and words[position - 1] == words[position]:
                hits.append(
                    hits[-1]._replace(
                        place=position, weight=hits[-1].weight * match.weight / 2
                    )
                )
            else:
                hits.append(
                    _Hit(
                        position,
                        match,
                        match.weight,
                        _detect_cues(lowercase_text, *token.span()),
                    )
                )
        return hits


@lru_cache(maxsize=1)
def _get_cached_matcher(detector: AbuseDetector) -> Callable[[str], _TermMatch | None]:
    """Return a function mapping a word to its highest-weight match. It and its cache are reused across a worker's tasks."""
    weights = dict(detector.lexicon)
    lexicon = FuzzyLexicon(weights)

    @lru_cache(maxsize=_WORD_CACHE_SIZE)
    def match_word(word: str) -> _TermMatch | None:
        candidates = lexicon.matches(word)
        if not candidates or word in detector.innocent:
            return None
        return max(
            _TermMatch(weights[term] * EDIT_PENALTY_FACTOR**edits, term, edits)
            for term, edits in candidates
        )

    return match_word


def _detect_cues(text: str, start: int, end: int) -> _ContextCues:
    """Detect a term's context cues. A reporting word governs it unless in the first person or the reader is addressed in between."""
    before = text[max(0, start - _WINDOW_CHARACTERS) : start]
    after = text[end : end + _WINDOW_CHARACTERS]
    enclosed = bool(
        _OPEN_QUOTE.search(before)
        and _CLOSE_QUOTE.match(after)
        or _REPLY_LINE.search(before)
    )
    reversed_words = _WORD.findall(_SENTENCE_END.split(before)[-1])[::-1]
    leading = reversed_words[:_WINDOW_WORDS]
    trailing = _WORD.findall(_SENTENCE_END.split(after)[0])[:_WINDOW_WORDS]
    reporting_indices = [
        index
        for index, word in enumerate(leading)
        if word in REPORTING_VERBS or word in METALINGUISTIC_NOUNS
    ]

    def governs_term(index: int) -> bool:
        word = leading[index]
        preceding_words = reversed_words[index + 1 : index + _WINDOW_WORDS]
        has_direct_object = (
            word in NAMING_VERBS
            and index > 0
            and f"{word} {leading[index - 1]}" in before
        )
        is_attribution = (
            FIRST_PERSON_WORDS.isdisjoint(preceding_words)
            if word in REPORTING_VERBS
            else not ARTICLES.isdisjoint(preceding_words)
        )
        return is_attribution and SECOND_PERSON_WORDS.isdisjoint(
            leading[: index - has_direct_object]
        )

    if any(map(governs_term, reporting_indices)):
        return _ContextCues(enclosed, reported=True, near_report=False, addressed=False)
    return _ContextCues(
        enclosed,
        False,
        bool(reporting_indices),
        not SECOND_PERSON_WORDS.isdisjoint(leading + trailing),
    )
