"""Whitespace normalization, tokenization and pattern matching for mixed Japanese and Latin text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, fill_null
from viewtide.functions.lookups import build_trie_regex, lookup

# A token is a maximal run of one script: ASCII letters and digits, hiragana, katakana or kanji.
TOKEN_PATTERN = "[A-Za-z0-9]+|[ぁ-ゖ]+|[ァ-ー]+|[一-鿿]+"

# Java's word boundary treats combining marks and joiners as word characters, so it misses a word right after an emoji.
_WORD_BOUNDARY = (
    r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))"
)
_REGEX_METACHARACTERS = re.compile(r"[\\.^$|?*+()\[\]{}]")

# Characters that a case-insensitive regex folds to ASCII letters, and the letters they fold to.
_CASE_FOLD_FROM = ascii_uppercase + "İıſ\N{KELVIN SIGN}"
_CASE_FOLD_TO = ascii_lowercase + "iisk"
# Fewer patterns are faster to search individually, and longer words could nest the trie too deeply. Neither affects results.
_TRIE_MIN_PATTERNS, _TRIE_MAX_LETTERS = 16, 64


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of Unicode whitespace, including line breaks, with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def clean_text(text: ColumnOrName) -> Column:
    """Apply ``collapse_whitespace``, treating null as an empty string."""
    return collapse_whitespace(fill_null(text, ""))


def tokenize_by_script(text: ColumnOrName) -> Column:
    """Split text into tokens in order, without case folding or normalization. Null yields an empty array."""
    return F.regexp_extract_all(fill_null(text, ""), F.lit(TOKEN_PATTERN), 0)


def mentions(column: str, patterns: Sequence[str], ignore_case: bool = False) -> Column:
    """Return the distinct zero-based indices of the user-supplied regexes found in a text column, in any order.

    Case, whitespace and word boundaries follow Unicode rules. Literal alternations such as ``puppy|kitten`` are all
    matched in a single scan, however many there are. Every other pattern needs its own search. Null matches nothing.
    """
    trie_matches, search_exprs = _plan_pattern_matching(column, patterns, ignore_case)
    matches_sql = ", ".join(
        f"if({search_sql}, {index}, NULL)" for index, search_sql in search_exprs.items()
    )
    return F.concat(
        trie_matches,
        F.array_compact(
            _eval_sql_on_text(column, f"array({matches_sql})").cast("array<int>")
        ),
    )


def first_matching_pattern(
    column: str, patterns: Sequence[str], ignore_case: bool = False
) -> Column:
    """Return the lowest index in ``mentions``, or null if none match. Individual searches stop at the first match."""
    trie_matches, search_exprs = _plan_pattern_matching(column, patterns, ignore_case)
    when_clauses = " ".join(
        f"WHEN {search_sql} THEN {index}" for index, search_sql in search_exprs.items()
    )
    return F.least(
        F.array_min(trie_matches),
        _eval_sql_on_text(
            column, f"CASE WHEN text IS NULL THEN NULL {when_clauses} END"
        ).cast("int"),
    )


def _plan_pattern_matching(
    column: str, patterns: Sequence[str], ignore_case: bool
) -> tuple[Column, dict[int, str]]:
    """Return a column of the pattern indices matched by the trie, and a SQL predicate by index for each other pattern."""
    word_lists = {
        index: words
        for index, pattern in enumerate(patterns)
        if (words := _parse_literal_alternatives(pattern, ignore_case))
    }
    if len(word_lists) < _TRIE_MIN_PATTERNS:
        word_lists = {}
    text = (
        F.translate(column, _CASE_FOLD_FROM, _CASE_FOLD_TO)
        if ignore_case
        else F.col(column)
    )
    search_exprs = {
        index: _build_search_sql(pattern, ignore_case)
        for index, pattern in enumerate(patterns)
        if index not in word_lists
    }
    return (
        _match_word_lists(text, word_lists)
        if word_lists
        else F.array().cast("array<int>")
    ), search_exprs


def _parse_literal_alternatives(pattern: str, ignore_case: bool) -> list[str]:
    """Split a literal alternation into words, or return an empty list. With ``ignore_case``, cased letters must be ASCII."""
    words = (pattern.lower() if ignore_case else pattern).split("|")
    can_case_fold = not ignore_case or all(
        char.isascii() or char.lower() == char.upper() for char in pattern
    )
    all_literal = all(
        0 < len(word) <= _TRIE_MAX_LETTERS and not _REGEX_METACHARACTERS.search(word)
        for word in words
    )
    return words if can_case_fold and all_literal else []


def _match_word_lists(text: Column, word_lists: Mapping[int, Sequence[str]]) -> Column:
    """Return the indices of matching word lists. The trie finds the longest word at each position; other matches are its prefixes."""
    indices_by_word = defaultdict(list)
    for index, words in word_lists.items():
        for word in words:
            indices_by_word[word].append(index)
    prefix_matches = {
        word: [
            i
            for end in range(len(word))
            for i in indices_by_word.get(word[: end + 1], ())
        ]
        for word in indices_by_word
    }
    longest_matches = F.array_distinct(
        F.regexp_extract_all(
            fill_null(text, ""), F.lit(f"(?=({build_trie_regex(indices_by_word)}))"), 1
        )
    )
    return F.array_distinct(
        F.flatten(
            F.transform(
                longest_matches, lambda word: lookup(prefix_matches, word, "array<int>")
            )
        )
    )


def _build_search_sql(pattern: str, ignore_case: bool) -> str:
    """Build a SQL predicate that searches for the pattern, embedded as a hex literal to avoid escaping."""
    if not ignore_case and not _REGEX_METACHARACTERS.search(pattern):
        return f"contains(text, string(X'{pattern.encode().hex()}'))"
    expanded_pattern = re.sub(
        r"\\.",
        lambda escape: _WORD_BOUNDARY if escape[0] == r"\b" else escape[0],
        pattern,
    )
    pattern_with_flags = f"(?dU{'i' if ignore_case else ''}){expanded_pattern}"
    return f"rlike(text, string(X'{pattern_with_flags.encode().hex()}'))"


def _eval_sql_on_text(column: str, sql: str) -> Column:
    """Evaluate SQL inside a lambda to bypass codegen, which would exceed the JVM method size limit for thousands of patterns."""
    return F.expr(f"transform(array(`{column}`), text -> {sql})[0]")
