"""Detection of license notices and SPDX tags with a single Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import string_array
from viewtide.llm.license_expressions import (
    LicenseGrant,
    LicenseTerms,
    evaluate_postfix,
    tokenize_with_offsets,
    get_license_terms,
    to_postfix,
)
from viewtide.llm.support.tasks import map_texts

# Common license notice phrases, mapped to their labels.
NOTICES = {
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "cc0 1.0": "cc0",
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted, free of charge": "mit",
    "apache license, version 2": "apache-2",
    "apache license 2.0": "apache-2",
    "apache.org/licenses/license-2.0": "apache-2",
    "bsd 2-clause license": "bsd-2-clause",
    "bsd 3-clause license": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license, version 2": "gpl-2",
    "gnu general public license, version 3": "gpl-3",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution 4.0": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

# Confidence that a document declares a license, given a single finding of each kind.
CONFIDENCE = {"tag": 0.99, "notice": 0.9, "broken_tag": 0.5}

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_CASE_FOLD_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_AFTER_TAG = re.compile(r"[ \t:=\"']*")
_SCAN_SCHEMA = (
    "n_words bigint, "
    "findings array<struct<word: bigint, kind: string, phrase: string, labels: array<string>, strictness: int>>"
)


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Detect the licenses declared in each row of ``documents`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A notice matches
    wherever its words appear consecutively. After an ``SPDX-License-Identifier`` tag, the rest of the line is
    evaluated as an expression; a malformed one is reported as a ``broken_tag`` with unknown terms. A notice inside an
    evaluated expression is still reported, but with a null ``strictness`` because the expression already covers it.

    Returns ``doc_id``, ``n_words``, the ordered ``findings`` (zero-based start ``word``, ``kind``, ``phrase``,
    ``labels`` and ``strictness``), their sorted distinct ``labels``, their most restrictive ``terms`` (or null), and
    ``score``, the confidence that the document declares a license.

    Null and empty texts have no words and score 0, and long texts are not truncated. Findings that overlap or start
    at the same word are all reported. Duplicate rows and null ids are scanned like any other row, other columns are
    ignored, and empty input produces an empty result.
    """
    scanned = documents.select(
        "doc_id",
        map_texts("text", _LicenseScanner(notices).scan, _SCAN_SCHEMA).alias("scan"),
    )
    findings = F.col("scan.findings")
    confidence_by_kind = F.create_map(
        *(F.lit(part) for entry in CONFIDENCE.items() for part in entry)
    )
    p_no_license = F.aggregate(
        findings,
        F.lit(1.0),
        lambda acc, finding: acc * (1 - confidence_by_kind[finding.kind]),
    )
    terms = F.get(
        string_array(terms.name.lower() for terms in LicenseTerms),
        F.array_max(findings.strictness),
    )
    return scanned.select(
        "doc_id",
        "scan.*",
        distinct_labels(findings).alias("labels"),
        terms.alias("terms"),
        (1 - p_no_license).alias("score"),
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted distinct labels in an array of findings."""
    return F.sort_array(F.array_distinct(F.flatten(findings.labels)))


def _normalize_words(text: str) -> tuple[str, int]:
    """Return the lowercased words as a space-delimited, padded string (one character per byte), and the word count."""
    words = text.encode().translate(_CASE_FOLD_TABLE).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]) -> None:
        self._notices = dict(notices)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, label in (*self._notices.items(), (SPDX_TAG, None)):
            normalized, n_words = _normalize_words(phrase)
            automaton.add_word(
                normalized,
                (normalized.encode("latin-1").decode().strip(), n_words, label),
            )
        automaton.make_automaton()
        return automaton

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized, n_words = _normalize_words(text)
        findings = []
        tags = []
        prev_end = 0
        word_offset = 0
        for end, (phrase, length, label) in self._automaton.iter(normalized):
            word_offset = word_offset + normalized.count(" ", prev_end, end)
            prev_end = end
            if label is None:
                tags.append(range(word_offset - length, word_offset))
            else:
                findings.append(
                    (
                        word_offset - length,
                        "notice",
                        phrase,
                        [label],
                        get_license_terms(label),
                    )
                )
        expression_words, tag_findings = set(), []
        for finding, word_range in _parse_spdx_tags(text, tags) if tags else ():
            tag_findings.append(finding)
            expression_words.update(word_range)
        notice_findings = (
            (*notice[:-1], None) if notice[0] in expression_words else notice
            for notice in findings
        )
        return n_words, sorted([*notice_findings, *tag_findings])


def _parse_spdx_tags(text: str, tags: list[range]) -> Iterator[tuple[tuple, range]]:
    """Yield each tag's finding and the word range of its expression, which never extends past the next tag.

    Each tag is given as a range of word indices.
    """
    boundary_words = {word for tag in tags for word in (tag[0], tag[-1])}
    char_spans = {
        index: word.span()
        for index, word in enumerate(_WORD.finditer(text))
        if index in boundary_words
    }
    for tag, end in zip(
        tags, [*(char_spans[next_tag[0]][0] for next_tag in tags[1:]), len(text)]
    ):
        start = _AFTER_TAG.match(text, char_spans[tag[-1]][1]).end()
        tokens = list(tokenize_with_offsets(text, start, end))
        try:
            kind, grant = "tag", evaluate_postfix(
                to_postfix(token for token, _ in tokens)
            )
            n_words = len(_WORD.findall(text, start, tokens[-1][1]))
        except ValueError:
            kind, grant, n_words = (
                "broken_tag",
                LicenseGrant(frozenset(), LicenseTerms.UNKNOWN),
                0,
            )
        yield (tag.start, kind, SPDX_TAG, sorted(grant.labels), grant.terms), range(
            tag.stop, tag.stop + n_words
        )
