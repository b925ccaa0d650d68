"""Lookup and regex expressions for word lists, with a per-row cost that does not grow with the list size."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEYS_PER_BUCKET = 4
_MAX_LINEAR_BRANCHES = 8


def nested_literal(value: object, value_type: str) -> Column:
    """Build a literal from nested lists and dicts. Sending one JSON string avoids the per-element calls of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(value)), value_type)


def lookup(
    mapping: Mapping[str, object], key: Column, value_type: str = "string"
) -> Column:
    """Return the value for ``key``, or null. Spark scans maps linearly, so the keys are hashed into small buckets."""
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)]
    for map_key, value in mapping.items():
        buckets[zlib.crc32(map_key.encode()) % len(buckets)][map_key] = value
    hash_table = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return F.try_element_at(
        hash_table[(F.crc32(key.cast("binary")) % len(buckets)).cast("int")], key
    )


def build_trie_regex(words: Iterable[str]) -> str:
    """Build a trie-structured regex matching any of ``words``, longest match first. Requires at least one word."""
    words = sorted(set(words))
    prefix = commonprefix(words)
    suffixes = [word[len(prefix) :] for word in words]
    branches = [
        (char, build_trie_regex(group))
        for char, group in groupby(filter(None, suffixes), lambda suffix: suffix[0])
    ]
    return re.escape(prefix) + (
        _build_alternation(branches) + "?" * ("" in suffixes) if branches else ""
    )


def _build_alternation(branches: list[tuple[str, str]]) -> str:
    """Build a regex alternation from branches sorted by first character, using binary search when there are many."""
    if len(branches) <= _MAX_LINEAR_BRANCHES:
        return f"(?:{'|'.join(pattern for _, pattern in branches)})"
    lower = branches[: len(branches) // 2]
    upper = branches[len(branches) // 2 :]
    lower_range = rf"[\x{{0}}-\x{{{ord(lower[-1][0]):x}}}]"
    return f"(?:(?={lower_range}){_build_alternation(lower)}|(?!{lower_range}){_build_alternation(upper)})"
