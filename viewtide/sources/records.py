"""Streaming JSON and CSV parsers that isolate malformed records so the rest of the file can still be read."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Collection, Iterator, Mapping
from itertools import chain
from typing import BinaryIO

Record = dict[str, object]

_CHUNK_BYTES = 2**20
_ARRAY_START = re.compile(rb"(?:\xef\xbb\xbf)?\s*\[")
# A string ends at a quote followed by a delimiter, or at end of line. Any other quote means it is unterminated.
_STRING = rb'"(?:[^"\\\n]++|\\.)*+(?:"(?=\s*+(?:[,:\]}]|\Z))|(?!"))'
# Matches through the next bracket or comma outside a string. A quote that does not start a string is a literal byte.
_TO_NEXT_MARK = re.compile(
    rb'(?:[^"\\\[\]{},]++|' + _STRING + rb'|"|\\["\\]?)*+([\[\]{},]|\Z)'
)
_OPENING = {b"]": b"[", b"}": b"{"}
_NOT_UTF8 = re.compile("[\udc80-\udcff]")


def array_elements(file: BinaryIO) -> Iterator[Record]:
    """Split a JSON array by tracking bracket nesting, and yield each ``element`` as raw bytes.

    To recover from malformed input, a closing bracket also closes any unclosed nested brackets, and an object found
    where a key is expected starts a new element. Yields a ``fault`` of ``not_array`` if the file does not start with
    an array, or ``cut_off`` if the array is truncated.
    """
    tokens = _split_on_json_delimiters(file)
    if not _ARRAY_START.fullmatch(b"".join(next(tokens))):
        yield {"fault": "not_array"}
        return
    element = bytearray()
    bracket_stack = bytearray()
    prev_delimiter = b"["
    array_closed = False
    for segment, delimiter in tokens:
        if (
            delimiter == b"{"
            and prev_delimiter == b","
            and bracket_stack.endswith(b"{")
            and not segment.strip()
        ):
            yield {"element": bytes(element)}
            element, bracket_stack = bytearray(), bytearray()
        if delimiter in (b",", b"]", b"") and not bracket_stack:
            array_closed |= delimiter == b"]"
            if complete_element := bytes(element + segment).strip():
                yield {"element": complete_element}
            element.clear()
        else:
            element += segment + delimiter
            if delimiter in _OPENING.values():
                bracket_stack += delimiter
            elif delimiter in _OPENING and _OPENING[delimiter] in bracket_stack:
                del bracket_stack[bracket_stack.rindex(_OPENING[delimiter]) :]
        prev_delimiter = delimiter
    if bracket_stack or not array_closed:
        yield {"fault": "cut_off"}


def named_cells(
    file: BinaryIO, columns: Mapping[str, str], required: Collection[str]
) -> Iterator[Record]:
    """Yield CSV records as dicts, using ``columns`` to map header names to output column names.

    Headers are matched case-insensitively and in any order; values are returned unchanged. Yields a ``fault`` of
    ``wrong_header`` if a ``required`` header is missing, or ``malformed`` for each record that cannot be parsed.
    """
    csv.field_size_limit(sys.maxsize)
    records = _parse_csv_records(
        io.TextIOWrapper(file, "utf-8-sig", "surrogateescape", newline="")
    )
    header = [name.strip().casefold() for name in next(records, None) or []]
    column_indices = {
        name: header.index(name.casefold())
        for name in columns
        if name.casefold() in header
    }
    if not column_indices.keys() >= set(required):
        yield {"fault": "wrong_header"}
        return
    for fields in records:
        if (
            fields is None
            or len(fields) != len(header)
            or any(map(_NOT_UTF8.search, fields))
        ):
            yield {"fault": "malformed"}
        else:
            yield {
                columns[name]: fields[index] for name, index in column_indices.items()
            }


def _split_on_json_delimiters(file: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (preceding bytes, delimiter) for each unquoted bracket or comma, then the remainder with no delimiter."""
    remainder = b""
    while chunk := file.read(max(_CHUNK_BYTES, len(remainder))):
        for match in _TO_NEXT_MARK.finditer(remainder + chunk):
            if not match[1]:
                remainder = match[0]
                break
            yield match[0][:-1], match[1]
    yield remainder, b""


def _parse_csv_records(lines: Iterator[str]) -> Iterator[list[str] | None]:
    """Yield the fields of each CSV record, or None if its quoting is invalid. Empty lines are skipped.

    Lines consumed by an unterminated quote are reparsed as individual records. Only the last one, where the error was
    detected, may start a multiline record, which keeps parsing time linear in the file size.
    """
    consumed_lines, retry_lines = [], []

    def track_line(line: str) -> str:
        consumed_lines.append(line)
        return line

    while True:
        try:
            for fields in csv.reader(
                map(track_line, chain(retry_lines, lines)), strict=True
            ):
                consumed_lines.clear()
                if fields:
                    yield fields
            return
        except csv.Error:
            yield None
            for line in consumed_lines[1:-1]:
                yield from _parse_csv_records(iter([line]))
            retry_lines = consumed_lines[1:][-1:]
            consumed_lines.clear()
