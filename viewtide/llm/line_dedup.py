"""Removing repeated passages by overlapping windows of lines, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import bind_once, fill_null
from viewtide.llm.support.text import hash_128, document_key
from viewtide.operators.skew import join_aggregate
from viewtide.workspace import materialize_to_scratch

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_SPANS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from the ``text`` of ``documents`` every line that a later occurrence of a window of lines covers.

    A window is ``window_lines`` consecutive lines that are not blank, compared without the white space around them.
    Its first occurrence is that in the smallest ``doc_id``, and there the earliest; a repeat within a document is a
    later one too. Blank lines inside a removed window go with it.

    Returns every row with its own columns, the shortened ``text``, the ``removed_spans`` (``first`` and ``last`` line,
    from 0) and ``n_removed_lines``. Those two replace columns of the same name; other names cannot clash.

    Null texts, empty texts and those with too few lines stay as they are, and a text that loses all lines is empty.
    Long texts are read to their end. Repeated rows are one document and get the same result. A null id sorts last,
    and texts under one id sort by their hash. No documents give no rows.
    """
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    marked = join_aggregate(
        keyed, find_repeated_spans(documents, window_lines), ["document"], "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    text = F.col("row.text")
    result = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("spans"), text).otherwise(
                _remove_line_spans(text, F.col("spans"))
            ),
        )
        .withField("removed_spans", spans)
        .withField(
            "n_removed_lines",
            F.aggregate(
                spans, F.lit(0), lambda n, span: n + span.last - span.first + 1
            ),
        )
    )
    return marked.select(result.alias("row")).select("row.*")


def find_repeated_spans(documents: DataFrame, window_lines: int) -> DataFrame:
    """For each ``document`` that repeats a window, the ``spans`` of lines to remove, merged and in order."""
    windows = materialize_to_scratch(_hash_line_windows(documents, window_lines))
    place = F.struct("document", "first")
    origins = windows.groupBy("window").agg(
        F.min(place).alias("origin"), F.count("*").alias("occurrences")
    )
    repeats = join_aggregate(
        windows, origins.filter(F.col("occurrences") > 1), ["window"]
    )
    later = repeats.filter(place != F.col("origin")).groupBy("document")
    return later.agg(
        bind_once(
            F.sort_array(F.collect_set(F.struct("first", "last"))), _merge_spans
        ).alias("spans")
    )


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """One row per ``window``: its hash, its ``document``, and its ``first`` and ``last`` line."""

    def hashed(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS))).alias("hash"),
        )

    def windows_of(lines: Column) -> Column:
        def starting(line: Column, at: Column) -> Column:
            hashes = [lines[at + step].hash for step in range(window_lines)]
            last = lines[at + window_lines - 1].number
            return F.struct(
                hash_128(*hashes).alias("window"),
                line.number.alias("first"),
                last.alias("last"),
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))),
            starting,
        )

    lines = F.transform(F.split(fill_null("text", ""), "\n"), hashed)
    filled = F.filter(lines, lambda line: line.hash != F.xxhash64(F.lit("")))
    keyed = documents.select(document_key().alias("document"), "text")
    return keyed.select("document", F.inline(bind_once(filled, windows_of)))


def _merge_spans(spans: Column) -> Column:
    """Join sorted windows that overlap or touch. Windows that start later also end later."""
    opening = F.filter(
        spans,
        lambda span, at: fill_null(span.first > F.get(spans, at - 1).last + 1, True),
    )
    closing = F.filter(
        spans,
        lambda span, at: fill_null(F.get(spans, at + 1).first > span.last + 1, True),
    )
    return F.zip_with(
        opening,
        closing,
        lambda start, end: F.struct(start.first.alias("first"), end.last.alias("last")),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def between_spans(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span.last + 1), 0)
        ends = F.array_append(spans.first, F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(bind_once(F.split(text, "\n"), between_spans), "\n")
