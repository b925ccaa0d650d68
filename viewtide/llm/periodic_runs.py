"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

Every run has a period that is the longest Lyndon word at its position, under either the word order or the inverse
order (Bannai et al., "The 'Runs' Theorem", 2017). This leaves two candidates per word. Each is extended to the right
using the document's suffix tree and to the left using that of the reversed document, in constant time for any period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.suffix_trees import END, SuffixTrees, next_smaller_indices
from viewtide.llm.support.tasks import split_batches_by_bytes, sanitize_utf8
from viewtide.tasks import Columns, map_batches

_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)
# Small enough for the suffix tree arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 2**17


def find_runs(
    documents: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find periodic runs of words in each row of ``documents`` (``doc_id``, ``text``), without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a span of at least ``min_length`` words that
    repeats its smallest period at least ``min_repeats`` times and cannot be extended in either direction.

    Returns ``doc_id``, ``n_words``, ``runs`` (0-based ``start``, ``length``, ``period``) sorted by start and period,
    and the ``collapsed`` text: the words joined by spaces, excluding the ``n_dropped`` words that fall after the first
    period of any run. Overlapping and nested runs are all reported.

    Null, empty and blank texts have no runs and collapse to the empty string. Long texts are not truncated, and memory
    use is proportional to their word count. Duplicate rows and null ids get no special handling, other columns are
    ignored, and empty input gives an empty result.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")

    def analyze_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            yield {
                "doc_id": chunk["doc_id"],
                **_analyze_texts(chunk["text"], min_length, min_repeats),
            }

    return map_batches(
        documents.select(
            F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        ),
        analyze_batches,
        _RUNS_SCHEMA,
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Reduce the output of ``find_runs`` to statistics and digests for comparing two corpora or two job runs.

    Returns ``doc_id``, ``n_runs``, and the longest run's ``start``, ``length``, ``period`` and ``exponent_milli``
    (repeat count times 1000, rounded down), or nulls if there is none. Ties are broken by earliest start, then shortest
    period. ``runs_sha256`` hashes one ``start,length,period`` line per run, ``collapsed_sha256`` the collapsed text.
    """
    by_length = F.transform(
        "runs", lambda run: F.struct((-run.length).alias("shortness"), run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    return runs_df.withColumn("longest", F.array_min(by_length).run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.call_function(
            "div", 1000 * F.col("longest.length"), F.col("longest.period")
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def _analyze_texts(texts: pa.Array, min_length: int, min_repeats: int) -> Columns:
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty)
    parent_rows = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    word_offsets = np.searchsorted(parent_rows, np.arange(len(texts) + 1))

    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy() + END + 1, word_offsets, END
    )
    start, length, period = _find_symbol_runs(symbols, min_length, min_repeats)
    run_offsets = np.searchsorted(start, word_offsets + np.arange(len(word_offsets)))
    text_idx = np.arange(len(texts)).repeat(np.diff(run_offsets))
    word_idx = start - text_idx - 1
    runs = pa.StructArray.from_arrays(
        [word_idx - word_offsets[text_idx], length, period], _RUN_FIELDS
    )

    drop_starts, drop_ends = (
        np.bincount(word_idx + offset, minlength=len(words) + 1)
        for offset in (period, length)
    )
    retained_idx = np.flatnonzero(np.cumsum(drop_starts - drop_ends)[:-1] == 0)
    retained_offsets = np.searchsorted(retained_idx, word_offsets)
    return {
        "n_words": np.diff(word_offsets),
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "n_dropped": np.diff(word_offsets - retained_offsets),
        "collapsed": pc.binary_join(
            pa.ListArray.from_arrays(
                retained_offsets, words.take(retained_idx).cast(pa.string())
            ),
            " ",
        ),
    }


def _find_symbol_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the runs' start, length and period, sorted. Each sequence must have ``END`` before and after it."""
    forward = SuffixTrees(symbols)
    backward = SuffixTrees(symbols[::-1])
    runs_per_order = []
    for ranks in (forward.ranks, -forward.ranks):
        ends = next_smaller_indices(
            ranks
        )  # The longest Lyndon word at a position ends at the next smaller suffix.
        root = np.flatnonzero((ends < len(symbols)) & (symbols != END))
        end, period = ends[root], ends[root] - root
        left_extension = backward.common_lengths(
            len(symbols) - root, len(symbols) - end
        )
        length = left_extension + period + forward.common_lengths(root, end)
        is_first_root = (left_extension < period) & (
            length >= np.maximum(min_length, min_repeats * period)
        )
        runs_per_order.append(
            [
                column[is_first_root]
                for column in (root - left_extension, length, period)
            ]
        )
    start, _, period = runs = np.hstack(runs_per_order)
    return runs[:, np.lexsort([period, start])]
