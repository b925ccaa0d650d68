"""Exact token counting with a fast path that skips BPE merges for words known to be a single token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.llm.subwords import HuggingFaceModel, SentencePieceModel, TokenizerFile
from viewtide.llm.support.segments import MAX_BATCH_BYTES, SegmentedTexts
from viewtide.llm.support.tasks import split_batches_by_bytes, sanitize_utf8
from viewtide.tasks import Columns, map_batches

_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, n_whole_tokens bigint"
_SEGMENT_BATCH_SIZE = 2**17


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Count the tokens in each row of ``documents`` (``doc_id``, ``text``), matching the tokenizer's own library.

    Pre-tokens returned by ``find_whole_tokens`` count as one token directly; only the rest go through the merges. No
    tokens are added, truncated or padded, and special token strings follow the library's default handling. Requires
    no shuffle.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, ``n_tokens``, and ``n_whole_tokens``, the number of tokens that
    took the fast path.

    Null and empty texts have zero bytes and zero tokens, and long texts are counted in full. Invalid UTF-8 bytes are
    encoded as replacement characters. Duplicate rows and null ids are counted like any other row, extra columns are
    ignored, and empty input returns no rows.
    """
    whole_tokens = find_whole_tokens(tokenizer)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = tokenizer.model()
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            segments = SegmentedTexts.of(
                batch["text"], model.prefix, model.cuts_at_words
            )
            n_whole, n_merged = map(
                segments.totals,
                _count_segment_tokens(segments.distinct, model, whole_tokens),
            )
            passthrough = {name: batch[name] for name in ("doc_id", "n_bytes")}
            yield passthrough | {
                "n_tokens": n_whole + n_merged,
                "n_whole_tokens": n_whole,
            }

    n_bytes = fill_null(F.octet_length("text"), 0).cast("bigint").alias("n_bytes")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), n_bytes, sanitize_utf8("text").alias("text")
    )
    return map_batches(texts, count_batches, _COUNTS_SCHEMA)


def find_whole_tokens(tokenizer: TokenizerFile) -> frozenset[str]:
    """Return the vocabulary strings that merge into a single token when encoded on their own.

    Vocabulary membership does not guarantee this: the merges may split the string differently, or its token may only
    occur inside a word. Each string is therefore run through the merges once, before any document is read.
    """
    model = tokenizer.model()
    return frozenset(
        string for string in model.strings() if model.count_merged(string) == 1
    )


def _count_segment_tokens(
    segments: pa.Array,
    model: HuggingFaceModel | SentencePieceModel,
    whole_tokens: frozenset[str],
) -> np.ndarray:
    """Return two rows of per-segment counts: whole tokens, and tokens produced by the remaining pre-tokens."""
    counts = np.zeros((len(segments), 2), np.int64)
    count_merged = cache(model.count_merged)

    def count_segment(segment: str) -> tuple[int, int]:
        pre_tokens = model.pre_tokens(segment)
        if pre_tokens is None:
            return 0, model.count_with_specials(segment)
        merged_counts = [
            count_merged(pre_token)
            for pre_token in pre_tokens
            if pre_token not in whole_tokens
        ]
        return len(pre_tokens) - len(merged_counts), sum(merged_counts)

    for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        chunk = slice(start, start + _SEGMENT_BATCH_SIZE)
        counts[chunk] = list(map(count_segment, segments[chunk].to_pylist()))
        count_merged.cache_clear()
    return counts.T
