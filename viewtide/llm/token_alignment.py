"""Align the output of two tokenizers on the same texts by token end byte offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.llm.subwords import HuggingFaceModel, SentencePieceModel, TokenizerFile
from viewtide.llm.support.segments import MAX_BATCH_BYTES, SegmentedTexts
from viewtide.llm.support.tasks import split_batches_by_bytes, slices_by_size
from viewtide.tasks import Columns, map_batches

# A token pair is packed into one integer: the second tokenizer's id in the low ID_BITS bits, the first one's above.
ID_BITS = 32

_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
    "pairs array<bigint>, multiplicities array<int>"
)
_ENCODED_BYTES, _ASSEMBLED_SEGMENTS = 2**18, 2**17


def align_tokens(documents: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Encode the ``text`` of each row of ``documents``, prefixed with a space, with two tokenizers and align the tokens.

    When a token from ``a`` and a token from ``b`` end at the same byte offset, they are *linked* and end a *group*. No
    special tokens are added, and special token strings are treated as ordinary text.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, the ``groups`` with their ids formatted
    as ``a1,a2|b1;a3|b2,b3``, and the distinct linked ``pairs`` (``a_id << 32 | b_id``) in ascending order with their
    ``multiplicities``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenization does not round-trip byte for
    byte. Long texts are not truncated. Duplicate rows and null ids are aligned like any other row, extra columns are
    ignored, and empty input returns no rows.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            yield from _align_texts(
                batch["doc_id"], batch["text"], (a.model(), b.model())
            )

    text = fill_null(F.try_validate_utf8("text"), "").alias("text")
    return map_batches(
        documents.select(F.col("doc_id").cast("bigint"), text),
        align_batches,
        _ALIGNMENT_SCHEMA,
    )


def _align_texts(
    doc_ids: pa.Array,
    texts: pa.Array,
    models: tuple[HuggingFaceModel | SentencePieceModel, ...],
) -> Iterator[Columns]:
    """Align each distinct segment only once, which is safe because both tokenizers split at segment boundaries."""
    segments = SegmentedTexts.of(
        texts, " ", all(model.cuts_at_words for model in models)
    )
    chunks = list(
        slices_by_size(pc.binary_length(segments.distinct), _ENCODED_BYTES)
    ) or [slice(0)]
    aligned = pa.concat_batches(
        [_align_segments(segments.distinct[chunk], models) for chunk in chunks]
    )
    pairs = np.sort(aligned["pairs"].flatten().unique().to_numpy())
    links = pa.ListArray.from_arrays(
        aligned["pairs"].offsets,
        pc.index_in(aligned["pairs"].flatten(), pa.array(pairs)),
    )
    mismatched, n_a, n_b = (
        np.asarray(aligned[name], np.int64) for name in ("misspelled", "n_a", "n_b")
    )
    n_links = np.asarray(links.value_lengths(), np.int64)

    for doc_slice in slices_by_size(np.diff(segments.starts), _ASSEMBLED_SEGMENTS):
        doc_segments = segments.of_texts(doc_slice)
        doc_segments = doc_segments.emptied(doc_segments.totals(mismatched) > 0)
        n_groups = doc_segments.totals(n_links)
        doc_index = np.arange(len(n_groups)).repeat(n_groups)
        keys, counts = np.unique(
            doc_index << 32 | links.take(doc_segments.codes).flatten().to_numpy(),
            return_counts=True,
        )
        offsets = np.searchsorted(keys >> 32, np.arange(len(n_groups) + 1))
        yield {
            "doc_id": doc_ids[doc_slice],
            "n_a": doc_segments.totals(n_a),
            "n_b": doc_segments.totals(n_b),
            "n_groups": n_groups,
            "groups": _join_strings(
                aligned["groups"].take(doc_segments.codes), doc_segments.starts, ";"
            ),
            "pairs": pa.ListArray.from_arrays(offsets, pairs[keys.astype(np.uint32)]),
            "multiplicities": pa.ListArray.from_arrays(
                offsets, counts.astype(np.int32)
            ),
        }


def _align_segments(
    segments: pa.Array, models: tuple[HuggingFaceModel | SentencePieceModel, ...]
) -> pa.RecordBatch:
    """Return each segment's token counts, groups and pairs, or flag it as ``misspelled`` if it does not round-trip."""
    texts = segments.to_pylist()
    expected_bytes = segments.cast(pa.binary())
    encoded = [pa.array(model.encode(texts), pa.list_(pa.int32())) for model in models]
    decoded = [
        _join_strings(model.token_bytes.take(ids.values), ids.offsets, b"")
        for model, ids in zip(models, encoded)
    ]
    mismatched = pc.or_(
        *(pc.not_equal(actual_bytes, expected_bytes) for actual_bytes in decoded)
    )
    a, b = encoded = [
        pc.if_else(mismatched, pa.scalar([], ids.type), ids) for ids in encoded
    ]

    ids = [side.flatten().to_numpy().astype(np.int64) for side in encoded]
    end_offsets = [
        pc.binary_length(model.token_bytes).to_numpy()[side].cumsum()
        for model, side in zip(models, ids)
    ]
    _, last_a, last_b = np.intersect1d(
        *end_offsets, assume_unique=True, return_indices=True
    )
    group_strings = [
        _join_strings(pa.array(side).cast(pa.string()), np.r_[0, last + 1], ",")
        for side, last in zip(ids, (last_a, last_b))
    ]
    group_offsets = np.searchsorted(last_a, a.offsets.to_numpy())
    return pa.record_batch(
        {
            "misspelled": mismatched,
            "n_a": a.value_lengths(),
            "n_b": b.value_lengths(),
            "groups": _join_strings(
                pc.binary_join_element_wise(*group_strings, "|"), group_offsets, ";"
            ),
            "pairs": pa.ListArray.from_arrays(
                group_offsets, ids[0][last_a] << ID_BITS | ids[1][last_b]
            ),
        }
    )


def _join_strings(
    values: pa.Array, offsets: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)
