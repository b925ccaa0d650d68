"""Pack documents into padded batches using optimal length bucketing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.support.copies import (
    MAX_COPIES_PER_RUN,
    explode_duplicates,
    join_with_skew_handling,
    compress_duplicates,
)
from viewtide.llm.support.offsets import add_shuffled_offsets
from viewtide.llm.support.tasks import get_bytes_and_offsets, slices_by_size
from viewtide.llm.support.text import document_key
from viewtide.llm.tokenizer import Tokenizer
from viewtide.session import session_setting
from viewtide.tasks import Columns, group_offsets, map_batches, rebatch_by_group
from viewtide.workspace import materialize_to_scratch

_BATCH = ("batch_id", "bucket", "padded_length")
_LISTS = {
    "doc_ids": "doc_id",
    "copy_nos": "copy_no",
    "token_starts": "token_start",
    "lengths": "n_tokens",
}
_TOKENS_AT_ONCE = 2**20


def pack_batches(
    documents: DataFrame,
    tokenizer: Tokenizer,
    pad_id: int | None = None,
    **plan_options: int,
) -> DataFrame:
    """Run the equivalent of ``plan_batches`` followed by ``fill_batches``, tokenizing each text only once.

    The intermediate token ids are compressed and stored in the shared scratch directory.
    """
    length = (F.octet_length("ids") / tokenizer.id_type.itemsize).cast("bigint")
    with session_setting(
        documents.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        encoded = materialize_to_scratch(
            _encode_documents(documents, tokenizer).withColumn("length", length)
        )
    return _fill_encoded_batches(
        encoded.drop("length"),
        plan_batches_from_lengths(encoded.drop("ids"), **plan_options),
        tokenizer,
        pad_id,
    )


def plan_batches(
    documents: DataFrame, tokenizer: Tokenizer, **plan_options: int
) -> DataFrame:
    """Run ``plan_batches_from_lengths`` on ``documents`` (``doc_id``, ``text``). Tokens are counted, not shuffled."""
    counted = documents.select(
        document_key().alias("document"), tokenizer.count("text").alias("length")
    )
    return plan_batches_from_lengths(counted, **plan_options)


def plan_batches_from_lengths(
    counted: DataFrame,
    *,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign each ``document`` to batch slots based on its ``length`` in tokens, returning one row per sequence.

    A document longer than ``max_length`` is split into several sequences, never truncated. Bucket boundaries minimize
    padding over the whole corpus. Each bucket is randomly shuffled and split into batches of at most ``token_budget``
    tokens, including padding. Only the last batch of a bucket can be partially filled.

    Returns ``doc_id``, ``text_hash``, ``copy_no``, the sequence's ``token_start`` and ``n_tokens``, its ``bucket``,
    ``padded_length`` and ``padding``, and its ``batch_id`` and ``slot``. All indices are 0-based.

    Duplicate rows are packed once per occurrence and distinguished by ``copy_no``; ``text_hash`` distinguishes texts
    whose id is null or reused. A null or empty text yields one row with 0 tokens and a null bucket and batch. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and max_length must lie between 1 and token_budget"
        )
    counted = materialize_to_scratch(
        compress_duplicates(counted.select("document", "length"))
    )
    length = F.col("length")
    start = F.col("token_start")
    n_tokens = F.col("n_tokens")
    sequences = (
        counted.filter(length > 0)
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_length))),
        )
        .select(
            "document",
            "first_copy",
            "copies",
            start,
            F.least(length - start, F.lit(max_length)).alias("n_tokens"),
        )
    )
    histogram = dict(
        sequences.groupBy(n_tokens).agg(F.sum("copies")).collect()
    )  # at most max_length rows
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    batched = _assign_batches(sequences, histogram, boundaries, token_budget, seed)
    empty_docs = explode_duplicates(
        counted.filter(length == 0).repartition("document", "first_copy")
    )
    empty_docs = empty_docs.withColumns({"token_start": length, "n_tokens": length})
    return batched.unionByName(empty_docs, allowMissingColumns=True).select(
        *(
            "document.doc_id",
            "document.text_hash",
            "copy_no",
            start,
            n_tokens,
            "bucket",
            "padded_length",
        ),
        *((F.col("padded_length") - n_tokens).alias("padding"), "batch_id", "slot"),
    )


def fill_batches(
    documents: DataFrame,
    plan: DataFrame,
    tokenizer: Tokenizer,
    pad_id: int | None = None,
) -> DataFrame:
    """Build training batches from a plan, padding with ``pad_id`` (by default the first unused token id).

    Returns ``batch_id``, ``bucket`` and ``padded_length``, plus the sequences' ``doc_ids``, ``copy_nos``,
    ``token_starts``, ``lengths`` and padded ``input_ids`` in slot order. Texts without tokens are omitted.

    Tokens stay packed during the shuffle, and are only unpacked and padded once their batch is colocated.
    """
    return _fill_encoded_batches(
        _encode_documents(documents, tokenizer), plan, tokenizer, pad_id
    )


def _encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return documents.select(
        document_key().alias("document"), tokenizer.packed_ids("text").alias("ids")
    )


def _fill_encoded_batches(
    encoded: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int | None
) -> DataFrame:
    join_key = F.struct("document.doc_id", "document.text_hash").alias("key")
    id_bytes = tokenizer.id_type.itemsize
    assignments = materialize_to_scratch(
        plan.dropna(subset=["batch_id"]).withColumn(
            "key", F.struct("doc_id", "text_hash")
        )
    )
    deduplicated = encoded.select(join_key, "ids").dropDuplicates(["key"])
    joined = join_with_skew_handling(
        assignments,
        deduplicated,
        "key",
        much_repeated=assignments.filter(F.col("copy_no") >= MAX_COPIES_PER_RUN),
    )
    ids = F.substr(
        "ids",
        (F.col("token_start") * id_bytes + 1).cast("int"),
        (F.col("n_tokens") * id_bytes).cast("int"),
    )
    partitioned = joined.select(
        *_BATCH, "slot", *_LISTS.values(), ids.alias("ids")
    ).repartition("batch_id")
    # Spark sends thousands of rows to Python at a time, off-heap. To limit memory use, each row holds one sequence
    # rather than a whole batch, and sorting by hash keeps the long-sequence buckets from arriving together.
    sorted_df = partitioned.sortWithinPartitions(
        F.xxhash64("batch_id"), "batch_id", "slot"
    )
    schema_df = partitioned.select(
        *_BATCH, *(F.array(field).alias(name) for name, field in _LISTS.items())
    )
    pad = partial(
        _pad_batches,
        id_type=tokenizer.id_type,
        pad_id=tokenizer.size if pad_id is None else pad_id,
    )
    return map_batches(
        sorted_df,
        pad,
        f"{schema_df.schema.toNullable().toDDL()}, input_ids array<array<int>>",
    )


def _pad_batches(
    sequences: Iterator[pa.RecordBatch], id_type: np.dtype, pad_id: int
) -> Iterator[Columns]:
    """Assemble padded batches. The input sequences must be grouped by batch and sorted by slot."""
    chunks = (
        batch[rows]
        for batch in sequences
        for rows in slices_by_size(batch["padded_length"], _TOKENS_AT_ONCE)
    )
    for chunk in rebatch_by_group(chunks, "batch_id"):
        offsets = group_offsets(chunk["batch_id"])
        padded_lengths = chunk["padded_length"].to_numpy()
        lengths = chunk["n_tokens"].to_numpy()
        is_token = np.tile([True, False], len(padded_lengths)).repeat(
            np.column_stack([lengths, padded_lengths - lengths]).ravel()
        )
        ids = np.full(len(is_token), pad_id, np.int32)
        ids[is_token] = get_bytes_and_offsets(chunk["ids"])[0].view(id_type)
        slot_columns = {name: chunk[field] for name, field in _LISTS.items()}
        slot_columns["input_ids"] = pa.ListArray.from_arrays(
            np.r_[0, padded_lengths.cumsum()], ids
        )
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in slot_columns.items()
        }
        yield {name: chunk[name].take(offsets[:-1]) for name in _BATCH} | list_columns


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` padded lengths that minimize total padding for a histogram of sequence lengths.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the ``j`` shortest lengths in ``k`` buckets,
    taken over all start positions of the last bucket. Ties are broken by the earliest start.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_starts = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        best_starts[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for k in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_starts[k, end]
    return boundaries[::-1]


def _assign_batches(
    sequences: DataFrame,
    histogram: Mapping[int, int],
    boundaries: list[int],
    token_budget: int,
    seed: int,
) -> DataFrame:
    """Number the sequences within each bucket and derive their batch id and slot from that position."""
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    first_batch_ids = list(
        accumulate(
            (
                -(-int(size) // batch_size)
                for size, batch_size in zip(bucket_sizes, batch_sizes)
            ),
            initial=0,
        )
    )
    bucket = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    padded_length, batch_size, first_batch_id = (
        F.get(F.lit(values).cast("array<bigint>"), F.col("bucket"))
        for values in (boundaries, batch_sizes, first_batch_ids)
    )
    with_offsets = add_shuffled_offsets(
        sequences.withColumn("bucket", bucket),
        "bucket",
        ["document", "first_copy", "token_start"],
        "copies",
        seed,
    )
    position = F.col("offset") + F.col("copy_no") - F.col("first_copy")
    batch_id = first_batch_id + F.call_function("div", position, batch_size)
    return explode_duplicates(with_offsets).withColumns(
        {
            "padded_length": padded_length,
            "batch_id": batch_id,
            "slot": position % batch_size,
        }
    )
