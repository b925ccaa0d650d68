"""An inverted index from linked token pairs to the documents that contain them, stored as compressed bitmaps.

Documents are numbered, and the index has one row per pair and block of document numbers. A pair that occurs in every
document is therefore split into one row per block, so row size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.bitmaps import BLOCK_BITS, BLOCK_SIZE, Bitmaps
from viewtide.llm.support.tasks import (
    split_batches_by_bytes,
    slices_by_size,
    slices_by_value,
)
from viewtide.llm.token_alignment import ID_BITS
from viewtide.operators.skew import join_lookup
from viewtide.tasks import Columns, map_batches
from viewtide.workspace import materialize_to_scratch

_PARTIAL_POSTINGS_SCHEMA = "block bigint, pair bigint, planes binary"
_POSTINGS_SCHEMA = f"{_PARTIAL_POSTINGS_SCHEMA}, n_documents bigint, n_links bigint"
_POSTINGS_AT_ONCE, _BYTES_AT_ONCE = 2**20, 2**19


@dataclass(frozen=True)
class PairIndex:
    """The aligned ``documents``, keyed by ``doc_no``, and their ``postings``, keyed by ``pair`` and ``block``."""

    documents: DataFrame
    postings: DataFrame

    def pairs(self) -> DataFrame:
        """Return each linked ``pair`` with its ``a_id``, ``b_id`` and corpus-wide ``n_documents`` and ``n_links``.

        ``best`` flags the pairs with the most links for their ``b_id``, including ties. When two tokens end at the same
        offset, one is a suffix of the other, so the number of pairs is bounded by the vocabularies, not the corpus.
        """
        counts = self.postings.groupBy("pair").agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_links"))
        )
        with_ids = counts.withColumns(
            {"a_id": F.shiftright("pair", ID_BITS), "b_id": F.col("pair") % 2**ID_BITS}
        )
        return with_ids.withColumn(
            "best",
            F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")),
        )

    def scores(self) -> DataFrame:
        """Return each document with its ``n_links``, ``n_best`` (links flagged ``best``) and ``count_sum``.

        ``count_sum`` adds up the corpus-wide link count of each link's pair. Few best links or a low sum indicate that
        the two tokenizers split the document in unusual ways.
        """
        metrics = {
            "n_links": F.lit(1),
            "n_best": F.col("best"),
            "count_sum": F.col("n_links"),
        }
        return self.totals(
            self.pairs().select(
                "pair", *(metric.alias(name) for name, metric in metrics.items())
            )
        )

    def totals(self, values: DataFrame) -> DataFrame:
        """Return each document with the per-``pair`` integer columns of ``values`` summed over its links.

        Values are mapped back to documents through the postings, so no text is tokenized again.
        """
        value_cols = values.drop("pair").columns
        values = values.select(
            "pair", *(F.col(name).cast("bigint") for name in value_cols)
        )
        joined = join_lookup(
            self.postings.select("block", "pair", "planes"), values, ["pair"]
        ).drop("pair")
        partial_sums = map_batches(
            joined,
            _sum_document_contributions,
            ", ".join(f"{name} bigint" for name in ("doc_no", *value_cols)),
        )
        sums = partial_sums.groupBy("doc_no").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return (
            self.documents.drop(*value_cols)
            .join(sums, "doc_no", "left")
            .fillna(0, value_cols)
            .drop("doc_no")
        )


def build_pair_index(aligned: DataFrame) -> PairIndex:
    """Index the ``pairs`` and ``multiplicities`` columns of the ``align_tokens`` output, preserving other columns.

    Each task builds bitmaps for the documents it reads, and these are OR-merged per pair and block. The document count
    is the popcount of the OR of the bit planes; the link count comes from the popcounts of the individual planes.

    Rows are numbered as they are written to the shared scratch directory, so the numbers are stable if an executor is
    lost. Every row counts as a separate document, including duplicates and rows without an id. A row without pairs
    scores 0, an existing ``doc_no`` column is overwritten, and empty input gives an empty index.
    """
    numbered = materialize_to_scratch(
        aligned.withColumn("doc_no", F.monotonically_increasing_id())
    )
    partial_postings = map_batches(
        numbered.select("doc_no", "pairs", "multiplicities"),
        _build_partial_postings,
        _PARTIAL_POSTINGS_SCHEMA,
    )
    grouped = (
        partial_postings.repartition("block")
        .groupBy("block", "pair")
        .agg(F.collect_list("planes").alias("parts"))
    )
    postings = map_batches(
        grouped.sortWithinPartitions("block", "pair"), _merge_postings, _POSTINGS_SCHEMA
    )
    return PairIndex(
        numbered.drop("pairs", "multiplicities"), materialize_to_scratch(postings)
    )


def _build_partial_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for block in (
            batch[rows]
            for rows in slices_by_value(batch["doc_no"].to_numpy() >> BLOCK_BITS)
        ):
            for chunk in (
                block[rows]
                for rows in slices_by_size(
                    block["pairs"].value_lengths(), _POSTINGS_AT_ONCE
                )
            ):
                block_no, slot = np.divmod(chunk["doc_no"].to_numpy(), BLOCK_SIZE)
                pairs = chunk["pairs"].flatten().dictionary_encode()
                slots = slot.repeat(chunk["pairs"].value_lengths())
                n_pairs = len(pairs.dictionary)
                planes = Bitmaps.counting(
                    pairs.indices.to_numpy(),
                    slots,
                    chunk["multiplicities"].flatten().to_numpy(),
                    n_pairs,
                )
                yield {
                    "block": np.full(n_pairs, block_no[0]),
                    "pair": pairs.dictionary,
                    "planes": planes.to_arrow(),
                }


def _merge_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        row_bytes = np.bincount(
            pc.list_parent_indices(batch["parts"]),
            pc.binary_length(batch["parts"].flatten()),
        )
        for chunk in (
            batch[rows] for rows in slices_by_size(row_bytes, _BYTES_AT_ONCE)
        ):
            parent_rows = pc.list_parent_indices(chunk["parts"]).to_numpy()
            planes = Bitmaps.from_arrow(chunk["parts"].flatten()).united(
                parent_rows, len(chunk)
            )
            counts = {
                "n_documents": planes.flattened().counts(),
                "n_links": planes.counts(),
            }
            yield {
                "block": chunk["block"],
                "pair": chunk["pair"],
                "planes": planes.to_arrow(),
                **counts,
            }


def _sum_document_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate the postings' values per document within the task, before the shuffle."""
    for chunk in split_batches_by_bytes(batches, "planes", _BYTES_AT_ONCE):
        for block in (
            chunk[rows] for rows in slices_by_value(chunk["block"].to_numpy())
        ):
            row, slot, multiplicity = Bitmaps.from_arrow(block["planes"]).postings()
            used_slots = np.flatnonzero(np.bincount(slot))
            partial_sums = {
                "doc_no": block["block"][0].as_py() << BLOCK_BITS | used_slots
            }
            for name in set(block.column_names) - {"block", "planes"}:
                sums = np.zeros(BLOCK_SIZE, np.int64)
                np.add.at(sums, slot, block[name].to_numpy()[row] * multiplicity)
                partial_sums[name] = sums[used_slots]
            yield partial_sums
