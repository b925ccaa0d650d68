"""SimHash near-duplicate detection using a range join on per-segment bit counts of the fingerprints.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count vectors is a lower
bound on the Hamming distance between their fingerprints. A range join on those vectors therefore misses no match.

The dimensions are split across two grids. Vectors within distance ``d`` are within ``d // 2`` in at least one grid, so
each vector probes a few dozen cells instead of the tens of thousands needed to search all dimensions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.support.forest import UnionFind
from viewtide.llm.support.tasks import map_texts
from viewtide.llm.support.text import document_key
from viewtide.llm.support.tiles import Tile, join_in_tiles
from viewtide.operators.components import connected_components
from viewtide.operators.ranking import top_n
from viewtide.operators.skew import join_aggregate
from viewtide.tasks import Columns, map_batches
from viewtide.workspace import materialize_to_scratch

HASH_SEED = 42

_GRID_BITS = 32
_SHINGLES_PER_BATCH = 2**15


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    segment_bits: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) into connected components of matching fingerprints.

    Two fingerprints match if they differ in at most ``max_distance`` bits. Returns each row's ``doc_id``, its
    ``fingerprint``, the smallest id in its group as ``component_id``, and a ``kept`` flag for the document to retain.

    Null and blank texts have fingerprint 0, which is matched like any other; long texts are not truncated.
    Duplicate rows get the same result. Null ids sort last, and texts that share an id sort by hash. Other columns
    are ignored, and empty input gives empty output.
    """
    hashed, components = _group(
        documents, shingle_words, BitCountGrid(segment_bits, max_distance), tile_size
    )
    lookup = join_aggregate(
        components, _get_group_representatives(components), ["root"]
    ).select("fingerprint", "leader")
    grouped = hashed.join(lookup, "fingerprint")
    is_kept = (F.col("document") == F.col("leader")).alias("kept")
    return grouped.select(
        "document.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    segment_bits: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Return exactly one row per ``group_by_simhash`` group: the ``kept`` document, with all its columns."""
    _, components = _group(
        documents, shingle_words, BitCountGrid(segment_bits, max_distance), tile_size
    )
    representatives = _get_group_representatives(components).select(
        F.col("leader").alias("document")
    )
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated = top_n(
        keyed, 1, [F.to_json(F.col("row").dropFields("text"))], ["document"]
    )
    return deduplicated.join(representatives, "document", "left_semi").select("row.*")


def fingerprint(text: ColumnOrName, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on ASCII whitespace,
    and only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    return map_texts(
        text, partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


@dataclass(frozen=True)
class BitCountGrid:
    """Grid index for a range join on the bit counts of ``segment_bits``-bit segments.

    Shorter segments give finer grids. Each count vector is packed into one 64-bit word, with every segment replaced by
    its count in unary. The Manhattan distance between two vectors then equals the Hamming distance between their words.
    """

    segment_bits: int
    max_distance: int

    def __post_init__(self) -> None:
        if _GRID_BITS % self.segment_bits:
            raise ValueError(f"segment_bits must divide {_GRID_BITS}")

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Convert unsigned fingerprints to packed count vectors."""
        points = np.zeros_like(fingerprints)
        for shift in range(0, 64, self.segment_bits):
            counts = np.bitwise_count(self._segment(fingerprints, shift)).astype(
                np.uint64
            )
            points |= ((1 << counts) - 1) << shift
        return points

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Assign each fingerprint to its own cell in each grid and to all lower cells within the grid's radius.

        Two points within the radius share the cell at their elementwise minimum, and their steps to it sum to their
        distance. One of them is at most half the radius from that cell, so only such rows need ``answers`` set.
        """
        radius = self.max_distance // 2
        for batch in batches:
            members = batch["fingerprint"].to_numpy()
            points = self.embed(members.view(np.uint64))
            for grid, cells in enumerate(np.divmod(points, 1 << _GRID_BITS)):
                rows = np.arange(len(members))
                last_shift = np.zeros(len(members), int)
                for steps in range(radius + 1):
                    if steps:
                        rows, cells, last_shift = self._step_down(
                            rows, cells, last_shift
                        )
                    is_target = np.full(len(rows), 2 * steps <= radius)
                    yield {
                        "bucket": cells.view(np.int64) * 2 + grid,
                        "member": members[rows],
                        "answers": is_target,
                    }

    def verify(self, batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        """Filter each tile's pairs by the lower bound, then by exact distance, and return spanning forest edges."""
        members = batch["member"].to_numpy()
        fingerprints = members.view(np.uint64)
        points = self.embed(fingerprints)
        union_find = UnionFind(members)
        for query_rows, target_rows in tiles:
            is_candidate = (
                np.bitwise_count(points[query_rows, None] ^ points[target_rows])
                <= self.max_distance
            )
            left, right = (
                is_candidate & (query_rows[:, None] != target_rows)
            ).nonzero()
            if len(left):
                left, right = query_rows[left], target_rows[right]
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= self.max_distance
                )
                union_find.link(left[is_match], right[is_match])
        roots = union_find.roots()
        is_non_root = roots != union_find.members
        return {"high": union_find.members[is_non_root], "low": roots[is_non_root]}

    def _segment(self, words: np.ndarray, shift: int) -> np.ndarray:
        return (words >> shift) & ((1 << self.segment_bits) - 1)

    def _step_down(
        self, rows: np.ndarray, cells: np.ndarray, last_shift: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Decrement one more count, taking dimensions in ascending order so that no cell is generated twice."""
        neighbors = []
        for shift in range(0, _GRID_BITS, self.segment_bits):
            unary = self._segment(cells, shift)
            eligible = (unary > 0) & (last_shift <= shift)
            top_bit = (unary[eligible] + 1) >> 1 << shift
            neighbors.append(
                (
                    rows[eligible],
                    cells[eligible] ^ top_bit,
                    np.full(len(top_bit), shift),
                )
            )
        return tuple(map(np.concatenate, zip(*neighbors)))


def link_fingerprints(
    fingerprints: DataFrame, grid: BitCountGrid, tile_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``root``, the smallest in its group. Roots themselves are omitted."""
    probes = map_batches(
        fingerprints.select("fingerprint"),
        grid.visits,
        "bucket long, member long, answers boolean",
    )
    edges = join_in_tiles(
        probes.withColumn("asks", F.lit(True)),
        grid.verify,
        "high long, low long",
        tile_size,
    )
    return connected_components(edges).select(
        F.col("high").alias("fingerprint"), F.col("low").alias("root")
    )


def _group(
    documents: DataFrame, shingle_words: int, grid: BitCountGrid, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key and ``fingerprint``, and each fingerprint's ``first`` document and ``root``."""
    hashed = materialize_to_scratch(
        documents.select(
            document_key().alias("document"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize_to_scratch(
        hashed.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = link_fingerprints(distinct, grid, tile_size)
    return hashed, distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _get_group_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first").alias("leader"))
