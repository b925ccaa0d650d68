"""Tiled all-pairs join within buckets that never shuffles the pairs themselves.

A bucket's query members (``asks``) form the rows of a matrix and its candidate members (``answers``) form the columns.
The matrix is split into tiles of about ``tile_size`` by ``tile_size``, and each tile is a separate group. This spreads
a skewed bucket over many tasks and limits each task to a few tiles in memory, while still comparing every query with
every candidate exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.skew import join_lookup
from viewtide.tasks import Columns, map_batches


class Tile(NamedTuple):
    """Batch row indices of the queries (``askers``) and candidates (``answerers``) to compare."""

    askers: np.ndarray
    answerers: np.ndarray

    def distinct_pairs(self) -> np.ndarray:
        """Return a mask that selects each unordered pair of different rows once, for ``self_join_in_tiles``."""
        on_diagonal = self.askers[0] == self.answerers[0]
        return (self.askers[:, None] < self.answerers) | (not on_diagonal)


TileComparator = Callable[[pa.RecordBatch, list[Tile]], Columns]


def join_in_tiles(
    members: DataFrame, compare: TileComparator, schema: str, tile_size: int
) -> DataFrame:
    """Apply ``compare`` to all tiles, passing it one record batch and the complete tiles in that batch at a time.

    ``members`` must have the integer columns ``bucket`` and ``member``, the boolean columns ``asks`` and ``answers``,
    and any columns ``compare`` needs. It is scanned twice, the first time to compute bucket sizes.
    """
    return _compare_assigned_tiles(_assign_tiles(members, tile_size), compare, schema)


def self_join_in_tiles(
    members: DataFrame, compare: TileComparator, schema: str, tile_size: int
) -> DataFrame:
    """Self-join variant of ``join_in_tiles`` for symmetric comparisons. Needs no role columns and half the tiles."""
    with_both_roles = members.withColumns({"asks": F.lit(True), "answers": F.lit(True)})
    return _compare_assigned_tiles(
        _assign_tiles(with_both_roles, tile_size, upper_half=True), compare, schema
    )


def _compare_assigned_tiles(
    tiled_df: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_tiles(batches):
            if tiles := _tiles_with_pairs(batch):
                yield compare(batch, tiles)

    return map_batches(
        tiled_df.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile"),
        compare_batches,
        schema,
    )


def _assign_tiles(
    members: DataFrame, tile_size: int, upper_half: bool = False
) -> DataFrame:
    """Replicate each query across one row of its bucket's tile grid, and each candidate across one column."""
    grid_shapes = members.groupBy("bucket").agg(
        F.ceil(F.count_if("asks") / tile_size).alias("_height"),
        F.ceil(F.count_if("answers") / tile_size).alias("_width"),
    )
    with_shape = join_lookup(
        members,
        grid_shapes.filter(F.greatest("_height", "_width") > 1),
        ["bucket"],
        "left",
    )
    height = F.greatest("_height", F.lit(1))
    width = F.greatest("_width", F.lit(1))
    row = F.pmod(F.xxhash64("member"), height)
    column = F.pmod(F.xxhash64("member"), width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    column_tiles = F.sequence(column, height * width - 1, width)
    is_query = F.col("asks")
    is_candidate = F.col("answers")
    tile = F.col("tile")
    tiles = (
        F.when(~is_candidate, row_tiles)
        .when(~is_query, column_tiles)
        .otherwise(F.array_union(row_tiles, column_tiles))
    )
    roles = {
        "asks": is_query & (F.floor(tile / width) == row),
        "answers": is_candidate & (tile % width == column),
    }
    tiled_df = with_shape.withColumn("tile", F.explode(tiles))
    if upper_half:
        tiled_df = tiled_df.filter(F.floor(tile / width) <= tile % width)
    return tiled_df.withColumns(roles).drop("_height", "_width")


def _tile_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            if last_tile_start := _tile_start_indices(pending)[-1]:
                yield pending[:last_tile_start]
            batch = pa.concat_batches([pending[last_tile_start:], batch])
        pending = batch
    if pending is not None:
        yield pending


def _tiles_with_pairs(batch: pa.RecordBatch) -> list[Tile]:
    starts = _tile_start_indices(batch)
    ends = np.r_[starts[1:], len(batch)]
    is_query, is_candidate = (
        batch[role].to_numpy(zero_copy_only=False) for role in ("asks", "answers")
    )
    has_pairs = (
        (ends - starts > 1)
        & np.logical_or.reduceat(is_query, starts)
        & np.logical_or.reduceat(is_candidate, starts)
    )
    return [
        Tile(
            start + is_query[start:end].nonzero()[0],
            start + is_candidate[start:end].nonzero()[0],
        )
        for start, end in zip(starts[has_pairs].tolist(), ends[has_pairs].tolist())
    ]
