"""Compute cumulative row offsets within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 13


def add_shuffled_offsets(
    df: DataFrame, group_col: str, keys: Sequence[str], length_col: str, seed: int
) -> DataFrame:
    """Add ``offset``, the sum of ``length_col`` over the preceding rows of each group in pseudorandom order.

    ``group_col`` must be non-null, and ``keys`` must be unique within a group. Rows are ordered by key hash, whose top
    bits split each group into equal ranges. Prefix sums are computed per range in parallel, and only the range totals
    are combined. The result is independent of partitioning, so a recomputed task produces the same offsets.
    """
    bucketed = df.withColumn("_order", F.xxhash64(F.lit(seed), *keys))
    bucketed = bucketed.withColumn("_range", F.shiftright("_order", 64 - _RANGE_BITS))
    range_start = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_total")
    totals = bucketed.groupBy(group_col, "_range").agg(
        F.sum(length_col).alias("_total")
    )
    starts = totals.select(group_col, "_range", range_start.alias("_start"))
    local_offset = F.sum(length_col).over(
        Window.partitionBy(group_col, "_range").orderBy("_order", *keys)
    ) - F.col(length_col)
    joined = bucketed.withColumn("_within", local_offset).join(
        starts, [group_col, "_range"]
    )
    return joined.select(
        *df.columns, (F.col("_start") + F.col("_within")).alias("offset")
    )
