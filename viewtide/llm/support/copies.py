"""Helpers for handling heavily duplicated rows without data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.skew import join_aggregate

MAX_COPIES_PER_RUN = 1024


def compress_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into runs of at most ``MAX_COPIES_PER_RUN`` copies.

    Each run has its length in ``copies`` and its start index in ``first_copy``. Duplicates are pre-aggregated before
    the shuffle. Including ``first_copy`` in a later shuffle key spreads a heavily duplicated row over many tasks.
    Runs depend only on the counts, not on the input partitioning.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    runs = counts.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), copies - 1, F.lit(MAX_COPIES_PER_RUN))),
    )
    return runs.withColumn(
        "copies", F.least(copies - first_copy, F.lit(MAX_COPIES_PER_RUN))
    )


def explode_duplicates(runs: DataFrame) -> DataFrame:
    """Expand runs into one row per copy, with ``copy_no`` as its index among all copies of that row."""
    first_copy = F.col("first_copy")
    return runs.withColumn(
        "copy_no", F.explode(F.sequence(first_copy, first_copy + F.col("copies") - 1))
    )


def join_with_skew_handling(
    references: DataFrame, lookup: DataFrame, key: str, much_repeated: DataFrame
) -> DataFrame:
    """Join ``references`` to ``lookup``, which holds one large row per ``key``.

    Spreading a hot key across tasks costs a second shuffle of all lookup rows, so it is done only when
    ``much_repeated`` is non-empty.
    """
    return (
        lookup.join(references, key)
        if much_repeated.isEmpty()
        else join_aggregate(references, lookup, [key])
    )
