"""Ranking and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column
from viewtide.operators.skew import join_lookup
from viewtide.workspace import materialize

# The largest limit that Spark pushes down to each task before the shuffle.
_LONGEST_PUSHED_LIMIT = 1000

# The maximum group size, in rows, that is numbered in a single task.
LARGEST_WINDOW = 20_000


def top_n(
    rows: DataFrame,
    n: int,
    order_by: Sequence[ColumnOrName],
    per: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall, ranked from 1. ``order_by`` should break all ties."""
    if n > _LONGEST_PUSHED_LIMIT:
        ranked = number_rows(rows, order_by, per, name).filter(F.col(name) <= n)
        return ranked.withColumn(name, F.col(name).cast("int"))
    if not per:
        return (
            rows.orderBy(*order_by)
            .limit(n)
            .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
        )
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= n)


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], per: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. The result is materialised.

    Group sizes are computed first. Small groups use a window function; large ones are range-partitioned across tasks.
    """
    if not per:
        return materialize(_number_across_ranges(rows, order_by, per, name))
    with_group_key = rows.withColumn("_group", F.struct(*per))
    large_groups = materialize(
        with_group_key.groupBy("_group").count().filter(F.col("count") > LARGEST_WINDOW)
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).cast("bigint")
    )
    if large_groups.isEmpty():
        return materialize(rows.withColumn(name, row_number))
    with_sizes = join_lookup(
        with_group_key,
        large_groups.withColumnRenamed("count", "_size"),
        ["_group"],
        "left",
    )
    small_group_rows = (
        with_sizes.filter(F.col("_size").isNull())
        .select(rows.columns)
        .withColumn(name, row_number)
    )
    large_group_rows = with_sizes.filter(F.col("_size").isNotNull()).select(
        rows.columns
    )
    return materialize(
        small_group_rows.union(
            _number_across_ranges(large_group_rows, order_by, per, name)
        )
    )


def _number_across_ranges(
    rows: DataFrame, order_by: Sequence[ColumnOrName], per: Sequence[str], name: str
) -> DataFrame:
    """Number each row by its position in a range partition, offset by its group's row count in earlier partitions.

    The checkpoint pins the partitions and positions, which could otherwise change if recomputed after executor loss.
    """
    partitioned = materialize(
        rows.repartitionByRange(*per, *order_by)
        .sortWithinPartitions(*per, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*per).orderBy("_range"))
    offsets = (
        partitioned.groupBy(F.struct(*per, "_range").alias("_piece"), *per, "_range")
        .agg(F.count("*").alias("_size"), F.max("_position").alias("_last"))
        .select("_piece", (cumulative_count - F.col("_last")).alias("_offset"))
    )
    with_offsets = join_lookup(
        partitioned.withColumn("_piece", F.struct(*per, "_range")), offsets, ["_piece"]
    )
    return with_offsets.select(
        *rows.columns, (F.col("_position") + F.col("_offset")).alias(name)
    )


def collect_ordered_list(value: ColumnOrName, position: ColumnOrName) -> Column:
    """Collect values into an array ordered by position. Use on groups of bounded size, such as ``top_n`` results."""
    entries = F.struct(
        as_column(position).alias("position"), as_column(value).alias("value")
    )
    return F.sort_array(F.collect_list(entries))["value"]
