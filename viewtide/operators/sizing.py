"""Size partitions by row count.

Spark sizes tasks by compressed input bytes. Counters and words compress to a tenth of their in-memory size in a sort
or hash table, so these workloads are sized by row count instead. None of this affects query results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.session import session_setting

ROWS_PER_TASK_CONF_KEY = "spark.viewtide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for at most ``spark.viewtide.rowsPerTask`` rows each: 1 or a multiple of the core count."""
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / cores) * cores if min_tasks > 1 else 1


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``n_rows`` rows. No-op if one task is enough."""
    num_tasks = estimate_num_tasks(df.sparkSession, n_rows)
    return df.repartition(num_tasks, *keys) if num_tasks > 1 else df


def scan_by_row_count(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a Parquet table with ``read_fn``, sizing input splits by row count as far as its row groups allow.

    A task that feeds a shuffle of more than 200 partitions buffers all its rows in memory, and a default split can
    have tens of millions. The row count reads no columns, and the caller's session config is not modified.
    """
    df = read_fn(spark)
    num_tasks = estimate_num_tasks(spark, df.count())
    if num_tasks <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    # File splits are planned at execution time, but use the config of the session that opened the files.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_PARTITIONS_CONF_KEY, str(num_tasks))
    # Joining to an empty DataFrame binds the result to the caller's session. Unlike a union, it leaves no alias in the
    # plan, which would prevent exchange reuse when the result is used twice.
    empty_df = spark.sql("VALUES (1)").select().limit(0)
    return empty_df.join(read_fn(scan_session), F.lit(True), "right")


@contextmanager
def shuffles_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Set the shuffle partition count for about ``n_rows`` rows for every shuffle executed inside the block.

    Unlike ``repartition_by_row_count``, this keeps partial aggregation before the shuffle, so hot keys cause no skew.
    """
    with ExitStack() as stack:
        if (num_tasks := estimate_num_tasks(spark, n_rows)) > 1:
            stack.enter_context(
                session_setting(spark, "spark.sql.shuffle.partitions", str(num_tasks))
            )
            stack.enter_context(
                session_setting(
                    spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
                )
            )
        yield
