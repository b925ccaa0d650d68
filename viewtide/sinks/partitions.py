"""Dynamic partition overwrite for idempotent jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import session_setting


def use_full_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE coalescing so small shuffles use all cores, for writes dominated by per-file overhead."""
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )


def replace_partitions(
    rows: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str,
    **options: object,
) -> None:
    """Rebalance before ``overwrite_partitions`` so small partitions get one file each and skewed ones are split."""
    overwrite_partitions(
        rows.hint("rebalance", *partition_cols),
        folder,
        partition_cols,
        file_format,
        **options,
    )


def overwrite_partitions(
    rows: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str,
    **options: object,
) -> None:
    """Overwrite only the partitions of ``folder`` that are present in ``rows``."""
    writer = (
        rows.write.format(file_format).partitionBy(*partition_cols).mode("overwrite")
    )
    with use_full_parallelism(rows.sparkSession):
        writer.options(partitionOverwriteMode="dynamic", **options).save(folder)
