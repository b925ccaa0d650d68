"""Write daily snapshots as CSV, partitioned by day and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import format_compact_date
from viewtide.schemas import SEVEN_COLUMNS, SNAPSHOT_HEADER
from viewtide.sinks.delimited import write_csv_partitions


def _folders() -> list[Column]:
    """Return aliased copies of the partition keys, because Spark omits partition columns from data files."""
    return [
        format_compact_date("view_date").alias("day"),
        F.col("channel").alias("channel_name"),
    ]


def write_snapshots(
    snapshots: DataFrame,
    root: str,
    channel_days: DataFrame,
    header: Sequence[str] = SEVEN_COLUMNS,
) -> None:
    """Overwrite the ``channel_days`` partitions under ``root``, as ``day=yyyyMMdd/channel_name=NAME/*.csv``."""
    data_cols = (
        (
            format_compact_date("view_date")
            if name == "view_date"
            else F.col(SNAPSHOT_HEADER[name])
        ).alias(name)
        for name in header
    )
    partitions = channel_days.select(*_folders())
    write_csv_partitions(
        snapshots.select(*data_cols, *_folders()),
        root,
        partitions.columns,
        rebuilt=partitions,
    )
