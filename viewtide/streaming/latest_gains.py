"""Streaming job that maintains each video's latest view count and gain from incoming snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.series import (
    VIDEO_KEY,
    HotVideos,
    by_day,
    build_daily_series,
    add_diffs_with_gap,
    get_latest_rows,
    dedup_and_partition_by_video,
)
from viewtide.schemas import VIEW_COUNTERS
from viewtide.sinks.layers import LayeredTable
from viewtide.sources.tables import stream_table
from viewtide.streaming.runner import process_available_batches

_SCHEMA = (
    "channel string, video_id string, view_date date, view_count bigint, view_diff bigint, diff_days int, "
    "observations array<struct<view_date: date, view_count: bigint, file_path: string>>"
)


def _compute_latest_gains(series_df: DataFrame) -> DataFrame:
    """Return each video's latest row with its diff and the deduplicated ``observations`` for its two latest days.

    Older rows cannot affect the result, so this is enough state to handle late, duplicate and corrected rows.
    """
    observation = F.struct("view_date", "view_count", "file_path")
    with_previous_df = add_diffs_with_gap(series_df).withColumn(
        "previous", F.lag(observation).over(by_day())
    )
    return get_latest_rows(with_previous_df).withColumn(
        "observations", F.array_compact(F.array(observation, "previous"))
    )


def _merge_gains(gains: DataFrame) -> DataFrame:
    observations_df = gains.select(*VIDEO_KEY, F.inline("observations"))
    no_hot_videos = HotVideos(n_rows=2 * gains.count())
    return _compute_latest_gains(
        dedup_and_partition_by_video(
            observations_df, VIEW_COUNTERS, no_hot_videos, keep_path=True
        )
    )


def _open_gains_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    return LayeredTable(spark, f"{output_dir}/latest_gains", _SCHEMA, _merge_gains)


def update_gains(batch_df: DataFrame, output_dir: str) -> None:
    """Append the latest gains for the videos in a micro-batch of snapshots. No other videos are read or written."""
    _open_gains_table(batch_df.sparkSession, output_dir).append(
        _compute_latest_gains(build_daily_series(batch_df, keep_path=True))
    )


def stream_latest_gains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update each video's latest view count and gain in ``latest_gains/`` from new ``video_snapshots``."""
    snapshots_df = stream_table(
        spark, data_dir, "video_snapshots", landing_dir, files_per_batch
    )
    process_available_batches(
        snapshots_df, lambda batch_df: update_gains(batch_df, output_dir), output_dir
    )
    return _open_gains_table(spark, output_dir).read().drop("observations")
