"""Date coverage, freshness and row count reconciliation per channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.functions.dates import Period, year_month
from viewtide.operators.series import (
    SERIES_KEY,
    HotVideos,
    get_days_and_hot_videos,
    fill_channel,
    normalize_snapshots,
)
from viewtide.workspace import materialize


def get_channel_days(snapshots: DataFrame) -> DataFrame:
    """Return the distinct ``(channel, view_date)`` pairs. Rows are deduplicated before dates are parsed."""
    raw_days = fill_channel(snapshots).select("channel", "view_date").distinct()
    return (
        normalize_snapshots(raw_days.withColumn("file_path", F.lit("")))
        .select("channel", "view_date")
        .distinct()
    )


def get_latest_days(snapshots: DataFrame) -> DataFrame:
    """Return each channel's ``latest_date``."""
    return (
        get_channel_days(snapshots)
        .groupBy("channel")
        .agg(F.max("view_date").alias("latest_date"))
    )


def get_latest_days_and_hot_videos(snapshots: DataFrame) -> tuple[DataFrame, HotVideos]:
    """Compute the results of ``get_latest_days`` and ``find_hot_videos`` in a single scan."""
    channel_days, hot_videos = get_days_and_hot_videos(snapshots)
    return (
        channel_days.groupBy("channel").agg(F.max("view_date").alias("latest_date")),
        hot_videos,
    )


def get_latest_day(snapshots: DataFrame) -> date | None:
    """Return the latest date across all channels, or ``None`` if the series is empty."""
    return get_channel_days(snapshots).agg(F.max("view_date")).first()[0]


def get_common_dates(channel_days: DataFrame) -> list[date]:
    """Return the dates common to all channels, latest first, from any DataFrame with ``channel`` and ``view_date``.

    Each channel's dates are shuffled as one set, bounded by the date range. A null sentinel date counts all channels.
    """
    date_sets = channel_days.groupBy("channel").agg(
        F.collect_set("view_date").alias("days")
    )
    exploded = date_sets.select(
        "channel",
        F.explode(F.array_append("days", F.lit(None).cast("date"))).alias("view_date"),
    )
    channel_counts = dict(
        exploded.groupBy("view_date").agg(F.count("channel")).collect()
    )
    total_channels = channel_counts.pop(None, 0)
    return sorted(
        (day for day, count in channel_counts.items() if count == total_channels),
        reverse=True,
    )


def window_coverage(
    channel_days: DataFrame, window: Period, min_percent: int = 80
) -> DataFrame:
    """Compare each channel's collected days in ``window`` with the number expected up to its latest date."""
    coverage = channel_days.groupBy("channel").agg(
        F.min("view_date").alias("first_date"),
        F.max("view_date").alias("last_date"),
        F.count_if(window.covers("view_date")).cast("int").alias("collected_days"),
    )
    expected = (
        F.datediff(F.least("last_date", F.lit(window.last)), F.lit(window.first)) + 1
    )
    return coverage.withColumns(
        {
            "expected_days": expected,
            "low_coverage": F.col("collected_days") * 100 < expected * min_percent,
        }
    )


def daily_row_counts(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated ``row_count`` per channel and day."""
    keys = normalize_snapshots(snapshots).select(*SERIES_KEY).distinct()
    return keys.groupBy("channel", "view_date").agg(F.count("*").alias("row_count"))


def catalog_counts(videos: DataFrame) -> DataFrame:
    """Count each channel's catalog videos and how many are flagged as Shorts."""
    return videos.groupBy("channel").agg(
        F.count("*").alias("video_count"), F.count_if("is_short").alias("shorts_count")
    )


def channel_freshness(
    snapshots: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the row count, lag behind the freshest channel and catalog size for every channel in any input."""
    channel_stats = materialize(
        daily_row_counts(snapshots)
        .groupBy("channel")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("view_date").alias("latest_date"),
        )
    )
    max_date = channel_stats.agg(F.max("latest_date")).scalar()
    return (
        channel_stats.withColumn("days_behind", F.datediff(max_date, "latest_date"))
        .join(catalog_counts(videos), "channel", "full")
        .join(channels.select("channel"), "channel", "full")
        .fillna(0, ["row_count", "video_count", "shorts_count"])
    )


def reconcile_row_counts(
    source_counts: DataFrame, loaded_counts: DataFrame
) -> DataFrame:
    """Compare the source file and loaded ``row_count`` per channel and day, and summarize by month."""
    source = source_counts.withColumnRenamed("row_count", "in_file")
    joined = source.join(loaded_counts, ["channel", "view_date"], "full")
    return joined.groupBy("channel", year_month("view_date").alias("year_month")).agg(
        F.count("in_file").alias("source_files"),
        total("in_file").alias("source_rows"),
        F.count("row_count").alias("loaded_days"),
        total("row_count").alias("loaded_rows"),
        F.count_if(F.col("in_file") != F.zeroifnull("row_count")).alias(
            "differing_days"
        ),
    )
