"""Cohort analysis: select videos published in one period and measure their view gains in another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import TOKYO_TZ, Period, local_date
from viewtide.operators.gains import period_gains
from viewtide.operators.ranking import number_rows, top_n
from viewtide.operators.series import VIDEO_KEY


def select_cohort(
    videos: DataFrame, publish_period: Period, zone: str = TOKYO_TZ
) -> DataFrame:
    """Select the videos whose ``published_date`` in time zone ``zone`` falls within ``publish_period``."""
    return videos.filter(publish_period.covers_instant("published_at", zone)).select(
        *VIDEO_KEY,
        "title",
        local_date("published_at", zone).alias("published_date"),
        "duration_seconds",
        "available",
    )


def compute_cohort_gains(
    cohort: DataFrame,
    snapshots: DataFrame,
    window: Period,
    hot_videos: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join the cohort to its view gains in ``window``, on both channel and video ID."""
    return cohort.join(
        period_gains(snapshots, window, cohort, hot_videos), list(VIDEO_KEY)
    )


def find_missing_videos(cohort: DataFrame, gains: DataFrame) -> DataFrame:
    """Return the cohort videos with no usable snapshot, usually because they were deleted or made private."""
    return cohort.join(gains, list(VIDEO_KEY), "left_anti")


def rank_cohort(gains: DataFrame) -> DataFrame:
    """Rank all videos within each channel by views gained."""
    ranked = number_rows(
        gains, [F.desc("views_gained"), "video_id"], ["channel"], "rank_no"
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def top_gains_with_ties(gains: DataFrame, size: int = 50) -> DataFrame:
    """Return each channel's top ``size`` videos by views gained. Ties share a ``rank_no``."""
    top_videos = top_n(
        gains, size, [F.desc("views_gained"), "video_id"], per=["channel"]
    )
    return top_videos.withColumn(
        "rank_no",
        F.rank().over(Window.partitionBy("channel").orderBy(F.desc("views_gained"))),
    )


def find_rediscovered_videos(
    gains: DataFrame, min_views: int = 10_000, size: int = 20
) -> DataFrame:
    """Return each channel's top videos by share of views gained in the window, excluding those below ``min_views``."""
    eligible = gains.filter(F.col("views_at_end") >= min_views)
    return top_n(
        eligible,
        size,
        [F.desc_nulls_last("gain_share_pct"), "video_id"],
        per=["channel"],
    )
