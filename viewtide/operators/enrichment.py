"""Add catalog metadata and display columns to any DataFrame with a ``video_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty
from viewtide.functions.dates import TOKYO_TZ, local_date
from viewtide.functions.labels import gain_label
from viewtide.functions.videos import classify_video_type, thumbnail_url, watch_url


def add_titles(
    df: DataFrame, videos: DataFrame, fallback: Column | None = None
) -> DataFrame:
    """Add the catalog ``title``, using ``fallback`` if the video is not in the catalog or its title is null."""
    joined = df.join(videos.select("video_id", "title"), "video_id", "left")
    return (
        joined
        if fallback is None
        else joined.withColumn("title", F.coalesce("title", fallback))
    )


def enrich_videos(df: DataFrame, videos: DataFrame, zone: str = TOKYO_TZ) -> DataFrame:
    """Add ``title`` (defaulting to the video ID), ``published_date``, ``video_type`` and the catalog ``thumbnail``."""
    metadata = videos.select(
        "video_id", "title", "published_at", "duration_seconds", "thumbnail"
    )
    return df.join(metadata, "video_id", "left").withColumns(
        {
            "title": F.coalesce(null_if_empty("title"), "video_id"),
            "published_date": local_date("published_at", zone),
            "video_type": classify_video_type("duration_seconds"),
        }
    )


def add_urls(df: DataFrame) -> DataFrame:
    """Add ``video_url`` and ``thumbnail_url``, preferring an existing ``thumbnail`` value."""
    thumbnail_cols = ["thumbnail"] if "thumbnail" in df.columns else []
    return df.withColumns(
        {
            "video_url": watch_url("video_id"),
            "thumbnail_url": F.coalesce(*thumbnail_cols, thumbnail_url("video_id")),
        }
    )


def add_trend_labels(df: DataFrame, title_length: int = 55) -> DataFrame:
    """Add ``short_title``, truncated to fit a table cell, and a ``gain_label`` for ``view_diff``."""
    return df.withColumns(
        {
            "short_title": F.substring("title", 1, title_length),
            "gain_label": gain_label("view_diff"),
        }
    )
