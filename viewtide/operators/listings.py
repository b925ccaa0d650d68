"""Extract uploads, video details and playlists from landed API response pages.

The ``flatten`` functions process every input page, so pass them the pages of only one run per channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.functions.dates import TOKYO_TZ, local_text, parse_instant
from viewtide.functions.videos import duration_seconds, is_short
from viewtide.operators.responses import (
    failed_pages,
    explode_page_items,
    filter_by_resource,
)
from viewtide.operators.skew import join_lookup


def _video_id() -> Column:
    return F.coalesce("item.contentDetails.videoId", "item.snippet.resourceId.videoId")


def _deduplicate_items(items: DataFrame, item_id: Column, name: str) -> DataFrame:
    """Keep the first item per channel and id, ordered by page number and position within the page."""
    items_with_id = items.withColumn(name, item_id).dropna(subset=[name])
    first_item = F.min_by("item", F.struct("page_no", "item_no", "request_key"))
    return items_with_id.groupBy(name, "channel").agg(first_item.alias("item"))


def flatten_uploads(pages: DataFrame) -> DataFrame:
    """Return each channel's deduplicated uploads with title and publish time."""
    return _deduplicate_items(
        explode_page_items(pages, "uploads"), _video_id(), "video_id"
    ).select(
        "channel",
        "video_id",
        "item.snippet.title",
        parse_instant("item.contentDetails.videoPublishedAt").alias("published_at"),
    )


def flatten_video_details(
    pages: DataFrame, per_channel: bool = False, include_days: bool = False
) -> DataFrame:
    """Return each video's title, publish time and duration from its latest details item."""
    keys = ["video_id", "channel"] if per_channel else ["video_id"]
    latest_item = F.max_by(
        "item", F.struct("run_at", "page_no", "item_no", "channel", "request_key")
    )
    items = (
        explode_page_items(pages, "details")
        .withColumn("video_id", F.col("item.id"))
        .filter(F.col("video_id") != "")
    )
    return (
        items.groupBy(*keys)
        .agg(latest_item.alias("item"))
        .select(
            *keys,
            "item.snippet.title",
            parse_instant("item.snippet.publishedAt").alias("published_at"),
            duration_seconds("item.contentDetails.duration", include_days).alias(
                "duration_seconds"
            ),
        )
    )


def build_video_master(pages: DataFrame, time_zone: str = TOKYO_TZ) -> DataFrame:
    """Return each channel's uploads with local publish time, duration and Shorts flag."""
    durations = flatten_video_details(pages, per_channel=True).select(
        "video_id", "channel", "duration_seconds"
    )
    return (
        flatten_uploads(pages)
        .join(durations, ["video_id", "channel"], "left")
        .select(
            "channel",
            "video_id",
            "title",
            local_text("published_at", time_zone).alias("published_jst"),
            "duration_seconds",
            is_short("duration_seconds").alias("is_short"),
        )
    )


def flatten_playlists(pages: DataFrame) -> DataFrame:
    """Return each channel's deduplicated playlists with title, description and the item count reported by the API."""
    return _deduplicate_items(
        explode_page_items(pages, "playlists"), F.col("item.id"), "playlist_id"
    ).select(
        "channel",
        "playlist_id",
        F.col("item.snippet.title").alias("playlist_title"),
        fill_null("item.snippet.description", "").alias("playlist_description"),
        F.col("item.contentDetails.itemCount").alias("item_count"),
    )


def get_playlist_fetch_status(pages: DataFrame) -> DataFrame:
    """Return each listed playlist, with a ``failure`` reason if any page of its items failed."""
    failures = (
        failed_pages(filter_by_resource(pages, "playlist_items"))
        .groupBy(F.col("request_key").alias("playlist_id"), "channel")
        .agg(F.min("reason").alias("failure"))
    )
    playlists = flatten_playlists(pages).select(
        "playlist_id", "channel", "playlist_title"
    )
    return playlists.join(failures, ["playlist_id", "channel"], "left")


def flatten_memberships(pages: DataFrame, fetch_status: DataFrame) -> DataFrame:
    """Return one row per item of each playlist from ``get_playlist_fetch_status``.

    Playlists with a fetch failure are excluded entirely.
    """
    complete_playlists = fetch_status.filter(F.col("failure").isNull()).drop("failure")
    items = explode_page_items(pages, "playlist_items").withColumnRenamed(
        "request_key", "playlist_id"
    )
    return join_lookup(items, complete_playlists, ["playlist_id", "channel"]).select(
        "channel",
        "playlist_id",
        "playlist_title",
        _video_id().alias("video_id"),
        F.col("item.snippet.position").alias("item_position"),
    )


def build_video_playlist_map(pages: DataFrame) -> DataFrame:
    """Left join uploads to their playlist entries. An upload in no playlist gets one row with null playlist columns."""
    memberships = flatten_memberships(pages, get_playlist_fetch_status(pages))
    return (
        flatten_uploads(pages)
        .join(memberships, ["video_id", "channel"], "left")
        .select(
            "channel",
            "video_id",
            F.col("title").alias("video_title"),
            "playlist_id",
            F.col("playlist_title").alias("playlist_name"),
        )
    )


def playlist_sizes(entries: DataFrame) -> DataFrame:
    """Count entries and distinct videos per channel and playlist title, and distinct titles per channel."""
    titled_entries = entries.filter(F.col("playlist_title") != "")
    sizes = titled_entries.groupBy("channel", "playlist_title").agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("video_id").alias("video_count"),
    )
    title_counts = titled_entries.groupBy("channel").agg(
        F.count_distinct("playlist_title").alias("channel_titles")
    )
    return join_lookup(sizes, title_counts, ["channel"])
