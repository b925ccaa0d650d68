"""Viewer metrics from exported watch histories joined to the video catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, fill_null, total
from viewtide.functions.dates import TOKYO_TZ, local_date
from viewtide.functions.videos import watched_video_id
from viewtide.operators.coverage import catalog_counts
from viewtide.operators.ranking import number_rows, top_n
from viewtide.operators.skew import join_lookup

# Text that English and Japanese exports add to a video's title.
ENGLISH_PREFIX = "Watched "
JAPANESE_SUFFIX = " を視聴しました"


def _with_video_id(history: DataFrame) -> DataFrame:
    return history.withColumn("video_id", watched_video_id("title_url"))


def match_watch_history(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per play of a catalog video.

    The channel is looked up by video ID because the export's channel label is unreliable.
    """
    title = F.col("title")
    cleaned_title = (
        F.when(
            title.startswith(ENGLISH_PREFIX),
            F.substr(title, F.lit(len(ENGLISH_PREFIX) + 1)),
        )
        .when(
            title.endswith(JAPANESE_SUFFIX),
            F.left(title, F.length(title) - len(JAPANESE_SUFFIX)),
        )
        .otherwise(title)
    )
    plays = _with_video_id(history).join(
        videos.select("video_id", "channel"), "video_id"
    )
    return plays.select(
        "viewer_id",
        "watched_at",
        "video_id",
        "channel",
        cleaned_title.alias("watched_title"),
    )


def export_summary(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Summarize each viewer's export: entry counts by type, distinct videos, catalog matches and time range."""
    per_video = history.groupBy(
        "viewer_id", null_if_empty(watched_video_id("title_url")).alias("video_id")
    ).agg(
        F.count("*").alias("entries"),
        F.count("title_url").alias("with_url"),
        F.min("watched_at").alias("first"),
        F.max("watched_at").alias("last"),
    )
    joined = per_video.join(
        videos.select("video_id", F.lit(True).alias("in_catalog")), "video_id", "left"
    )
    entries = F.col("entries")
    is_video = F.isnotnull("video_id")
    return joined.groupBy("viewer_id").agg(
        total(entries).alias("entries"),
        total(entries - F.col("with_url")).alias("no_url"),
        total(F.when(is_video, entries)).alias("video_entries"),
        total(F.when(~is_video, F.col("with_url"))).alias("other_entries"),
        F.count("video_id").alias("distinct_videos"),
        total(F.when(F.col("in_catalog"), entries)).alias("catalog_plays"),
        F.count("in_catalog").alias("catalog_videos"),
        F.min("first").alias("first_watched_at"),
        F.max("last").alias("last_watched_at"),
    )


def play_counts(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Return ``plays`` and ``last_played`` per viewer and catalog video, with the columns of ``videos``."""
    grouped = _with_video_id(history).groupBy("viewer_id", "video_id")
    return grouped.agg(
        F.count("*").alias("plays"), F.max("watched_at").alias("last_played")
    ).join(videos, "video_id")


def most_watched(history: DataFrame, videos: DataFrame, size: int = 9) -> DataFrame:
    """Return each viewer's top ``size`` catalog videos by play count."""
    counts = play_counts(history, videos.select("video_id", "channel", "title"))
    ranked = top_n(counts, size, [F.desc("plays"), "video_id"], per=["viewer_id"])
    return ranked.select(
        "viewer_id", "rank_no", "video_id", "channel", "title", "plays"
    )


def repeat_suggestions(
    history: DataFrame,
    videos: DataFrame,
    today: date,
    min_plays: int,
    cooldown_days: int,
    size: int,
    zone: str = TOKYO_TZ,
) -> DataFrame:
    """Suggest available videos that each viewer played often but not within the last ``cooldown_days``."""
    playable = videos.filter(fill_null("available", True)).select(
        "video_id", "channel", "title"
    )
    counts = play_counts(history, playable).withColumn(
        "last_date", local_date("last_played", zone)
    )
    candidates = counts.withColumn(
        "days_since", F.datediff(F.lit(today), "last_date")
    ).filter((F.col("plays") >= min_plays) & (F.col("days_since") >= cooldown_days))
    ranked = top_n(
        candidates, size, [F.desc("plays"), "last_date", "video_id"], per=["viewer_id"]
    )
    return ranked.select(
        "viewer_id",
        "rank_no",
        "video_id",
        "channel",
        "title",
        "plays",
        "last_date",
        "days_since",
    )


def unwatched_videos(
    history: DataFrame, videos: DataFrame, include_shorts: bool = True
) -> DataFrame:
    """Return catalog videos that do not appear in the watch history."""
    catalog = videos.select(
        "video_id", "channel", "title", "published_at", "is_short"
    ).fillna({"is_short": False})
    unwatched = catalog.join(
        _with_video_id(history).select("video_id").distinct(), "video_id", "left_anti"
    )
    return unwatched if include_shorts else unwatched.filter(~F.col("is_short"))


def viewer_backlog(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Return watched and unwatched counts and the latest unwatched video per viewer and watched channel.

    Avoids a cross join of viewers and catalogs. Each channel's videos are ranked newest first. The lowest
    unwatched rank is either 1 or directly follows a watched rank, so only those candidates are checked.
    """
    catalog = number_rows(
        videos.select("video_id", "channel", "published_at", "is_short"),
        [F.desc_nulls_last("published_at"), "video_id"],
        ["channel"],
        "recency",
    )
    candidates = play_counts(history, catalog).withColumn(
        "slot",
        F.explode(F.array_distinct(F.array(F.lit(1), "recency", F.col("recency") + 1))),
    )
    is_watched_slot = F.col("slot") == F.col("recency")
    slot_stats = candidates.groupBy("viewer_id", "channel", "slot").agg(
        F.sum(F.when(is_watched_slot, F.col("plays"))).alias("plays"),
        F.bool_or(is_watched_slot & F.col("is_short")).alias("watched_short"),
    )
    progress = slot_stats.groupBy("viewer_id", "channel").agg(
        F.min(F.when(F.col("plays").isNull(), F.col("slot"))).alias("recency"),
        F.count("plays").alias("watched_videos"),
        F.count_if("watched_short").alias("watched_shorts"),
        F.sum("plays").alias("plays"),
    )
    with_next_video = progress.join(
        catalog.select("channel", "recency", "video_id"), ["channel", "recency"], "left"
    )
    return join_lookup(with_next_video, catalog_counts(videos), ["channel"]).select(
        "viewer_id",
        "channel",
        "plays",
        "watched_videos",
        (F.col("video_count") - F.col("watched_videos")).alias("unwatched_videos"),
        (F.col("shorts_count") - F.col("watched_shorts")).alias("unwatched_shorts"),
        F.col("video_id").alias("next_video_id"),
    )
