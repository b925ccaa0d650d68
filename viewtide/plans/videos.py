"""Video catalog jobs: genre classification, upload activity and new arrivals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period, local_date
from viewtide.models.genre_model import predict_genres
from viewtide.operators import uploads
from viewtide.operators.genres import UNCLASSIFIED, add_genre, add_genre_names
from viewtide.operators.playlist_graph import propagate_nearest_rules
from viewtide.plans.defaults import (
    NEW_ARRIVALS_DAY,
    UPLOAD_CALENDAR,
    get_date_or_default,
)
from viewtide.sources.tables import read_table
from viewtide.workspace import materialize


def _read_videos_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_genre(
        *(
            read_table(spark, data_dir, name)
            for name in ("videos", "playlist_entries", "genre_rules")
        )
    )


def video_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog video's playlist names and the genre assigned by the ordered rules."""
    return _read_videos_with_genre(spark, data_dir).select(
        "video_id", "channel", "playlists", "genre", "rule_no"
    )


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genres to unclassified videos from the nearest classified videos in the shared-playlist graph."""
    seeds = materialize(
        _read_videos_with_genre(spark, data_dir).select(
            "video_id", "channel", "rule_no"
        )
    )
    propagated = propagate_nearest_rules(
        seeds, read_table(spark, data_dir, "playlist_entries")
    )
    labeled = add_genre_names(propagated, read_table(spark, data_dir, "genre_rules"))
    return labeled.select("video_id", "channel", "genre", "hops")


def genre_classifier(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Train a classifier on the titles and tags of rule-labeled videos and predict a genre for every video.

    Labeled videos published on or after ``test_from`` are held out as the test set.
    """
    videos = _read_videos_with_genre(spark, data_dir)
    split = (
        F.when(F.col("genre") == UNCLASSIFIED, "unlabelled")
        .when(local_date("published_at") >= test_from, "test")
        .otherwise("train")
    )
    dataset = materialize(
        videos.select("video_id", "title", "tags", "genre", split.alias("split"))
    )
    predictions = predict_genres(
        dataset, examples=dataset.filter(F.col("split") == "train")
    )
    return predictions.select(
        "video_id",
        "split",
        F.col("genre").alias("rule_genre"),
        "predicted_genre",
        "confidence",
    )


def upload_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's uploads by year and by month in Tokyo time, split into Shorts and regular videos."""
    monthly_uploads = uploads.uploads_by_month_type(
        read_table(spark, data_dir, "videos")
    )
    report = monthly_uploads.withColumn("grain", F.lit("month")).unionByName(
        uploads.uploads_by_year(monthly_uploads).withColumn("grain", F.lit("year"))
    )
    return report.select("channel", "grain", "period", "uploads", "shorts", "regular")


def upload_calendar(
    spark: SparkSession, data_dir: str, *, period: Period = UPLOAD_CALENDAR
) -> DataFrame:
    """Count each channel's uploads for every day in ``period``, with weekday and week numbers for a heatmap."""
    return uploads.upload_calendar(read_table(spark, data_dir, "videos"), period)


def new_arrivals(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Return recently published videos, bucketed into yesterday, this week and this month."""
    today = get_date_or_default(today, NEW_ARRIVALS_DAY, "today")
    new_videos = uploads.new_arrivals(read_table(spark, data_dir, "videos"), today)
    return new_videos.select("video_id", "channel", "title", "published_date", "bucket")
