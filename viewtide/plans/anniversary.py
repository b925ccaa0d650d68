"""Anniversary reports: performance during this year's ``window`` of videos ``published`` in a channel's first year."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.functions.numbers import exact_percent
from viewtide.functions.videos import LONG_FORM, classify_video_type
from viewtide.operators import cohorts, coverage, genres
from viewtide.operators.gains import period_gains
from viewtide.operators.series import get_days_and_hot_videos
from viewtide.plans.defaults import FIRST_YEAR, REPORT_WINDOW
from viewtide.session import meanwhile
from viewtide.sinks.delimited import export_report, report_findings
from viewtide.sources.tables import read_history, read_table
from viewtide.workspace import materialize, resolve_output_folder


def _load_cohort(spark: SparkSession, data_dir: str, published: Period) -> DataFrame:
    return cohorts.select_cohort(read_table(spark, data_dir, "videos"), published)


def _load_cohort_gains(
    spark: SparkSession,
    data_dir: str,
    published: Period,
    window: Period,
    hot: Sequence[str] | None = None,
) -> DataFrame:
    snapshots = read_history(spark, data_dir)
    return cohorts.compute_cohort_gains(
        _load_cohort(spark, data_dir, published), snapshots, window, hot
    )


def _load_gains_with_genre(
    spark: SparkSession,
    data_dir: str,
    published: Period,
    window: Period,
    hot: Sequence[str] | None = None,
) -> DataFrame:
    """Load each cohort video's gain, playlists and genre, materialized because every report reads the result twice."""
    rules = read_table(spark, data_dir, "genre_rules")
    entries = read_table(spark, data_dir, "playlist_entries")
    gains = genres.add_genre(
        _load_cohort_gains(spark, data_dir, published, window, hot), entries, rules
    )
    return materialize(
        gains.withColumn(
            "playlists", F.array_join("playlists", genres.PLAYLIST_SEPARATOR)
        )
    )


def anniversary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
) -> DataFrame:
    """Rank each channel's cohort videos by view gain, with playlists and genre, and export the ranking as CSV.

    Channels with data for under 80% of the window's days are reported because their gains are understated.
    Cohort videos with no snapshots are also reported.
    """
    output_dir = resolve_output_folder(spark, output_dir, "anniversary_report")
    days, hot_video_ids = get_days_and_hot_videos(
        read_table(spark, data_dir, "video_snapshots"), window
    )
    low_coverage_channels = coverage.window_coverage(days, window).filter(
        "low_coverage"
    )
    with meanwhile(
        spark,
        partial(
            report_findings, low_coverage_channels, output_dir, "low_coverage_channels"
        ),
    ):
        gains = _load_gains_with_genre(
            spark, data_dir, published, window, hot_video_ids
        )
    missing_videos = cohorts.find_missing_videos(
        _load_cohort(spark, data_dir, published), gains
    )
    with meanwhile(
        spark,
        partial(
            report_findings, missing_videos, output_dir, "videos_without_snapshots"
        ),
    ):
        ranked = cohorts.rank_cohort(gains)

    ranking = ranked.select(
        "channel",
        "video_id",
        "rank_no",
        "title",
        "published_date",
        classify_video_type("duration_seconds").alias("video_type"),
        "playlists",
        "genre",
        "views_gained",
        "views_at_end",
        "gain_share_pct",
    )
    export_report(
        ranking.orderBy("channel", "rank_no"),
        f"{output_dir}/anniversary_ranking",
        bom=True,
    )
    return ranking


def anniversary_top_fifty(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
    size: int = 50,
) -> DataFrame:
    """Return the anniversary ranking using the warehouse's semantics, where tied gains share a rank.

    Unlike ``anniversary_report``, this uses UTC publish dates, joins on video ID only, classifies unknown durations
    as long-form, and rounds percentages half away from zero.
    """
    cohort = cohorts.select_cohort(
        read_table(spark, data_dir, "videos"), published, zone="UTC"
    ).drop("channel")
    gains = period_gains(read_history(spark, data_dir), window, cohort).join(
        cohort, "video_id"
    )
    return cohorts.top_gains_with_ties(gains, size).select(
        "channel",
        "video_id",
        "rank_no",
        "title",
        "published_date",
        classify_video_type("duration_seconds", unknown=LONG_FORM).alias("video_type"),
        "views_gained",
        F.col("views_at_end").alias("total_views"),
        exact_percent("views_gained", "views_at_end").alias("gain_share_pct"),
        "first_date",
        "last_date",
        "days_covered",
    )


def rediscovered_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
    min_views: int = 10_000,
    size: int = 20,
) -> DataFrame:
    """Return each channel's cohort videos that gained the largest share of their total views during the window."""
    top_videos = cohorts.find_rediscovered_videos(
        _load_cohort_gains(spark, data_dir, published, window), min_views, size
    )
    return top_videos.select(
        "channel",
        "rank_no",
        "video_id",
        "title",
        "published_date",
        "views_gained",
        "views_at_end",
        "gain_share_pct",
    )


def cohort_missing(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
) -> DataFrame:
    """Return cohort videos with no usable snapshot in the window (probably deleted or made private)."""
    gains = _load_cohort_gains(spark, data_dir, published, window)
    return cohorts.find_missing_videos(
        _load_cohort(spark, data_dir, published), gains
    ).drop("duration_seconds")


def genre_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
) -> DataFrame:
    """Summarize the cohort by channel and genre: video count, total/mean/max gain, gain share and top three titles."""
    gains = _load_gains_with_genre(spark, data_dir, published, window)
    return (
        genres.genre_summary(gains)
        .drop("genre_no")
        .join(genres.genre_top_titles(gains), ["channel", "genre"])
    )


def genre_top_five(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
    size: int = 5,
) -> DataFrame:
    """Return the top cohort videos by view gain per channel and genre, with genres ranked by total gain."""
    top_videos = genres.genre_top(
        _load_gains_with_genre(spark, data_dir, published, window), size
    )
    return top_videos.select(
        "channel",
        "genre",
        "rank_no",
        "genre_no",
        "genre_videos",
        "video_id",
        "title",
        "views_gained",
    )


def unclassified_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
    size: int = 20,
) -> DataFrame:
    """Return the highest-gaining cohort videos that match no genre rule, as candidates for new rules."""
    top_videos = genres.top_unclassified_videos(
        _load_gains_with_genre(spark, data_dir, published, window), size
    )
    return top_videos.select(
        "channel",
        "rank_no",
        "video_id",
        "title",
        "playlists",
        "views_gained",
        "unclassified_count",
        "cohort_count",
    )
