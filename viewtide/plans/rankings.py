"""Jobs that rank videos by their latest growth.

Channels are compared on *common days*: dates with data for every channel. These dates need not be consecutive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.models.forecast import forecast_gains
from viewtide.operators import boards, coverage, enrichment, gains, series
from viewtide.operators.ranking import top_n
from viewtide.operators.series import SERIES_KEY, add_diffs, build_daily_series
from viewtide.plans.defaults import FORECAST_CUTOFF, get_date_or_default
from viewtide.schemas import COUNTERS, VIEW_COUNTERS
from viewtide.sources.tables import read_history, read_table
from viewtide.workspace import materialize


def _get_common_dates(snapshots: DataFrame) -> list[date]:
    return coverage.get_common_dates(coverage.get_channel_days(snapshots))


def _build_series_for_days(
    snapshots: DataFrame, days: Sequence[date], counters: Sequence[str] = VIEW_COUNTERS
) -> DataFrame:
    return series.dedup_snapshots(
        series.normalize_snapshots(series.filter_by_days(snapshots, days)), counters
    )


def _compute_surge_scores(snapshots: DataFrame) -> DataFrame:
    channel_days, hot_videos = series.get_days_and_hot_videos(snapshots)
    history = series.dedup_and_partition_by_video(
        series.normalize_snapshots(series.shorten_paths(snapshots)),
        VIEW_COUNTERS,
        hot_videos,
    )
    return gains.surge_scores(
        add_diffs(history), coverage.get_common_dates(channel_days)
    )


def latest_common_snapshots(
    spark: SparkSession, data_dir: str, *, days: int = 2
) -> DataFrame:
    """Return snapshots for the latest common days (``recency`` 0 is the latest), or no rows if too few days exist."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    common_dates = _get_common_dates(snapshots)
    latest_dates = common_dates[:days] if len(common_dates) >= days else []
    recency = (
        F.array_position(F.lit(latest_dates).cast("array<date>"), F.col("view_date"))
        - 1
    )
    return _build_series_for_days(snapshots, latest_dates, COUNTERS).select(
        *SERIES_KEY,
        recency.cast("int").alias("recency"),
        F.lit(len(common_dates)).cast("bigint").alias("common_days"),
        *COUNTERS,
    )


def daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's raw view gain between the two latest common days, shuffling only those days."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    latest_dates = _get_common_dates(snapshots)[:2]
    return gains.daily_diff(
        _build_series_for_days(snapshots, latest_dates), latest_dates
    )


def daily_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each video's view gain over the three latest common days."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    latest_dates = _get_common_dates(snapshots)[:3]
    return gains.daily_acceleration(
        _build_series_for_days(snapshots, latest_dates), latest_dates
    )


def surge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each video's latest gain against its own mean and median baselines."""
    return _compute_surge_scores(read_history(spark, data_dir)).drop("acceleration")


def daily_ranking_report(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Build five daily leaderboards: Shorts, long-form, mean and median surge per channel, and overall acceleration."""
    videos = read_table(spark, data_dir, "videos")
    growth = materialize(_compute_surge_scores(read_history(spark, data_dir)))
    entries = (
        boards.daily_top_by_type(growth, videos, size)
        .unionByName(boards.surge_top(growth, size))
        .unionByName(boards.acceleration_top(growth, 2 * size))
    )
    with_titles = enrichment.add_titles(entries, videos, fallback=F.col("video_id"))
    return with_titles.select(
        "board", "channel", "rank_no", "video_id", "title", "gain", "score"
    )


def view_trend_report(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = (2025, 2026),
    size: int = 10,
) -> DataFrame:
    """Build four leaderboards per channel: last month's view, like and comment gains, and the latest view momentum."""
    snapshots = series.filter_by_years(read_history(spark, data_dir), years)
    latest_dates, hot_videos = coverage.get_latest_days_and_hot_videos(snapshots)
    month_ranges = gains.add_last_complete_month(latest_dates).withColumn(
        "first_day", F.col("month_start")
    )
    diffs = series.diffs_since_channel_start(
        snapshots, month_ranges, COUNTERS, hot_videos
    )
    entries = boards.monthly_top(gains.monthly_gains(diffs), size).unionByName(
        boards.recent_gain_top(gains.recent_gains(diffs), size)
    )
    with_titles = enrichment.add_titles(
        entries, read_table(spark, data_dir, "videos"), fallback=F.col("video_id")
    )
    return with_titles.select(
        "channel", "board", "rank_no", "video_id", "title", "score"
    )


def day_top_twenty(
    spark: SparkSession, data_dir: str, *, day: date | None = None, size: int = 20
) -> DataFrame:
    """Return the top videos by view gain across all channels on ``day``, which defaults to the latest day."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    day = day or coverage.get_latest_day(snapshots) or date.max
    diffs = series.diffs_within(snapshots, Period(day, day))
    top_videos = top_n(
        diffs, size, [F.desc_nulls_last("view_diff"), "channel", "video_id"]
    )
    with_titles = enrichment.add_titles(
        top_videos, read_table(spark, data_dir, "videos")
    )
    return with_titles.select(
        "rank_no",
        "view_date",
        "channel",
        "video_id",
        "title",
        "view_count",
        "view_diff",
    )


def daily_leaders(spark: SparkSession, data_dir: str, *, size: int = 20) -> DataFrame:
    """Return each day's top videos by view gain across all channels, with titles and each gain's span in days."""
    diffs = series.add_diffs_with_gap(build_daily_series(read_history(spark, data_dir)))
    top_videos = top_n(
        diffs,
        size,
        [F.desc_nulls_last("view_diff"), "channel", "video_id"],
        per=["view_date"],
    )
    with_titles = enrichment.add_titles(
        top_videos, read_table(spark, data_dir, "videos")
    )
    return with_titles.select(
        "view_date",
        "rank_no",
        "channel",
        "video_id",
        "title",
        "view_count",
        "view_diff",
        "diff_days",
    )


def labelled_video_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest snapshot, enriched with title, type, URLs and labels for a ranking table."""
    latest_rows = series.get_latest_rows(
        add_diffs(build_daily_series(read_history(spark, data_dir)))
    )
    enriched = enrichment.enrich_videos(
        latest_rows, read_table(spark, data_dir, "videos")
    )
    return enrichment.add_trend_labels(enrichment.add_urls(enriched)).select(
        *SERIES_KEY,
        "short_title",
        "published_date",
        "video_type",
        "video_url",
        "thumbnail_url",
        "gain_label",
    )


def view_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon: int = 7,
    lookback_days: int = 28,
) -> DataFrame:
    """Forecast each video's views over the ``horizon`` days after the cutoff, with actuals where available.

    Features come from the ``lookback_days`` up to the cutoff. The model is trained on all history before the cutoff.
    """
    snapshots = read_history(spark, data_dir)
    videos = read_table(spark, data_dir, "videos")
    return forecast_gains(
        snapshots,
        videos,
        get_date_or_default(cutoff, FORECAST_CUTOFF, "cutoff"),
        horizon,
        lookback_days,
    )
