"""Jobs that report counter growth and data completeness.

All jobs use the daily series, deduplicated by channel, video and day, keeping the row with the greatest file path.
Diffs are relative to the video's previous row, so growth during a gap is attributed to the first day after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.operators import coverage, gains, series
from viewtide.operators.enrichment import add_titles
from viewtide.operators.series import SERIES_KEY, add_diffs, build_daily_series
from viewtide.plans.defaults import REPORT_WINDOW
from viewtide.schemas import COUNTERS
from viewtide.sinks.delimited import export_report
from viewtide.sources.tables import read_history, read_table
from viewtide.workspace import materialize, resolve_output_folder


def _read_video_snapshots(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    snapshots = read_table(spark, data_dir, "video_snapshots")
    return (
        snapshots
        if video_id is None
        else snapshots.filter(F.col("video_id") == video_id)
    )


def _read_video_history(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    return (
        read_history(spark, data_dir)
        if video_id is None
        else _read_video_snapshots(spark, data_dir, video_id)
    )


def video_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    video_id: str | None = None,
    year: int | None = 2026,
    target_views: int = 1_000_000,
) -> DataFrame:
    """Return one year of the daily series for one or all videos, with diffs and views remaining to ``target_views``.

    The year filter is applied after computing diffs. Rows are also exported as CSV, sorted by date within each video.
    """
    output_dir = resolve_output_folder(spark, output_dir, "video_trends")
    diffs = add_diffs(
        build_daily_series(_read_video_history(spark, data_dir, video_id), COUNTERS)
    )
    if year is not None:
        diffs = diffs.filter(Period.of_year(year).covers("view_date"))
    with_views_to_target = diffs.withColumn(
        "views_to_target", target_views - F.col("view_count")
    )
    trends = materialize(
        with_views_to_target.sortWithinPartitions(*series.VIDEO_KEY, "view_date")
    )
    export_report(trends, f"{output_dir}/video_trends")
    return trends


def view_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    milestones: Sequence[int] = (10_000, 100_000, 1_000_000, 10_000_000),
) -> DataFrame:
    """Return the date on which each video first crossed each view count milestone."""
    return gains.view_milestones(
        build_daily_series(_read_video_history(spark, data_dir)), milestones
    )


def period_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    channel: str | None = None,
    video_id: str | None = None,
) -> DataFrame:
    """Return the series for ``period`` with view diffs and titles. Defaults to the latest day and the prior 30 days."""
    if period is None:
        latest_date = (
            coverage.get_latest_day(_read_video_snapshots(spark, data_dir)) or date.max
        )
        period = Period(latest_date - timedelta(30), latest_date)
    snapshots = _read_video_snapshots(spark, data_dir, video_id)
    if channel is not None:
        snapshots = series.filter_by_channel(snapshots, channel)
    diffs = series.diffs_within(snapshots, period, COUNTERS)
    with_titles = add_titles(
        diffs, read_table(spark, data_dir, "videos"), fallback=F.lit("Unknown")
    )
    return with_titles.select(*SERIES_KEY, "title", *COUNTERS, "view_diff")


def interpolated_daily_views(
    spark: SparkSession,
    data_dir: str,
    *,
    video_id: str | None = None,
    zoom: Period | None = None,
) -> DataFrame:
    """Return each video's daily views for charting, filling missing calendar days by linear interpolation."""
    return series.interpolate_series(
        add_diffs(build_daily_series(_read_video_history(spark, data_dir, video_id))),
        zoom=zoom,
    )


def diff_anomalies(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 2
) -> DataFrame:
    """Find rows with a negative view diff or a gap longer than ``max_gap_days``, to validate loads and migrations."""
    return gains.find_diff_anomalies(
        series.add_diffs_with_gap(
            build_daily_series(_read_video_history(spark, data_dir))
        ),
        max_gap_days,
    )


def monthly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view, like and comment gains for its channel's last complete month."""
    snapshots = _read_video_history(spark, data_dir)
    latest_dates, hot_videos = coverage.get_latest_days_and_hot_videos(snapshots)
    month_ranges = gains.add_last_complete_month(latest_dates).withColumn(
        "first_day", F.col("month_start")
    )
    return gains.monthly_gains(
        series.diffs_since_channel_start(snapshots, month_ranges, COUNTERS, hot_videos)
    )


def period_gains(
    spark: SparkSession, data_dir: str, *, window: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute each video's gain between its first and last snapshots in ``window``, also as a share of its views."""
    return gains.period_gains(_read_video_history(spark, data_dir), window)


def recent_gains(spark: SparkSession, data_dir: str, *, days: int = 3) -> DataFrame:
    """Compute each video's daily gains over its channel's last ``days`` days, with the change from the prior gain."""
    snapshots = _read_video_history(spark, data_dir)
    latest_dates, hot_videos = coverage.get_latest_days_and_hot_videos(snapshots)
    start_dates = latest_dates.withColumn(
        "first_day", F.date_sub("latest_date", days - 1)
    )
    daily_gains = gains.recent_gains(
        series.diffs_since_channel_start(snapshots, start_dates, hot=hot_videos), days
    )
    return daily_gains.drop("latest_date", "first_day")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counters and view gains by day, week and month, per channel and overall."""
    return gains.period_totals(
        add_diffs(build_daily_series(_read_video_history(spark, data_dir), COUNTERS))
    )


def approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of daily view gains per channel and month."""
    return gains.gain_quantiles(
        add_diffs(build_daily_series(_read_video_history(spark, data_dir)))
    )


def window_coverage(
    spark: SparkSession, data_dir: str, *, window: Period = REPORT_WINDOW
) -> DataFrame:
    """How many days of a reporting window each channel has, flagging coverage under 80%."""
    return coverage.window_coverage(
        coverage.get_channel_days(_read_video_snapshots(spark, data_dir)), window
    )


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per channel: row count, latest date, and catalog video and Shorts counts."""
    videos = read_table(spark, data_dir, "videos")
    return coverage.channel_freshness(
        _read_video_snapshots(spark, data_dir),
        videos,
        read_table(spark, data_dir, "channels"),
    )
