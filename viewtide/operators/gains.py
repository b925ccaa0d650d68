"""Counter growth metrics over days, months and date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null, total
from viewtide.functions.dates import Period, year_month
from viewtide.functions.labels import direction
from viewtide.functions.numbers import percent
from viewtide.operators.series import (
    VIDEO_KEY,
    by_day,
    is_in_periods,
    find_hot_videos,
    normalize_snapshots,
    dedup_and_partition_by_video,
)
from viewtide.operators.skew import prefilter
from viewtide.schemas import ALL_LABEL, VIEW_COUNTERS

GAIN_COLUMN_BY_DIFF = {
    "view_diff": "views_gain",
    "like_diff": "likes_gain",
    "comment_diff": "comments_gain",
}
_SUM_ALIASES = {
    "view_count": "view_sum",
    "like_count": "like_sum",
    "comment_count": "comment_sum",
    "view_diff": "view_diff_sum",
}


def add_last_complete_month(df: DataFrame) -> DataFrame:
    """Add ``month_start`` and ``month_end`` for the month before ``latest_date``, even if that date is a month end."""
    current_month = F.trunc("latest_date", "month")
    return df.withColumns(
        {
            "month_start": F.add_months(current_month, -1),
            "month_end": F.date_sub(current_month, 1),
        }
    )


def monthly_gains(diffs: DataFrame) -> DataFrame:
    """Sum each available diff column per video between ``month_start`` and ``month_end``."""
    sums = [
        total(diff).alias(gain)
        for diff, gain in GAIN_COLUMN_BY_DIFF.items()
        if diff in diffs.columns
    ]
    if not sums:
        raise ValueError(
            f"monthly gains need at least one of the columns {', '.join(GAIN_COLUMN_BY_DIFF)}"
        )
    in_month = F.col("view_date").between(F.col("month_start"), F.col("month_end"))
    return (
        diffs.filter(in_month)
        .groupBy("channel", "video_id", "month_start", "month_end")
        .agg(*sums)
    )


def recent_gains(diffs: DataFrame, days: int = 3) -> DataFrame:
    """Filter to the last ``days`` days up to ``latest_date`` and add the change between consecutive gains."""
    recent = diffs.filter(F.datediff("latest_date", "view_date") < days)
    delta = F.col("view_diff") - F.col("previous_diff")
    return (
        recent.withColumn("previous_diff", F.lag("view_diff").over(by_day()))
        .withColumns(
            {"diff_delta": delta, "diff_delta_pct": percent(delta, "previous_diff")}
        )
        .withColumn("direction", direction("diff_delta_pct"))
        .drop("previous_diff")
    )


def period_gains(
    snapshots: DataFrame,
    window: Period,
    videos: DataFrame | None = None,
    hot_videos: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each video's gain from its first to last non-null view count in ``window``, and its share of total views.

    If ``videos`` is given, an approximate prefilter drops nearly all other videos before the shuffle. Pass the
    window's ``hot_videos``, if known, to skip the scan that detects them.
    """
    in_window = snapshots.filter(is_in_periods(window))
    normalized = normalize_snapshots(
        in_window if videos is None else prefilter(in_window, videos, "video_id")
    )
    series = dedup_and_partition_by_video(
        normalized,
        VIEW_COUNTERS,
        find_hot_videos(in_window) if hot_videos is None else hot_videos,
    ).dropna(subset=["view_count"])
    endpoints = series.groupBy("channel", "video_id").agg(
        F.min("view_date").alias("first_date"),
        F.max("view_date").alias("last_date"),
        F.min_by("view_count", "view_date").alias("views_at_start"),
        F.max_by("view_count", "view_date").alias("views_at_end"),
    )
    views_gained = F.col("views_at_end") - F.col("views_at_start")
    return endpoints.withColumns(
        {
            "views_gained": views_gained,
            "days_covered": F.datediff("last_date", "first_date"),
            "gain_share_pct": percent(views_gained, "views_at_end"),
        }
    )


def _is_nth_day(days: Sequence[date], n: int) -> Column:
    return F.col("view_date") == days[n] if n < len(days) else F.lit(False)


def _step(days: Sequence[date], n: int) -> Column:
    """Return an aggregate expression for a video's views on ``days[n]`` minus its views on ``days[n + 1]``."""
    later, earlier = (
        F.max(F.when(_is_nth_day(days, i), F.col("view_count"))) for i in (n, n + 1)
    )
    return later - earlier


def _present_on_first_days(days: Sequence[date], n: int) -> Column:
    """Return an aggregate expression that checks whether a video has a row on each of the first ``n`` days."""
    return F.count_if(F.col("view_date").isin(list(days[:n]))) == n


def daily_diff(series: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute the ``gain`` between the first two ``days`` (latest first) for videos present on both."""
    gains = series.groupBy(*VIDEO_KEY).agg(
        _step(days, 0).alias("gain"), _present_on_first_days(days, 2).alias("seen")
    )
    return gains.filter("seen").select("channel", "video_id", "gain")


def daily_acceleration(series: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute two gains and their difference over the first three ``days`` (latest first) for videos present on all."""
    gains = series.groupBy("channel", "video_id").agg(
        F.max(F.when(_is_nth_day(days, 0), F.col("view_date"))).alias("view_date"),
        _step(days, 0).alias("increase_latest"),
        _step(days, 1).alias("increase_previous"),
        (_step(days, 0) - _step(days, 1)).alias("acceleration"),
        _present_on_first_days(days, 3).alias("seen"),
    )
    return gains.filter("seen").drop("seen")


def baseline_increase(method: str) -> Column:
    """Aggregate a video's strictly positive view diffs to their ``mean`` or exact ``median``, or 0 if it has none."""
    agg_func = {"mean": F.avg, "median": F.median}[method]
    return fill_null(agg_func(F.when(F.col("view_diff") > 0, F.col("view_diff"))), 0.0)


def surge_scores(diffs: DataFrame, days: Sequence[date]) -> DataFrame:
    """Score each video's gain between the first two ``days`` against its baseline: ``gain / (baseline + 1)``.

    A single aggregation over the history computes the gain, both baselines and, given a third day, the acceleration.
    """
    methods = ("mean", "median")
    growth = diffs.groupBy("channel", "video_id").agg(
        _step(days, 0).alias("gain"),
        (_step(days, 0) - _step(days, 1)).alias("acceleration"),
        *(baseline_increase(method).alias(f"baseline_{method}") for method in methods),
        _present_on_first_days(days, 2).alias("seen"),
    )
    scores = {
        f"score_{method}": F.col("gain") / (F.col(f"baseline_{method}") + 1)
        for method in methods
    }
    return growth.filter("seen").drop("seen").withColumns(scores)


def view_milestones(series: DataFrame, milestones: Sequence[int]) -> DataFrame:
    """Return the date each video first reached each ``milestone``, and the date of its previous non-null view count.

    Milestones already reached at a video's first observation are omitted. A milestone is reported only once, even if
    the view count drops and recovers.
    """
    preceding_window = by_day().rowsBetween(Window.unboundedPreceding, -1)
    observations = series.dropna(subset=["view_count"]).withColumns(
        {
            "earlier_peak": F.max("view_count").over(preceding_window),
            "last_below": F.lag("view_date").over(by_day()),
        }
    )
    reached_milestones = F.filter(
        F.lit(sorted(set(milestones))).cast("array<bigint>"),
        lambda milestone: (F.col("earlier_peak") < milestone)
        & (milestone <= F.col("view_count")),
    )
    return observations.select(
        "channel",
        "video_id",
        F.explode(reached_milestones).alias("milestone"),
        F.col("view_date").alias("reached_on"),
        "last_below",
        "view_count",
    )


def find_diff_anomalies(diffs: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Return the rows where views decreased or the gap since the previous observation exceeds ``max_gap_days``."""
    return diffs.filter((F.col("view_diff") < 0) | (F.col("diff_days") > max_gap_days))


def period_totals(diffs: DataFrame) -> DataFrame:
    """Roll up row counts and sums by day, week (starting Monday) and month, per channel and overall.

    Rows are pre-aggregated by channel and day, so the sixfold fan-out applies only to those totals.
    """
    daily_totals = diffs.groupBy("channel", "view_date").agg(
        F.count("*").alias("row_count"),
        *(total(column).alias(name) for column, name in _SUM_ALIASES.items()),
    )
    starts = {
        "day": F.col("view_date"),
        "week": F.trunc("view_date", "week"),
        "month": F.trunc("view_date", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily_totals.withColumn(
            "channel", F.explode(F.array("channel", F.lit(ALL_LABEL)))
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("channel", "grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *_SUM_ALIASES.values()))
        )
    )


def gain_quantiles(
    diffs: DataFrame, percentiles: Sequence[int] = (50, 90, 99), sketch_size: int = 2000
) -> DataFrame:
    """Compute approximate monthly quantiles of the positive view diffs, per channel and overall.

    Builds one KLL sketch per channel and month (rank error about 0.15% at size 2000) and merges them for the overall
    quantiles, so it scales to groups of any size.
    """
    sketches = (
        diffs.filter(F.col("view_diff") > 0)
        .groupBy("channel", F.trunc("view_date", "month").alias("month"))
        .agg(F.kll_sketch_agg_bigint("view_diff", sketch_size).alias("sketch"))
        .withColumn("channel", F.explode(F.array("channel", F.lit(ALL_LABEL))))
        .groupBy("channel", year_month("month").alias("year_month"))
        .agg(F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    )
    return sketches.select(
        "channel",
        "year_month",
        F.kll_sketch_get_n_bigint("sketch").alias("gain_count"),
        *quantiles,
    )
