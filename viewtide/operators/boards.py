"""Leaderboards for the daily ranking and the trend report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.videos import is_short
from viewtide.operators.gains import GAIN_COLUMN_BY_DIFF
from viewtide.operators.ranking import top_n

_DAILY_COLUMNS = ("board", "channel", "rank_no", "video_id", "gain", "score")
_TREND_COLUMNS = ("channel", "board", "rank_no", "video_id", "score")


def _rank_per_channel(entries: DataFrame, size: int) -> DataFrame:
    return top_n(
        entries,
        size,
        [F.desc_nulls_last("score"), "video_id"],
        per=["channel", "board"],
    )


def daily_top_by_type(gains: DataFrame, videos: DataFrame, size: int = 10) -> DataFrame:
    """Build the ``shorts`` and ``long_form`` leaderboards from each channel's top ``4 * size`` videos by gain.

    A leaderboard may have fewer than ``size`` entries. Videos with an unknown duration are excluded.
    """
    candidates = top_n(
        gains.dropna(subset=["gain"]),
        4 * size,
        [F.desc("gain"), "video_id"],
        per=["channel"],
    )
    with_duration = candidates.drop("rank_no").join(
        videos.select("video_id", "duration_seconds").dropna(), "video_id"
    )
    board = F.when(is_short("duration_seconds"), "shorts").otherwise("long_form")
    entries = with_duration.withColumns(
        {"board": board, "score": F.col("gain").cast("double")}
    )
    return _rank_per_channel(entries, size).select(*_DAILY_COLUMNS)


def surge_top(scores: DataFrame, size: int = 10) -> DataFrame:
    """Build the ``surge_mean`` and ``surge_median`` leaderboards from each channel's highest surge scores."""
    score_cols = [
        F.col("score_mean").alias("surge_mean"),
        F.col("score_median").alias("surge_median"),
    ]
    entries = scores.dropna(subset=["gain"]).unpivot(
        ["channel", "video_id", "gain"], score_cols, "board", "score"
    )
    return _rank_per_channel(entries, size).select(*_DAILY_COLUMNS)


def acceleration_top(scores: DataFrame, size: int = 20) -> DataFrame:
    """Build the ``acceleration`` leaderboard from the largest increases in gain across all channels."""
    entries = scores.dropna(subset=["acceleration"]).withColumns(
        {"board": F.lit("acceleration"), "score": F.col("acceleration").cast("double")}
    )
    return top_n(entries, size, [F.desc("score"), "channel", "video_id"]).select(
        *_DAILY_COLUMNS
    )


def monthly_top(monthly: DataFrame, size: int = 10) -> DataFrame:
    """Build the ``views``, ``likes`` and ``comments`` leaderboards from each channel's largest monthly gains."""
    score_cols = [
        F.col(gain).alias(gain.removesuffix("_gain"))
        for gain in GAIN_COLUMN_BY_DIFF.values()
        if gain in monthly.columns
    ]
    entries = monthly.unpivot(["channel", "video_id"], score_cols, "board", "score")
    return _rank_per_channel(entries, size).select(*_TREND_COLUMNS)


def recent_gain_top(recent: DataFrame, size: int = 10) -> DataFrame:
    """Build the ``momentum`` leaderboard, ranked by the change from the previous gain on each channel's latest day."""
    entries = recent.filter(F.col("view_date") == F.col("latest_date")).withColumns(
        {"board": F.lit("momentum"), "score": F.col("diff_delta")}
    )
    return _rank_per_channel(entries, size).select(*_TREND_COLUMNS)
