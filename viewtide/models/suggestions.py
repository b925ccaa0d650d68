"""Recommend unwatched videos to each viewer.

A viewer's next video is modelled as a choice of channel followed by a choice of video within it. Channel affinity is
estimated from the viewer's own history, and video popularity from all viewers. Both are based on counts, so no
user-user or item-item similarity is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.ranking import number_rows, top_n
from viewtide.operators.skew import join_aggregate, join_lookup
from viewtide.workspace import materialize

_RANKS_PER_ROW = 10_000


def _explode_candidate_ranks(watch_counts: DataFrame, size: int) -> DataFrame:
    """Explode each row into ranks 1 to ``watched + size``, enough to include ``size`` unwatched videos.

    Ranks are generated in blocks and repartitioned to avoid skew from viewers with very long histories.
    """
    max_rank = F.col("watched") + size
    blocks = watch_counts.withColumn(
        "block",
        F.explode(F.sequence(F.lit(1).cast("bigint"), max_rank, F.lit(_RANKS_PER_ROW))),
    )
    ranks = F.sequence("block", F.least(F.col("block") + _RANKS_PER_ROW - 1, max_rank))
    return (
        blocks.repartition("viewer_id", "block")
        .withColumn("rank", F.explode(ranks))
        .drop("block")
    )


def suggest_unwatched(plays: DataFrame, size: int = 10) -> DataFrame:
    """Return up to ``size`` top-scoring videos per viewer that only other viewers have played.

    Videos from a channel the viewer watches are scored by probability: the channel's share of the viewer's videos
    times the video's share of the channel's audience. Other videos get negative scores and follow in order of
    audience size. The result is exact even though only the top of each ranking is evaluated.
    """
    watched = materialize(plays.select("viewer_id", "video_id", "channel").distinct())
    audiences = materialize(
        watched.groupBy("video_id", "channel").agg(F.count("*").alias("audience"))
    )
    by_audience = [F.desc("audience"), "video_id"]
    channel_audiences = audiences.groupBy("channel").agg(
        F.sum("audience").alias("channel_audience")
    )
    channel_ranks = join_lookup(
        number_rows(audiences, by_audience, ["channel"], "rank"),
        channel_audiences,
        ["channel"],
    )
    global_ranks = number_rows(audiences, by_audience, [], "rank")

    viewer_counts = watched.groupBy("viewer_id").agg(F.count("*").alias("watched"))
    affinities = join_aggregate(
        watched.groupBy("viewer_id", "channel").agg(F.count("*").alias("watched")),
        viewer_counts.withColumnRenamed("watched", "all_watched"),
        ["viewer_id"],
    )
    probability = (
        F.col("watched")
        / F.col("all_watched")
        * F.col("audience")
        / F.col("channel_audience")
    )
    personalized = (
        _explode_candidate_ranks(affinities, size)
        .join(channel_ranks, ["channel", "rank"])
        .withColumn("score", probability)
    )
    popular = (
        _explode_candidate_ranks(viewer_counts, size)
        .join(global_ranks, "rank")
        .withColumn("score", -1 / F.col("audience"))
    )

    keys = ["viewer_id", "video_id"]
    candidates = (
        personalized.select(*keys, "score")
        .unionByName(popular.select(*keys, "score"))
        .groupBy(*keys)
        .agg(F.max("score").alias("score"))
        .join(watched, keys, "left_anti")
    )
    suggestions = top_n(
        candidates, size, [F.desc("score"), "video_id"], per=["viewer_id"]
    )
    return suggestions.select("viewer_id", "rank_no", "video_id", "score")
