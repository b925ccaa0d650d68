"""Operations on the bipartite playlist-video graph. All use membership edges; video pairs are never generated."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.components import connected_components
from viewtide.operators.skew import join_aggregate
from viewtide.workspace import materialize, materialize_to_scratch

_HOPS_PER_UNION = 8


def find_playlist_families(playlist_entries: DataFrame) -> DataFrame:
    """Return each playlist's family (its connected component through shared videos) and the family's size."""
    memberships = materialize(
        playlist_entries.select("video_id", "playlist_id").distinct()
    )
    min_playlist_ids = materialize(
        memberships.groupBy("video_id").agg(F.min("playlist_id").alias("low"))
    )
    edges = memberships.join(min_playlist_ids, "video_id").select(
        F.col("playlist_id").alias("high"), "low"
    )
    roots = connected_components(edges.filter(F.col("high") != F.col("low")))
    playlists = materialize(
        edges.groupBy("high")
        .agg(F.count_if(F.col("high") == F.col("low")).alias("own_videos"))
        .join(roots, "high", "left")
        .select(
            F.col("high").alias("playlist_id"),
            F.coalesce("low", "high").alias("family_id"),
            "own_videos",
        )
    )
    family_sizes = playlists.groupBy("family_id").agg(
        F.count("*").alias("family_playlists"),
        F.sum("own_videos").alias("family_videos"),
    )
    with_sizes = join_aggregate(playlists, family_sizes, ["family_id"])
    return with_sizes.select(
        "playlist_id", "family_id", "family_playlists", "family_videos"
    )


def _min_neighbour_rules(sources: DataFrame, unclassified: DataFrame) -> DataFrame:
    """Return, for each ``unclassified`` video, the lowest ``rule_no`` among the ``sources`` in its playlists."""
    min_rule_no = F.min("rule_no").alias("rule_no")
    playlist_rules = sources.groupBy("playlist_id").agg(min_rule_no)
    return (
        join_aggregate(unclassified, playlist_rules, ["playlist_id"])
        .groupBy("video_id")
        .agg(min_rule_no)
    )


def propagate_nearest_rules(
    videos: DataFrame, playlist_entries: DataFrame
) -> DataFrame:
    """Fill each null ``rule_no`` with the lowest among the nearest classified videos, and add the distance as ``hops``.

    Runs a breadth-first search through the playlists. Memberships are materialised once, and each iteration writes
    only the videos it reaches. The graph is undirected, so only videos in the last two frontiers can be revisited.
    """
    memberships = playlist_entries.select("video_id", "playlist_id").distinct()
    edges = materialize_to_scratch(
        memberships.join(videos.select("video_id", "rule_no"), "video_id")
    )
    sources = edges.dropna(subset=["rule_no"])
    unclassified = edges.filter(F.col("rule_no").isNull()).drop("rule_no")
    assignments = videos.dropna(subset=["rule_no"]).select(
        "video_id", "rule_no", F.lit(0).alias("hops")
    )
    last_frontier = second_last_frontier = unclassified.select("video_id").limit(0)
    for hops in count(1):
        frontier = materialize_to_scratch(
            _min_neighbour_rules(sources, unclassified).join(
                last_frontier.union(second_last_frontier), "video_id", "left_anti"
            )
        )
        if frontier.isEmpty():
            break
        sources, last_frontier, second_last_frontier = (
            unclassified.join(frontier, "video_id"),
            frontier.select("video_id"),
            last_frontier,
        )
        assignments = assignments.union(frontier.withColumn("hops", F.lit(hops)))
        if hops % _HOPS_PER_UNION == 0:
            assignments = materialize_to_scratch(assignments)
    return videos.drop("rule_no").join(assignments.distinct(), "video_id", "left")
