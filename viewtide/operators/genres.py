"""Genre classification using ordered rules, and view gain summaries by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, fill_null, string_array
from viewtide.functions.lookups import nested_literal
from viewtide.functions.numbers import percent
from viewtide.functions.text import first_matching_pattern
from viewtide.operators.ranking import collect_ordered_list, top_n
from viewtide.operators.rules import apply_rules, collect_if_single_group
from viewtide.operators.skew import join_aggregate, join_lookup
from viewtide.workspace import materialize_to_scratch

UNCLASSIFIED = "未分類"
PLAYLIST_SEPARATOR = " / "


def classify_genre(df: DataFrame, text: Column, rules: DataFrame) -> DataFrame:
    """Add the ``rule_no`` and ``genre`` of the lowest-numbered rule in ``genre_rules`` that matches ``text``.

    Matching is case-insensitive. Rows with no text or no match get a null ``rule_no`` and the genre ``UNCLASSIFIED``.
    Any number of rules is supported: if they do not fit in one group, each group is applied to the distinct texts
    and the lowest-numbered match across all groups is used.
    """

    def match_rule_group(texts: DataFrame, rule_group: list[Row]) -> DataFrame:
        return texts.select(
            "_text",
            F.explode(F.array_compact(F.array(_first_matching_rule(rule_group)))).alias(
                "_rule"
            ),
        )

    patterns = rules.select(
        "rule_no", "genre", F.explode("patterns").alias("pattern")
    ).dropna()
    with_text = df.withColumn("_text", null_if_empty(text))
    if (rule_group := collect_if_single_group(patterns)) is not None:
        with_rule = with_text.withColumn(
            "_rule", _first_matching_rule(sorted(rule_group))
        )
    else:
        with_text = materialize_to_scratch(with_text)
        matches = apply_rules(
            with_text.select("_text").dropna().distinct(), patterns, match_rule_group
        )
        with_rule = join_aggregate(
            with_text,
            matches.groupBy("_text").agg(F.min("_rule").alias("_rule")),
            ["_text"],
            "left",
        )
    classified = with_rule.withColumns(
        {
            "rule_no": F.col("_rule.rule_no"),
            "genre": fill_null("_rule.genre", UNCLASSIFIED),
        }
    )
    return classified.drop("_text", "_rule")


def _first_matching_rule(rule_group: list[Row]) -> Column:
    rules = nested_literal(
        [row.asDict() for row in rule_group],
        "array<struct<rule_no: bigint, genre: string>>",
    )
    return F.get(
        rules,
        first_matching_pattern(
            "_text", [row.pattern for row in rule_group], ignore_case=True
        ),
    )


def add_genre_names(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up the ``genre`` for each ``rule_no``, defaulting to ``UNCLASSIFIED`` when it is null."""
    return join_lookup(
        df, rules.select("rule_no", "genre"), ["rule_no"], "left"
    ).fillna(UNCLASSIFIED, ["genre"])


def add_genre(
    videos: DataFrame, playlist_entries: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add each video's genre and ``playlists``, the sorted titles of its own channel's playlists that contain it.

    Playlist titles are a stronger genre signal, so the video title is only used for videos that are in no playlist.
    """
    playlist_titles = (
        playlist_entries.filter(F.col("playlist_title") != "")
        .groupBy("video_id", "channel")
        .agg(F.sort_array(F.collect_set("playlist_title")).alias("playlists"))
    )
    with_playlists = videos.join(playlist_titles, ["video_id", "channel"], "left")
    classified = classify_genre(
        with_playlists,
        F.coalesce(F.array_join("playlists", PLAYLIST_SEPARATOR), "title"),
        rules,
    )
    return classified.withColumn("playlists", F.coalesce("playlists", string_array([])))


def _top_videos_per_genre(gains: DataFrame, limit: int) -> DataFrame:
    return top_n(
        gains, limit, [F.desc("views_gained"), "video_id"], per=["channel", "genre"]
    )


def genre_summary(gains: DataFrame) -> DataFrame:
    """Summarise each channel and genre: video count, total, mean and maximum gain, and share and rank by total gain."""
    channel_window = Window.partitionBy("channel")
    totals = gains.groupBy("channel", "genre").agg(
        F.count("*").alias("video_count"),
        F.sum("views_gained").alias("total_gain"),
        F.rint(F.sum("views_gained") / F.count("*")).cast("bigint").alias("mean_gain"),
        F.max("views_gained").alias("max_gain"),
    )
    return totals.withColumns(
        {
            "share_pct": percent(
                "total_gain", F.sum("total_gain").over(channel_window)
            ),
            "genre_no": F.row_number().over(
                channel_window.orderBy(F.desc("total_gain"), "genre")
            ),
        }
    )


def genre_top_titles(gains: DataFrame, limit: int = 3) -> DataFrame:
    """Collect the top videos' titles per channel and genre into ``top_titles``, in descending order of gain."""
    titles = collect_ordered_list(F.coalesce("title", "video_id"), "rank_no")
    return (
        _top_videos_per_genre(gains, limit)
        .groupBy("channel", "genre")
        .agg(titles.alias("top_titles"))
    )


def genre_top(gains: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top videos by gain per channel and genre, with the genre's rank and video count."""
    genres = genre_summary(gains).select(
        "channel", "genre", "genre_no", F.col("video_count").alias("genre_videos")
    )
    return _top_videos_per_genre(gains, limit).join(genres, ["channel", "genre"])


def top_unclassified_videos(gains: DataFrame, limit: int = 20) -> DataFrame:
    """Return each channel's top unclassified videos by gain, with its unclassified and total video counts."""
    is_unclassified = F.col("genre") == UNCLASSIFIED
    counts = gains.groupBy("channel").agg(
        F.count_if(is_unclassified).alias("unclassified_count"),
        F.count("*").alias("cohort_count"),
    )
    return _top_videos_per_genre(gains.filter(is_unclassified), limit).join(
        counts, "channel"
    )
