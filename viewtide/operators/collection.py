"""Daily collection: transform landed channel and statistics response pages into snapshot rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, fill_null, total
from viewtide.functions.dates import TOKYO_TZ, local_date
from viewtide.functions.documents import parse_json_object
from viewtide.functions.numbers import parse_integer
from viewtide.functions.videos import watch_url
from viewtide.operators.ranking import top_n
from viewtide.operators.responses import (
    PAGE_KEY,
    RUN_KEY,
    is_valid_page,
    parse_page_body,
    explode_page_items,
    filter_by_runs,
    filter_by_resource,
)
from viewtide.operators.skew import join_lookup
from viewtide.schemas import COUNTER_HEADERS, SNAPSHOT_HEADER
from viewtide.workspace import materialize

DAILY_RESOURCES = ("channel", "statistics")


def _uploads_playlist_id(page: Column) -> Column:
    return null_if_empty(
        F.get(page["items"], 0)["contentDetails"]["relatedPlaylists"]["uploads"]
    )


def collection_day(lag_days: int = 1, zone: str = TOKYO_TZ) -> Column:
    """Return a run's reporting date. A run shortly after midnight reports on the previous day."""
    return F.date_sub(local_date("run_at", zone), lag_days)


def summarize_daily_runs(
    responses: DataFrame, lag_days: int = 1, zone: str = TOKYO_TZ
) -> DataFrame:
    """Return one row per run with its ``view_date``, ``succeeded`` flag and ``video_count``.

    A run succeeded if all its pages are valid and the channel lookup returned an uploads playlist.
    """
    is_lookup = F.col("resource") == "channel"
    has_uploads = F.when(
        is_lookup, _uploads_playlist_id(parse_page_body("channel"))
    ).isNotNull()
    video_count = F.when(
        ~is_lookup,
        F.array_size(parse_json_object("body", "items: array<string>")["items"]),
    )
    pages = (
        filter_by_resource(responses, *DAILY_RESOURCES)
        .groupBy("resource", *PAGE_KEY)
        .agg(
            F.bool_and(is_valid_page()).alias("good"),
            F.bool_or(has_uploads).alias("found"),
            F.max(video_count).alias("videos"),
        )
    )
    runs = pages.groupBy(*RUN_KEY).agg(
        (F.bool_and("good") & F.bool_or("found")).alias("succeeded"),
        total("videos").alias("video_count"),
    )
    return runs.withColumn("view_date", collection_day(lag_days, zone))


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the latest successful run per channel and day."""
    return (
        runs.filter("succeeded")
        .groupBy("channel", "view_date")
        .agg(F.max("run_at").alias("run_at"))
    )


def flatten_video_stats(
    responses: DataFrame,
    selected_runs: DataFrame,
    parse_counter: Callable[[Column], Column] = parse_integer,
) -> DataFrame:
    """Return one snapshot row per statistics item in ``selected_runs``. Missing (owner-hidden) counters become 0."""
    counters = (
        parse_counter(fill_null(f"item.statistics.{name}", "0")).alias(
            SNAPSHOT_HEADER[name]
        )
        for name in COUNTER_HEADERS
    )
    return (
        explode_page_items(
            filter_by_runs(responses, selected_runs), "statistics", known_good=True
        )
        .filter(F.col("item.id").isNotNull())
        .select(
            "channel",
            "view_date",
            F.col("item.id").alias("video_id"),
            *counters,
            watch_url("item.id").alias("video_url"),
            "run_at",
        )
    )


def flatten_channels(responses: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the ``status``, title and uploads playlist from each registered channel's latest lookup."""
    lookups = filter_by_resource(responses, "channel").withColumnRenamed(
        "request_key", "channel_id"
    )
    latest = top_n(
        lookups, 1, [F.desc("run_at"), "page_no"], per=["channel", "channel_id"]
    )
    page = F.col("page")
    status = (
        F.when(F.col("run_at").isNull(), "no_response")
        .when(page.isNull(), "failed")
        .when(F.zeroifnull(F.array_size(page["items"])) == 0, "not_found")
        .when(_uploads_playlist_id(page).isNull(), "no_uploads")
        .otherwise("ok")
    )
    return channels.join(
        latest.withColumn("page", parse_page_body("channel")),
        ["channel", "channel_id"],
        "left",
    ).select(
        "channel",
        "channel_id",
        status.alias("status"),
        F.get(page["items"], 0)["snippet"]["title"].alias("title"),
        _uploads_playlist_id(page).alias("uploads_playlist_id"),
    )


def run_outcomes(runs: DataFrame, channels: DataFrame) -> DataFrame:
    """Report each registered channel as ``ok``, ``failed`` or ``missing`` for every day with at least one run.

    ``day_ok`` is true only if all registered channels are ``ok`` that day.
    """
    attempts = materialize(
        runs.groupBy("view_date", "channel").agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("succeeded")).alias("failed_attempts"),
            F.max_by("video_count", F.when(F.col("succeeded"), F.col("run_at"))).alias(
                "video_count"
            ),
        )
    )
    days = F.lit(
        [row.view_date for row in attempts.select("view_date").distinct().collect()]
    ).cast("array<date>")
    status = (
        F.when(F.col("attempts").isNull(), "missing")
        .when(F.col("video_count").isNull(), "failed")
        .otherwise("ok")
    )
    outcomes = (
        channels.select(F.explode(days).alias("view_date"), "channel")
        .join(attempts, ["view_date", "channel"], "left")
        .select(
            "view_date",
            "channel",
            status.alias("status"),
            "attempts",
            "failed_attempts",
            "video_count",
        )
        .fillna(0, ["attempts", "failed_attempts"])
    )
    daily_status = outcomes.groupBy("view_date").agg(
        F.bool_and(F.col("status") == "ok").alias("day_ok")
    )
    return join_lookup(outcomes, daily_status, ["view_date"])
