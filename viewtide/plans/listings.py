"""Jobs that build each channel's video master and playlist map from landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty
from viewtide.functions.videos import classify_video_type
from viewtide.operators import listings, playlist_graph
from viewtide.operators.responses import latest_complete_runs, filter_by_runs
from viewtide.schemas import TABLES
from viewtide.sinks.delimited import (
    TSV,
    export_report,
    report_findings,
    write_csv_partitions,
)
from viewtide.sinks.layers import LayeredTable, make_latest_update_resolver
from viewtide.sources.delimited import read_csv
from viewtide.sources.tables import read_table
from viewtide.workspace import materialize, resolve_output_folder


def _write_dimension(rows: DataFrame, runs: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the CSV partitions of the channels in ``runs``, then read back the rows for all channels."""
    write_csv_partitions(rows, table_dir, ["channel"], rebuilt=runs)
    saved_rows = read_csv(
        rows.sparkSession, table_dir, rows.schema.toNullable().toDDL()
    )
    return (
        saved_rows.dropna(subset=["video_id"])
        .fillna({"channel": ""})
        .select(rows.columns)
    )


def video_master_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each channel's uploads, with Tokyo publish time, duration and Shorts flag, under ``video_master/``.

    Uses the latest run whose upload and detail pages all succeeded. If there is none, the existing master is kept.
    """
    output_dir = resolve_output_folder(spark, output_dir, "video_master_build")
    responses = read_table(spark, data_dir, "api_responses")
    runs = latest_complete_runs(responses, "uploads", also_good=["details"])
    return _write_dimension(
        listings.build_video_master(filter_by_runs(responses, runs)),
        runs,
        f"{output_dir}/video_master",
    )


def playlist_map_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each channel's playlist entries under ``playlist_map/``.

    A playlist with a failed page is dropped entirely and reported, because a partial playlist would skew the genres.
    """
    output_dir = resolve_output_folder(spark, output_dir, "playlist_map_build")
    responses = read_table(spark, data_dir, "api_responses")
    runs = latest_complete_runs(responses, "playlists")
    pages = filter_by_runs(responses, runs)
    fetch_status = materialize(listings.get_playlist_fetch_status(pages))
    report_findings(
        fetch_status.dropna(subset=["failure"]), output_dir, "dropped_playlists"
    )
    entries = listings.flatten_memberships(pages, fetch_status).dropna(
        subset=["video_id"]
    )
    return _write_dimension(entries, runs, f"{output_dir}/playlist_map")


def playlist_map_cached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh: Sequence[str] = (),
) -> DataFrame:
    """Look up each registered channel's playlist map in the ``playlist_maps/`` cache, building it on a cache miss.

    The cache is seeded from ``playlist_entries``. Channels in ``refresh`` are rebuilt even if already cached.
    Returns the origin and size of each channel's map.
    """
    output_dir = resolve_output_folder(spark, output_dir, "playlist_map_cached")
    cache = LayeredTable(
        spark,
        f"{output_dir}/playlist_maps",
        TABLES["playlist_entries"],
        make_latest_update_resolver(["channel"]),
    )
    if cache.is_new():
        cache.append(read_table(spark, data_dir, "playlist_entries"))
    channels = read_table(spark, data_dir, "channels").select("channel")
    cached_channels = (
        cache.read()
        .select("channel")
        .distinct()
        .filter(~F.col("channel").isin(list(refresh)))
    )

    responses = read_table(spark, data_dir, "api_responses")
    uncached_channels = channels.join(cached_channels, "channel", "left_anti")
    runs = materialize(
        latest_complete_runs(responses, "playlists").join(uncached_channels, "channel")
    )
    channels_to_build = runs.select("channel")
    if not channels_to_build.isEmpty():
        pages = filter_by_runs(responses, runs)
        entries = listings.flatten_memberships(
            pages, listings.get_playlist_fetch_status(pages)
        )
        # A marker row with a null playlist records that the channel's map was built, even if the map is empty.
        cache.append(entries.unionByName(channels_to_build, allowMissingColumns=True))

    map_sizes = (
        cache.read()
        .groupBy("channel")
        .agg(
            F.count("playlist_id").alias("entry_count"),
            F.count_distinct(null_if_empty("playlist_title")).alias("title_count"),
        )
    )
    origin = (
        F.when(F.col("run_at").isNotNull(), "built")
        .when(F.col("entry_count").isNull(), "none")
        .otherwise("saved")
    )
    summary = channels.join(runs, "channel", "left").join(map_sizes, "channel", "left")
    return summary.select(
        "channel", origin.alias("origin"), "entry_count", "title_count"
    ).fillna(0)


def video_playlist_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export video-to-playlist memberships as a TSV for spreadsheets, including uploads that are in no playlist."""
    output_dir = resolve_output_folder(spark, output_dir, "video_playlist_export")
    responses = read_table(spark, data_dir, "api_responses")
    runs = latest_complete_runs(
        responses, "uploads", also_good=["playlists", "playlist_items"]
    )
    rows = materialize(
        listings.build_video_playlist_map(filter_by_runs(responses, runs))
    )
    sorted_rows = rows.orderBy("channel", "video_id", F.asc_nulls_last("playlist_id"))
    export_report(sorted_rows, f"{output_dir}/video_playlists", TSV, bom=True)
    return rows


def video_details_lookup(
    spark: SparkSession, data_dir: str, *, include_days: bool = False
) -> DataFrame:
    """Return the latest title, publish time, duration and type of each video in the detail responses."""
    details = listings.flatten_video_details(
        read_table(spark, data_dir, "api_responses"), include_days=include_days
    )
    return details.withColumn("video_type", classify_video_type("duration_seconds"))


def playlist_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's playlists with title, description and reported item count, from its latest complete run."""
    responses = read_table(spark, data_dir, "api_responses")
    return listings.flatten_playlists(
        filter_by_runs(responses, latest_complete_runs(responses, "playlists"))
    )


def playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and distinct videos per playlist title, and titles per channel."""
    return listings.playlist_sizes(read_table(spark, data_dir, "playlist_entries"))


def playlist_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group playlists that share videos into connected components, across channels.

    This identifies series whose rankings overlap.
    """
    return playlist_graph.find_playlist_families(
        read_table(spark, data_dir, "playlist_entries")
    )
