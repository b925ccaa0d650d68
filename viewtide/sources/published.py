"""Readers for the output of the collection and catalog jobs, and for the JSON channel registry."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.functions.dates import format_compact_date
from viewtide.functions.documents import is_object
from viewtide.functions.paths import (
    BUCKET,
    is_collected_path,
    to_relative_path,
    to_canonical_path,
)
from viewtide.functions.videos import parse_catalog_video
from viewtide.schemas import (
    COUNTER_HEADERS,
    SEVEN_COLUMNS,
    SNAPSHOT_HEADER,
    SYNCED_SCHEMA,
)
from viewtide.sources.delimited import CSV_ROUND_TRIP_OPTIONS
from viewtide.sources.files import load_folder, load_partitions, relative_path
from viewtide.workspace import list_child_names


def _build_schema_ddl(header: Sequence[str]) -> str:
    return ", ".join(
        f"{SNAPSHOT_HEADER[name]} {'bigint' if name in COUNTER_HEADERS else 'string'}"
        for name in header
    )


def read_snapshots(
    spark: SparkSession,
    root: str,
    header: Sequence[str] = SEVEN_COLUMNS,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Read the output of ``write_snapshots`` with the ``video_snapshots`` schema, optionally limited to ``days``."""
    schema = f"{_build_schema_ddl(header)}, day string, channel_name string"
    available_days = (
        name.removeprefix("day=") for name in list_child_names(spark, root)
    )
    selected_days = (
        available_days if days is None else (f"{day:%Y%m%d}" for day in days)
    )
    df = load_partitions(
        spark, root, "csv", schema, "day", selected_days, **CSV_ROUND_TRIP_OPTIONS
    ).dropna(subset=["video_id"])
    path = relative_path(spark, F.input_file_name(), root)
    with_path_df = df.withColumns(
        {"channel": fill_null("channel_name", ""), "file_path": path}
    )
    return with_path_df.drop("day", "channel_name")


def scan_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read seven-column CSV files with the ``video_snapshots`` schema.

    Columns are matched by position and files are splittable. A record with the wrong column count or a non-integer
    counter fails the query, regardless of which columns are selected. Files in a collected folder share one
    ``file_path``, which sorts immediately after the path of the corresponding standalone file.
    """
    csv_options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    listing_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    df = load_folder(
        spark,
        root,
        "csv",
        _build_schema_ddl(SEVEN_COLUMNS),
        **csv_options,
        **listing_options,
    )
    store_path = F.concat(
        F.lit(f"{BUCKET}/"), relative_path(spark, F.input_file_name(), root)
    )
    with_path_df = df.withColumn("file_path", store_path)
    path = F.when(
        is_collected_path(), F.concat(to_canonical_path(), F.lit("/"))
    ).otherwise(F.col("file_path"))
    return with_path_df.withColumn("file_path", to_relative_path(BUCKET, path)).fillna(
        "", ["video_id"]
    )


def read_synced(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``bucket_table_sync`` table with the ``video_snapshots`` schema. Date filters prune partitions."""
    current_df = load_folder(spark, path, "parquet", SYNCED_SCHEMA).filter(
        ~F.col("beaten")
    )
    return current_df.withColumn("view_date", format_compact_date("view_date")).select(
        *SNAPSHOT_HEADER.values(), "file_path"
    )


def _read_catalog_lines(
    spark: SparkSession, path: str, partitions: Sequence[str]
) -> DataFrame:
    lines_df = load_folder(
        spark,
        path,
        "text",
        ", ".join(f"{name} string" for name in ("line", *partitions)),
    )
    return lines_df.fillna("").withColumn(
        "video", parse_catalog_video(F.when(is_object("line"), F.col("line")))
    )


def scan_catalog(
    spark: SparkSession, path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Parse NDJSON video files, returning any partition columns followed by the typed, renamed video fields."""
    return _read_catalog_lines(spark, path, partitions).select(*partitions, "video.*")


def read_catalog(
    spark: SparkSession, path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read the NDJSON catalog as ``videos``, deduplicated to each video's last line in its highest partition."""
    sort_key = F.struct(
        *partitions,
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    lines_df = (
        _read_catalog_lines(spark, path, partitions)
        .withColumn("place", sort_key)
        .filter(F.isnotnull("video.video_id"))
    )
    latest_df = lines_df.groupBy("video.video_id").agg(
        F.max_by("video", "place").alias("video")
    )
    return latest_df.select("video.*").withColumnRenamed("thumbnail_url", "thumbnail")


def scan_channels(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``{"channels": [{"id": ..., "name": ...}]}`` registry file into ``channel`` and ``channel_id`` columns."""
    reader = spark.read.schema("channels array<struct<id: string, name: string>>")
    channels_df = reader.json(path, multiLine=True, mode="FAILFAST").select(
        F.inline("channels")
    )
    return channels_df.select(
        F.col("name").alias("channel"), F.col("id").alias("channel_id")
    )
