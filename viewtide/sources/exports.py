"""Readers for the watch histories and comments that viewers export from the platform.

Executors list the folders and stream the files, so there is no limit on the number of viewers or on file size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty
from viewtide.functions.dates import parse_instant
from viewtide.functions.documents import parse_json_object
from viewtide.sources.records import array_elements, named_cells
from viewtide.sources.trees import LINEAGE_COLUMNS, list_files, read_records

_WATCH_ENTRY_FIELDS = "header: string, title: string, titleUrl: string, subtitles: array<struct<name: string>>, time: string"

# Maps comment export headers to output column names. Only the first three are required.
COMMENT_HEADER = {
    "Channel ID": "author",
    "Video ID": "video_id",
    "Comment Text": "text",
    "Comment ID": "comment_id",
    "Parent Comment ID": "parent_id",
    "Comment Create Timestamp": "published_at",
}
REQUIRED_COMMENT_HEADER = tuple(COMMENT_HEADER)[:3]


def scan_watch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``VIEWER_ID.json`` files (one JSON array each) into the ``watch_history`` schema plus ``LINEAGE_COLUMNS``.

    Unknown keys are ignored. ``fault`` is ``not_object`` or ``no_time`` for an invalid element, and ``bad_name`` for
    every element of a misnamed file. File-level errors (``unreadable``, ``not_array``, ``cut_off``) also produce a row.
    """
    files_df = list_files(spark, folder).filter(F.col("file_path").endswith(".json"))
    entry = parse_json_object(
        F.try_validate_utf8(F.col("element").cast("string")), _WATCH_ENTRY_FIELDS
    )
    entries_df = read_records(
        files_df, folder, array_elements, "element binary"
    ).withColumn("entry", entry)
    viewer_id = F.regexp_extract("file_path", r"(?:^|/)(-?[0-9]+)\.json\z", 1).try_cast(
        "bigint"
    )
    error_code = (
        F.when(F.isnull("viewer_id"), "bad_name")
        .when(F.isnull("entry"), "not_object")
        .when(F.isnull("watched_at"), "no_time")
    )
    parsed_df = entries_df.withColumns(
        {"viewer_id": viewer_id, "watched_at": parse_instant("entry.time")}
    )
    return parsed_df.withColumn("fault", F.coalesce("fault", error_code)).select(
        "viewer_id",
        F.col("entry.header").alias("product"),
        "entry.title",
        F.col("entry.titleUrl").alias("title_url"),
        F.get("entry.subtitles", 0)["name"].alias("subtitle"),
        "watched_at",
        *LINEAGE_COLUMNS,
    )


def scan_comment_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``comments*.csv`` files into the ``video_comments`` schema plus ``LINEAGE_COLUMNS``.

    ``Channel ID`` is the viewer's own channel and maps to ``author``; exports do not include the video's channel. A
    missing comment ID is generated from the file path and record number. In addition to the error codes from
    ``named_cells`` and ``read_records``, ``fault`` is ``no_viewer`` when the author is empty.
    """
    files_df = list_files(spark, folder).filter(
        F.col("file_path").rlike(r"(^|/)comments[^/]*\.csv\z")
    )
    parser = partial(
        named_cells, columns=COMMENT_HEADER, required=REQUIRED_COMMENT_HEADER
    )
    records_df = read_records(
        files_df,
        folder,
        parser,
        ", ".join(f"{name} string" for name in COMMENT_HEADER.values()),
    )
    return records_df.withColumn(
        "fault", F.coalesce("fault", F.when(F.col("author") == "", "no_viewer"))
    ).select(
        "video_id",
        F.coalesce(
            null_if_empty("comment_id"), F.concat_ws("#", "file_path", "record_no")
        ).alias("comment_id"),
        null_if_empty("parent_id").alias("parent_id"),
        "author",
        "text",
        F.lit(0).cast("bigint").alias("like_count"),
        parse_instant("published_at").alias("published_at"),
        null_if_empty("parent_id").isNotNull().alias("is_reply"),
        *LINEAGE_COLUMNS,
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Keep records with no ``fault`` and drop the lineage columns to match the target table's schema."""
    return records_df.filter(F.isnull("fault")).drop(*LINEAGE_COLUMNS)


def summarize_errors_by_file(records_df: DataFrame) -> DataFrame:
    """Return the record count and first record number for each file and error code."""
    errors_by_file = records_df.dropna(subset=["fault"]).groupBy("file_path", "fault")
    return errors_by_file.agg(
        F.count("*").alias("records"), F.min("record_no").alias("first_record")
    )


def read_watch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records from ``scan_watch_exports`` as the ``watch_history`` table."""
    return filter_valid_records(scan_watch_exports(spark, folder))


def read_comment_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records from ``scan_comment_exports`` as the ``video_comments`` table."""
    return filter_valid_records(scan_comment_exports(spark, folder))
