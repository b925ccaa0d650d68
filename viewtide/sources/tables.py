"""Readers for the input tables in a data folder.

Each table is a Parquet file or folder named ``NAME.parquet``. Some tables fall back to their raw source files, so jobs
can also run directly on a collector's folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.sizing import scan_by_row_count
from viewtide.schemas import SYNCED_TABLE, TABLES
from viewtide.sources.dictionary import read_forms, read_links
from viewtide.sources.exports import read_comment_exports, read_watch_exports
from viewtide.sources.published import (
    read_catalog,
    read_synced,
    scan_bucket,
    scan_channels,
)
from viewtide.sources.trees import read_files, read_store
from viewtide.workspace import exists

WATCH_EXPORTS = "watch_exports"
COMMENT_EXPORTS = "comment_exports"


def _read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_files(spark, folder, ".tsv").select(
        F.col("file_path").alias("sheet_name"), "content"
    )


# Raw source paths (relative to the data folder) and their readers, by table. The first existing path is used.
_RAW_FORMAT_READERS = {
    "video_snapshots": {"bucket": scan_bucket, SYNCED_TABLE: read_synced},
    "videos": {
        "videos.ndjson": read_catalog,
        "videos": partial(read_catalog, partitions=["feed"]),
    },
    "channels": {"channels.json": scan_channels},
    "snapshot_files": {"": read_store},
    "ranking_sheets": {"": _read_sheet_files},
    "watch_history": {WATCH_EXPORTS: read_watch_exports},
    "video_comments": {COMMENT_EXPORTS: read_comment_exports},
    "word_forms": {"dictionary": read_forms},
    "word_links": {"dictionary": read_links},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to raw files if the Parquet path does not exist."""
    if name in _RAW_FORMAT_READERS and not exists(spark, table_path(data_dir, name)):
        for subpath, read_raw in _RAW_FORMAT_READERS[name].items():
            if exists(spark, f"{data_dir}/{subpath}"):
                return read_raw(spark, f"{data_dir}/{subpath}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``video_snapshots`` for jobs that shuffle by video, sizing Parquet input partitions by row count."""
    read_fn = partial(read_table, data_dir=data_dir, name="video_snapshots")
    return (
        scan_by_row_count(spark, read_fn)
        if exists(spark, table_path(data_dir, "video_snapshots"))
        else read_fn(spark)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    landing_dir: str | None,
    files_per_batch: int,
) -> DataFrame:
    """Read an input table as a file stream from ``landing_dir``, which defaults to the table's path."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark can only stream a single file through a glob pattern, so wrap the name in braces.
    return reader.parquet(landing_dir or table_path(data_dir, f"{{{name}}}"))
