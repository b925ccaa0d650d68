"""Streaming job that upserts fetched catalog documents into the catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.videos import parse_catalog_video
from viewtide.operators.catalog import FETCH, explode_catalog, judge_catalogs
from viewtide.operators.ranking import top_n
from viewtide.sinks.delimited import report_findings
from viewtide.sinks.layers import LayeredTable
from viewtide.sources.tables import read_table, stream_table
from viewtide.streaming.runner import process_available_batches
from viewtide.workspace import materialize

_KEYS = ("videoId", "channel", "title", "publishedAt", "durationSec", "available")
_SCHEMA = (
    "video_id string, channel string, title string, published_at timestamp, duration_seconds bigint, "
    "available boolean, fetched_at timestamp, feed string, place int"
)
_ORIGIN = ("fetched_at", "feed", "place")


def _open_catalog_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    return LayeredTable(spark, f"{output_dir}/catalog", _SCHEMA, _get_latest_videos)


def _get_latest_videos(videos: DataFrame) -> DataFrame:
    return top_n(
        videos, 1, [F.desc_nulls_last(name) for name in _ORIGIN], per=["video_id"]
    ).drop("rank_no")


def upsert_documents(batch_df: DataFrame, output_dir: str) -> None:
    """Report invalid documents in a micro-batch and upsert the videos from the valid ones.

    Each row stores its fetch time and source, so a late-arriving older document cannot overwrite newer data.
    """
    documents_df = materialize(batch_df.dropDuplicates(list(FETCH)))
    invalid_df = (
        judge_catalogs(documents_df)
        .filter(F.col("verdict") != "valid")
        .select(*FETCH, "verdict")
    )
    report_findings(invalid_df, output_dir, "invalid_catalogs")

    videos_df = explode_catalog(documents_df).select(
        parse_catalog_video("video", _KEYS).alias("video"), *_ORIGIN
    )
    updates_df = _get_latest_videos(
        videos_df.select("video.*", *_ORIGIN).dropna(subset=["video_id"])
    )
    _open_catalog_table(batch_df.sparkSession, output_dir).append(updates_df)


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Upsert new ``catalog_documents`` into the ``catalog/`` table, seeding it from ``videos`` on the first run."""
    table = _open_catalog_table(spark, output_dir)
    if table.is_new():
        table.append(
            read_table(spark, data_dir, "videos").withColumns(
                dict.fromkeys(_ORIGIN, F.lit(None))
            )
        )
    documents_df = stream_table(
        spark, data_dir, "catalog_documents", landing_dir, files_per_batch
    )
    process_available_batches(
        documents_df,
        lambda batch_df: upsert_documents(batch_df, output_dir),
        output_dir,
    )
    return table.read().drop("feed", "place")
