"""Streaming job that builds snapshots from statistics API response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.operators import collection
from viewtide.operators.responses import PAGE_KEY, filter_by_resource
from viewtide.operators.skew import join_lookup
from viewtide.schemas import TABLES
from viewtide.sinks.table import StoredTable
from viewtide.sources.files import load_partitions
from viewtide.sources.tables import stream_table
from viewtide.streaming.runner import process_available_batches
from viewtide.workspace import materialize

_LOG_SCHEMA = f"{TABLES['api_responses']}, view_date date"
_SNAPSHOT_SCHEMA = (
    "video_id string, view_count bigint, like_count bigint, comment_count bigint, video_url string, view_date date, "
    "channel string, run_at timestamp"
)


def _open_snapshots_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable.by_day(
        spark, f"{output_dir}/snapshots", _SNAPSHOT_SCHEMA, "view_date"
    )


def ingest_pages(batch_df: DataFrame, output_dir: str) -> None:
    """Append a micro-batch to the page log and rebuild each affected channel-day from all of its logged pages.

    Run status is evaluated against the log, so a late page can complete a run or invalidate one that appeared
    successful. Pages are deduplicated, so replaying a micro-batch is safe.
    """
    spark = batch_df.sparkSession
    log_dir = f"{output_dir}/pages"
    new_pages_df = filter_by_resource(
        batch_df, *collection.DAILY_RESOURCES
    ).dropDuplicates(["resource", *PAGE_KEY])
    new_pages_df = materialize(
        new_pages_df.withColumn("view_date", collection.collection_day())
    )
    new_pages_df.write.mode("append").partitionBy("view_date").parquet(log_dir)

    table = _open_snapshots_table(spark, output_dir)
    affected_df = materialize(new_pages_df.select("channel", "view_date").distinct())
    log_df = load_partitions(
        spark,
        log_dir,
        "parquet",
        _LOG_SCHEMA,
        "view_date",
        table.partitions_of(affected_df),
    )
    pages_df = join_lookup(log_df, affected_df, affected_df.columns, "left_semi").drop(
        "view_date"
    )
    latest_runs_df = collection.latest_successful_runs(
        collection.summarize_daily_runs(pages_df)
    )
    table.replace(
        collection.flatten_video_stats(pages_df, latest_runs_df), scope=affected_df
    )


def stream_stats_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Ingest new ``api_responses`` into ``snapshots/``, keeping one run per channel and day even with late data.

    Returns the source run, row count and total views for each stored channel-day.
    """
    pages_df = stream_table(
        spark, data_dir, "api_responses", landing_dir, files_per_batch
    )
    process_available_batches(
        pages_df, lambda batch_df: ingest_pages(batch_df, output_dir), output_dir
    )
    channel_days = (
        _open_snapshots_table(spark, output_dir)
        .read()
        .groupBy("channel", "view_date", "run_at")
    )
    return channel_days.agg(
        F.count("*").alias("row_count"), total("view_count").alias("view_sum")
    )
