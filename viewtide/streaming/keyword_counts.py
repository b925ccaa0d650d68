"""Streaming job that counts keyword mentions in comments per channel and day.

Two streaming queries run in sequence. The first logs each micro-batch's distinct mentions with their channel. It uses
batch operations to deduplicate before the shuffle and to split skewed video keys, which a stateful query cannot do.
The second aggregates the log, using state to deduplicate comments across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.comments import keyword_mentions, select_keywords, with_channel
from viewtide.operators.skew import prefilter
from viewtide.session import session_setting
from viewtide.sinks.layers import LayeredTable
from viewtide.sources.tables import read_table, stream_table
from viewtide.streaming.runner import process_available_batches
from viewtide.workspace import exists, materialize

_KEY = ("channel", "comment_date", "keyword")
_KEY_SCHEMA = "channel string, comment_date date, keyword string"
_STATE_ON_DISK = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest total for each key. Counts never decrease, so this is the maximum."""
    return totals.groupBy(*_KEY).agg(F.max("mentions").alias("mentions"))


def _open_counts_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    return LayeredTable(
        spark,
        f"{output_dir}/keyword_counts",
        f"{_KEY_SCHEMA}, mentions bigint",
        _get_latest_totals,
    )


def log_mentions(
    batch_df: DataFrame, data_dir: str, keywords_df: DataFrame, log_dir: str
) -> None:
    """Append keyword mentions from comments on catalog videos to the log. Replaying a micro-batch is safe."""
    mentions_df = materialize(keyword_mentions(batch_df, keywords_df).distinct())
    videos_df = prefilter(
        read_table(batch_df.sparkSession, data_dir, "videos"), mentions_df, "video_id"
    )
    with_channel(mentions_df, videos_df).select(*_KEY, "comment_id").write.mode(
        "append"
    ).parquet(log_dir)


def count_mentions(spark: SparkSession, log_dir: str, output_dir: str) -> None:
    """Update the stored counts from the mention log.

    There is no watermark because a comment can be refetched years later. The state holds only the IDs of matching
    comments and is stored on disk in RocksDB. Each micro-batch writes totals, not increments, so writes are idempotent.
    """
    mentions_df = spark.readStream.schema(f"{_KEY_SCHEMA}, comment_id string").parquet(
        log_dir
    )
    counts_df = (
        mentions_df.distinct().groupBy(*_KEY).agg(F.count("*").alias("mentions"))
    )

    def write_totals(totals: DataFrame) -> None:
        _open_counts_table(totals.sparkSession, output_dir).append(totals)

    with session_setting(
        spark, "spark.sql.streaming.stateStore.providerClass", _STATE_ON_DISK
    ):
        process_available_batches(
            counts_df, write_totals, f"{output_dir}/counting", output_mode="update"
        )


def stream_keyword_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update ``keyword_counts/`` from new ``video_comments``, counting duplicate comments only once."""
    comments_df = stream_table(
        spark, data_dir, "video_comments", landing_dir, files_per_batch
    )
    keywords_df = select_keywords(read_table(spark, data_dir, "vocabulary"))
    log_dir = f"{output_dir}/mentions"
    process_available_batches(
        comments_df,
        lambda batch_df: log_mentions(batch_df, data_dir, keywords_df, log_dir),
        output_dir,
    )
    if exists(spark, log_dir):
        count_mentions(spark, log_dir, output_dir)
    return _open_counts_table(spark, output_dir).read()
