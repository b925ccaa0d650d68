"""Jobs that ingest landed API responses into daily snapshots and report on collection status."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.functions.dates import Period, local_date, parse_compact_date
from viewtide.functions.paths import BUCKET, FLAT, PRIMARY
from viewtide.operators import collection, quality
from viewtide.operators.catalog import is_valid_catalog
from viewtide.plans.defaults import ARRIVAL_DAY, get_date_or_default
from viewtide.plans.runs import evaluate_runs
from viewtide.schemas import COUNTERS, SIX_COLUMNS
from viewtide.sinks.delimited import report_findings
from viewtide.sinks.snapshots import write_snapshots
from viewtide.sources.published import read_snapshots
from viewtide.sources.tables import read_table
from viewtide.workspace import materialize, resolve_output_folder


class CollectionFailedError(RuntimeError):
    """Raised when a channel's daily data was not collected or stored and needs a retry."""


def daily_stats_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
) -> DataFrame:
    """Write one seven-column snapshot per registered channel and day to ``bucket/`` and read them back.

    The scheduled run starts after midnight, so snapshots are dated the previous day. The latest successful attempt
    overwrites its channel-day; a failed attempt writes nothing, deletes nothing and does not block other channels.
    Daily schedules pass ``days`` to limit reads and writes to those dates. Analysis jobs can then use ``output_dir``
    as their ``data_dir`` to read ``video_snapshots``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "daily_stats_ingest")
    responses, selected_runs = evaluate_runs(
        spark, data_dir, output_dir, days, lag_days=1
    )
    write_snapshots(
        collection.flatten_video_stats(responses, selected_runs),
        f"{output_dir}/{BUCKET}",
        selected_runs,
    )
    return read_snapshots(spark, f"{output_dir}/{BUCKET}", days=days).select(
        "channel",
        parse_compact_date("view_date").alias("view_date"),
        "video_id",
        *COUNTERS,
        "video_url",
    )


def manual_collect_dual_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
    dual_write: bool = True,
) -> DataFrame:
    """Publish a manual collection run as six-column snapshots and read back totals per root, channel and day.

    Snapshots use the run date. They are written to ``primary/`` and, if ``dual_write`` is enabled, also to
    ``flat/``, where the archive jobs read them together with the older files.
    """
    output_dir = resolve_output_folder(spark, output_dir, "manual_collect_dual_write")
    responses, selected_runs = evaluate_runs(
        spark, data_dir, output_dir, days, lag_days=0
    )
    video_stats = materialize(collection.flatten_video_stats(responses, selected_runs))
    written_dfs = []
    for root in (PRIMARY, FLAT) if dual_write else (PRIMARY,):
        write_snapshots(video_stats, f"{output_dir}/{root}", selected_runs, SIX_COLUMNS)
        written_df = read_snapshots(spark, f"{output_dir}/{root}", SIX_COLUMNS, days)
        written_dfs.append(written_df.withColumn("root", F.lit(root)))
    return (
        reduce(DataFrame.unionByName, written_dfs)
        .groupBy("root", "channel", parse_compact_date("view_date").alias("view_date"))
        .agg(F.count("*").alias("row_count"), total("view_count").alias("view_sum"))
    )


def scheduled_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the collection outcome for each scheduled day and registered channel.

    Days on which any channel's status is not ``ok`` are reported under ``failed_days`` for retry and, with
    ``strict``, raise ``CollectionFailedError``. A missing catalog snapshot is also reported, but never fails the day.
    """
    output_dir = resolve_output_folder(spark, output_dir, "scheduled_run_report")
    registry = read_table(spark, data_dir, "channels")
    if registry.isEmpty():
        raise ValueError("the channel registry is empty")
    catalogs = read_table(spark, data_dir, "catalog_documents").filter(
        is_valid_catalog()
    )
    catalog_dates = [
        row[0]
        for row in catalogs.select(F.date_sub(local_date("fetched_at"), 1))
        .distinct()
        .collect()
    ]
    runs = collection.summarize_daily_runs(read_table(spark, data_dir, "api_responses"))
    outcomes = materialize(
        collection.run_outcomes(runs, registry).withColumn(
            "catalog_ok", F.col("view_date").isin(catalog_dates)
        )
    )
    days_without_catalog = (
        outcomes.filter(~F.col("catalog_ok")).select("view_date").distinct()
    )
    report_findings(days_without_catalog, output_dir, "days_without_catalog")
    failed = (
        outcomes.filter(F.col("status") != "ok")
        .groupBy("view_date")
        .agg(F.count("*").alias("channels_to_retry"))
    )
    if (
        failed_day_count := report_findings(failed, output_dir, "failed_days")
    ) and strict:
        raise CollectionFailedError(
            f"{failed_day_count} days need a retry; see {output_dir}/reports/failed_days"
        )
    return outcomes


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered channel's title and uploads playlist from its latest lookup, or the failure reason."""
    registry = read_table(spark, data_dir, "channels")
    return collection.flatten_channels(
        read_table(spark, data_dir, "api_responses"), registry
    )


def arrival_check(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Report the presence and size of each registered channel's file for ``day`` in ``primary/`` and ``flat/``."""
    registry = read_table(spark, data_dir, "channels")
    files = read_table(spark, data_dir, "snapshot_files")
    return quality.arrival_check(
        registry, files, get_date_or_default(day, ARRIVAL_DAY, "day")
    )
