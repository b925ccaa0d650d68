"""End-to-end daily pipelines: collect statistics, write snapshot files, and analyse the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.functions.dates import Period, format_compact_date
from viewtide.functions.numbers import parse_whole_decimal
from viewtide.functions.paths import PRIMARY
from viewtide.operators import archive
from viewtide.operators.collection import flatten_video_stats
from viewtide.operators.series import SERIES_KEY
from viewtide.plans.catalog import catalog_publish
from viewtide.plans.collection import CollectionFailedError, daily_stats_ingest
from viewtide.plans.rankings import daily_leaders
from viewtide.plans.runs import evaluate_runs
from viewtide.schemas import SIX_COLUMNS
from viewtide.sinks.delimited import report_findings
from viewtide.sinks.files import write_files
from viewtide.sinks.snapshots import write_snapshots
from viewtide.sources.tables import read_table
from viewtide.sources.trees import read_store
from viewtide.workspace import (
    materialize,
    resolve_output_folder,
    materialize_to_scratch,
)


def collect_and_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
    size: int = 20,
) -> DataFrame:
    """Run the scheduled pipeline: ingest statistics, publish the catalog, and rank daily view gains from the output.

    Writes ``bucket/`` and ``videos/`` to ``output_dir``, which other analyses can then use as their data directory.
    Failed runs and invalid catalogs are reported without blocking the rest. A rerun overwrites only its own
    channel-days.
    """
    output_dir = resolve_output_folder(spark, output_dir, "collect_and_rank")
    daily_stats_ingest(spark, data_dir, output_dir, days=days)
    catalog_publish(spark, data_dir, output_dir)
    return daily_leaders(spark, output_dir, size=size)


def collect_and_extend_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
) -> DataFrame:
    """Run the manual pipeline: add the collected statistics to the archive and return the combined history.

    The archive is copied to ``primary/`` in ``output_dir``, unless that is ``data_dir`` itself. Each collected
    channel-day overwrites its existing file; other files are unchanged. Unreadable files and failed runs are
    reported and skipped. The job is idempotent.
    """
    output_dir = resolve_output_folder(spark, output_dir, "collect_and_extend_archive")
    if output_dir != data_dir.rstrip("/"):
        source_files = archive.snapshot_files(
            read_table(spark, data_dir, "snapshot_files")
        )
        report_findings(
            archive.unreadable(source_files), output_dir, "unreadable_files"
        )
        write_files(source_files, output_dir, overwrite=False)

    responses, selected_runs = evaluate_runs(
        spark, data_dir, output_dir, days, lag_days=0
    )
    video_stats = materialize(
        flatten_video_stats(responses, selected_runs, parse_whole_decimal)
    )
    write_snapshots(video_stats, f"{output_dir}/{PRIMARY}", selected_runs, SIX_COLUMNS)

    files = archive.snapshot_files(read_store(spark, output_dir))
    expected_keys = video_stats.select(
        "channel", format_compact_date("view_date").alias("file_date")
    ).distinct()
    if missing_count := expected_keys.join(
        files, list(archive.FILE_KEY), "left_anti"
    ).count():
        raise CollectionFailedError(
            f"{missing_count} collected channel-days have not arrived in {output_dir}/{PRIMARY}"
        )
    records = materialize_to_scratch(archive.scan_snapshots(files).drop("line_no"))
    report_findings(
        archive.get_unreadable_paths(records), output_dir, "unreadable_files"
    )
    return archive.combine_snapshots(records).select(
        *SERIES_KEY, "view_count", "view_diff"
    )
