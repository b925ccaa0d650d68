"""Jobs that expose the snapshot history as SQL views and maintain it as tables partitioned by day."""

from __future__ import annotations

import logging
from calendar import monthrange
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.functions.paths import BUCKET, to_relative_path
from viewtide.operators import archive, collection, history, quality, sync
from viewtide.operators.series import (
    SERIES_KEY,
    build_daily_series,
    is_in_periods,
    add_diffs_with_gap,
    fill_channel,
    filter_by_days,
)
from viewtide.operators.sizing import shuffles_for
from viewtide.schemas import COUNTERS, SYNCED_SCHEMA, SYNCED_TABLE, VIEW_COUNTERS
from viewtide.sinks.delimited import report_findings
from viewtide.sinks.layers import LayeredTable, make_latest_update_resolver
from viewtide.sinks.table import StoredTable
from viewtide.sources.tables import read_history, read_table
from viewtide.sources.trees import list_files, with_contents, exclude_superseded_files
from viewtide.workspace import (
    exists,
    materialize,
    materialize_with_partitioning,
    resolve_output_folder,
    materialize_to_scratch,
)

log = logging.getLogger(__name__)

_KEY_SCHEMA = "channel string, video_id string, view_date date"
_COUNTER_SCHEMA = "view_count bigint, like_count bigint, comment_count bigint"
_CHECKSUM_SCHEMA = "view_date date, row_count bigint, checksum bigint"


def snapshot_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the series as the view ``video_statistics`` and, with diff and gap, ``video_statistics_with_diff``.

    Diffs are derived when queried and never stored, so a corrected file also corrects the diffs around it. The views
    cover the files that exist when they are registered. Returns the second view.
    """
    series = build_daily_series(read_history(spark, data_dir), [*COUNTERS, "video_url"])
    series.createOrReplaceTempView("video_statistics")
    add_diffs_with_gap(series).drop(
        "like_diff", "comment_diff"
    ).createOrReplaceTempView("video_statistics_with_diff")
    return spark.table("video_statistics_with_diff")


def _open_history_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StoredTable:
    """Return the history table, seeding it from the snapshots on first use."""
    schema = f"{_KEY_SCHEMA}, {_COUNTER_SCHEMA}, restated boolean"
    table = StoredTable.by_day(spark, f"{output_dir}/history", schema, "view_date")
    if not table.is_seeded():
        series = build_daily_series(read_history(spark, data_dir), COUNTERS)
        table.seed(series.withColumn("restated", F.lit(False)))
    return table


def snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the collected statistics into the table ``history/``, so that retries never duplicate rows.

    Only partitions for the collected days are rewritten. Returns the whole table with each row's merge ``action``.
    """
    table = _open_history_table(
        spark, data_dir, resolve_output_folder(spark, output_dir, "snapshot_merge")
    )
    responses = read_table(spark, data_dir, "api_responses")
    video_stats = collection.flatten_video_stats(
        responses,
        collection.latest_successful_runs(collection.summarize_daily_runs(responses)),
    )
    deduplicated = video_stats.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(*COUNTERS)).alias("counters")
    )
    updates = materialize(
        deduplicated.select(*SERIES_KEY, "counters.*", F.lit(False).alias("restated"))
    )
    days = table.partitions_of(updates)
    actions = materialize(
        history.classify_merge_actions(table.read(days), updates).select(
            *SERIES_KEY, "action"
        )
    )
    table.upsert(updates, SERIES_KEY)

    merged = table.read().select(*SERIES_KEY, "view_count")
    is_affected_day = F.col("view_date").isin(days)
    return (
        merged.filter(is_affected_day)
        .join(actions, list(SERIES_KEY), "left")
        .unionByName(merged.filter(~is_affected_day), allowMissingColumns=True)
        .fillna({"action": "kept"})
    )


def snapshot_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each channel-day in ``history/`` that has a late or corrected bucket file, regardless of age.

    Returns the updated table with recomputed diffs.
    """
    table = _open_history_table(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "snapshot_restatement"),
    )
    correction_files = materialize(
        archive.select_correction_files(read_table(spark, data_dir, "snapshot_files"))
    )
    corrected_rows = archive.parse_corrections(correction_files).withColumn(
        "restated", F.lit(True)
    )
    table.replace(corrected_rows, scope=correction_files.select("channel", "view_date"))
    return add_diffs_with_gap(
        table.read().select(*SERIES_KEY, "view_count", "restated")
    )


def bucket_table_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bucket_dir: str | None = None,
    days: Period | None = None,
) -> DataFrame:
    """Incrementally sync the table ``snapshots/`` with a folder of seven-column CSV files, by default ``bucket/``.

    Changes are detected by modification time or size. Only added and replaced files are read, and only partitions
    with rows from those files or from deleted files are rewritten, regardless of age. Rows superseded by a file whose
    path sorts later are flagged as ``beaten`` and restored if the superseding row is removed. Malformed and unreadable
    files are reported and skipped; unreadable ones are retried on the next sync. After every sync the table matches a
    full reload, even if the previous run was interrupted.

    Returns the table without superseded rows, optionally filtered to ``days``. Analyses read it instead of
    ``video_snapshots`` when ``output_dir`` is their data directory.
    """
    output_dir = resolve_output_folder(spark, output_dir, "bucket_table_sync")
    bucket_dir = bucket_dir or f"{data_dir}/{BUCKET}"
    if not exists(spark, bucket_dir):
        raise FileNotFoundError(
            f"{bucket_dir} is not there; syncing with it would empty the table"
        )
    table = StoredTable.by_day(
        spark, f"{output_dir}/{SYNCED_TABLE}", SYNCED_SCHEMA, "view_date"
    )
    ledger = LayeredTable(
        spark,
        f"{table.path}_files",
        sync.LEDGER_SCHEMA,
        make_latest_update_resolver(["file_path"]),
    )

    bucket_files = list_files(spark, bucket_dir).withColumn(
        "file_path", F.concat(F.lit(f"{BUCKET}/"), "file_path")
    )
    listing = exclude_superseded_files(bucket_files).withColumn(
        "file_path", to_relative_path(BUCKET)
    )
    changes = materialize_to_scratch(
        sync.detect_file_changes(
            ledger.read(), listing.filter(F.col("file_path").endswith(".csv"))
        )
    )
    if change_counts := dict(changes.groupBy("change").count().collect()):
        log.info("files to sync: %s", change_counts)
        _sync_files(table, ledger, changes, bucket_dir, output_dir)
    return (
        table.read(days and list(days))
        .filter(~F.col("beaten"))
        .drop("file_path", "beaten")
    )


def _sync_files(
    table: StoredTable,
    ledger: LayeredTable,
    changes: DataFrame,
    bucket_dir: str,
    output_dir: str,
) -> None:
    """Apply the file changes to the table and commit them to the ledger.

    Each file's days are recorded before its rows are written, so an interrupted run leaves no untracked rows.
    """
    files_to_read = changes.dropna(subset=["size_bytes"]).select(
        "file_path", "size_bytes"
    )
    rows, invalid_files = quality.sort_out_bucket(
        with_contents(files_to_read, bucket_dir)
    )
    rows = fill_channel(rows).dropna(subset=["channel", "video_id"])
    report_findings(invalid_files, output_dir, "broken_files")
    changes = materialize_to_scratch(sync.add_new_days(changes, rows))
    ledger.append(sync.pending_ledger_rows(changes))
    if affected_days := table.partitions_of(
        sync.pending_ledger_rows(changes).select(F.explode("days").alias("view_date"))
    ):
        table.rewrite(
            sync.apply_changes(table.read(affected_days), changes, rows), affected_days
        )
    ledger.append(
        sync.committed_ledger_rows(changes, archive.get_unreadable_paths(invalid_files))
    )


@contextmanager
def _track_pending_days(
    snapshots: DataFrame, counters: Sequence[str], table: StoredTable
) -> Iterator[list[date]]:
    """Yield the days with new or changed snapshots for ``table``, and mark them as loaded if the block succeeds."""
    load_log = LayeredTable(table.spark, f"{table.path}_loads", _CHECKSUM_SCHEMA)
    checksums = history.day_checksums(
        snapshots.select(*SERIES_KEY, *counters, "file_path")
    )
    new_checksums = materialize(checksums.subtract(load_log.read()))
    days = [row.view_date for row in new_checksums.collect()]
    yield days
    if days:
        load_log.append(new_checksums)


def _merge_series(
    stored: DataFrame, snapshots: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Merge stored rows and new snapshots into one series, deduplicating by the usual ``file_path`` precedence."""
    stored_snapshots = stored.withColumn("view_date", F.col("view_date").cast("string"))
    return build_daily_series(
        snapshots.unionByName(stored_snapshots, allowMissingColumns=True),
        counters,
        keep_path=True,
    )


def stored_diff_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date.min,
    through: date = date.max,
) -> DataFrame:
    """Load the snapshots from ``since`` to ``through`` into the table ``summary/`` with day-over-day diffs.

    The diff is stored, and a missing previous day counts as 0. Rows without a view count are skipped and counted.
    Only affected partitions are written; a late-arriving row is merged into its day and corrects the next day's diff.

    A skipped row is stored as a tombstone, with a null count and diff, so it still supersedes rows from earlier files.
    Incremental loads in any order therefore match a single full load. Tombstones are excluded from the result.
    """
    output_dir = resolve_output_folder(spark, output_dir, "stored_diff_append")
    schema = f"{_KEY_SCHEMA}, {_COUNTER_SCHEMA}, view_diff bigint, file_path string"
    table = StoredTable.by_day(spark, f"{output_dir}/summary", schema, "view_date")
    snapshots = read_history(spark, data_dir).filter(
        is_in_periods(Period(since, through))
    )
    with _track_pending_days(snapshots, COUNTERS, table) as days:
        day_ordinals = {day.toordinal() for day in days}
        next_days = {day for day in table.days() if day.toordinal() - 1 in day_ordinals}
        previous_days = {
            day for day in table.days() if day.toordinal() + 1 in day_ordinals
        } - {*days, *next_days}
        series = _merge_series(
            table.read({*previous_days, *days, *next_days}),
            filter_by_days(snapshots, days),
            COUNTERS,
        )
        rows = materialize(
            history.calendar_day_diff(series).filter(
                ~F.col("view_date").isin(list(previous_days))
            )
        )
        if skipped_count := rows.filter(F.col("view_count").isNull()).count():
            log.warning("rows without a view count: %d, not loaded", skipped_count)
        table.rewrite(rows, {*days, *next_days})
    return table.read().dropna(subset=["view_count"]).drop("file_path")


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_days: int = 30,
    since: date = date.min,
) -> DataFrame:
    """Retain the last ``keep_days`` days in the table ``detail/`` and roll up older days into ``monthly/``.

    Each run ingests new data from ``since`` onward, including late arrivals, and does not need previously processed
    snapshots. Monthly aggregates are written before any day is deleted, and reruns are idempotent even after an
    interrupted run.

    There is one exception: a correction that nulls the count of a rolled-up day needs the video's rows for the
    previous and next days. Until a run receives those too, the correction stays pending and is reported as not applied.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    output_dir = resolve_output_folder(spark, output_dir, "snapshot_retention")
    schema = f"{_KEY_SCHEMA}, view_count bigint, file_path string"
    detail = StoredTable.by_day(spark, f"{output_dir}/detail", schema, "view_date")
    monthly = StoredTable.by_day(
        spark, f"{output_dir}/monthly", history.MONTHLY_SCHEMA, "period_start"
    )
    snapshots = read_history(spark, data_dir).filter(
        is_in_periods(Period(since, date.max))
    )
    was_empty = not (detail.days() or monthly.days())
    written_dfs = None
    with _track_pending_days(snapshots, VIEW_COUNTERS, detail) as days:
        if latest_day := max([*days, *detail.days()], default=None):
            written_dfs = _apply_retention(
                detail,
                monthly,
                snapshots,
                days,
                first_kept=latest_day - timedelta(keep_days - 1),
            )
    report_findings(
        history.get_pending_corrections(monthly.read()),
        output_dir,
        "corrections_not_applied",
    )
    if was_empty and written_dfs:
        # The tables contain only these rows, but partitioned by day. Reuse them to avoid another shuffle by video.
        return history.union_retained_periods(*written_dfs, by_video=True)
    return history.union_retained_periods(detail.read(), monthly.read())


def _apply_retention(
    detail: StoredTable,
    monthly: StoredTable,
    snapshots: DataFrame,
    days: list[date],
    first_kept: date,
) -> tuple[DataFrame, DataFrame]:
    """Roll up stored and new rows before ``first_kept`` into ``monthly``, then rewrite ``detail`` with the rest.

    Returns the daily and monthly rows that were written, both still partitioned by video.
    """
    is_expired = F.col("view_date") < first_kept
    affected_days = {*days, *detail.partitions_of(detail.read().filter(is_expired))}
    correction_days = {
        *days,
        *detail.partitions_of(history.get_pending_corrections(monthly.read())),
    }
    adjacent_days = {
        adjacent
        for day in correction_days
        for adjacent in _get_adjacent_days_in_month(day)
        if adjacent < first_kept
    }
    input_snapshots = filter_by_days(snapshots, {*days, *adjacent_days})
    series = materialize_with_partitioning(
        _merge_series(detail.read(affected_days), input_snapshots, VIEW_COUNTERS)
    )
    affected_months = {
        day.replace(day=1)
        for day in {*affected_days, *adjacent_days}
        if day < first_kept
    }
    expired_rows = series.filter(is_expired)
    retained_rows = series.filter(~is_expired)
    with shuffles_for(series.sparkSession, series.count()):
        monthly_rollup = materialize_with_partitioning(
            history.roll_up_to_months(monthly.read(affected_months), expired_rows)
        )
        monthly.rewrite(monthly_rollup, affected_months)
        detail.rewrite(retained_rows, affected_days)
    return retained_rows, monthly_rollup


def _get_adjacent_days_in_month(day: date) -> list[date]:
    days_in_month = monthrange(day.year, day.month)[1]
    return [
        day.replace(day=day_number)
        for day_number in (day.day - 1, day.day, day.day + 1)
        if 1 <= day_number <= days_in_month
    ]
