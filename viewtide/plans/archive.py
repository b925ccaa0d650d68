"""Jobs that load, audit and clean the archive of daily CSV files.

``data_dir`` contains either the ``snapshot_files`` table or the raw ``primary/``, ``flat/`` and ``bucket/``
folders. These jobs treat it as read-only.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.delimited import get_cell_or_empty
from viewtide.functions.paths import BUCKET, to_relative_path
from viewtide.operators import archive, headers, quality
from viewtide.operators.archive import FILE_KEY
from viewtide.schemas import SIX_COLUMNS, SNAPSHOT_HEADER
from viewtide.session import meanwhile
from viewtide.sinks.delimited import report_findings, write_quarantine
from viewtide.sinks.files import write_files
from viewtide.sources.tables import read_table
from viewtide.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.snapshot_files(read_table(spark, data_dir, "snapshot_files"))


def _build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.column_inventory(
        materialize(
            headers.extract_file_columns(
                _read_archive_files(spark, data_dir)
            ).distinct()
        )
    )


def snapshot_manifest(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = (2025, 2026)
) -> DataFrame:
    """Select one file per channel and day, preferring the primary archive over the legacy flat folder."""
    return archive.build_snapshot_manifest(
        read_table(spark, data_dir, "snapshot_files"), years
    )


def archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = (),
) -> DataFrame:
    """Load daily files of any schema from ``primary/`` and ``flat/`` into a typed history with three counter diffs.

    Unreadable files and records without a valid ID or date are reported and skipped. ``years`` filters files
    before the diffs are computed.
    """
    output_dir = resolve_output_folder(spark, output_dir, "archive_load")
    files = archive.select_manifest_files(
        read_table(spark, data_dir, "snapshot_files"), years
    )
    records = materialize(archive.scan_snapshots(files))
    findings = {
        "unreadable_files": archive.get_unreadable_paths(records),
        "records_left_out": records.select("file_path", "line_no", "fault").dropna(),
    }
    with meanwhile(
        spark,
        *(
            partial(report_findings, df, output_dir, name)
            for name, df in findings.items()
        ),
    ):
        return archive.combine_snapshots(records)


def column_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return which of its channel's columns each archive file has, and write a matrix per channel to ``inventory/``."""
    output_dir = resolve_output_folder(spark, output_dir, "column_inventory")
    inventory = _build_inventory(spark, data_dir)
    write_files(headers.render_inventory_csv(inventory), f"{output_dir}/inventory")
    return inventory


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema changes per channel: when each column was first seen, added or removed, and if it is present now."""
    return headers.build_column_history(_build_inventory(spark, data_dir))


def alignment_plan(
    spark: SparkSession, data_dir: str, *, target: Sequence[str] = SIX_COLUMNS
) -> DataFrame:
    """Count the archive files missing each target column per channel, and list the column's fill rule."""
    return headers.build_alignment_plan(
        headers.extract_file_columns(_read_archive_files(spark, data_dir)), target
    )


def schema_verification(
    spark: SparkSession, data_dir: str, *, target: Sequence[str] = SIX_COLUMNS
) -> DataFrame:
    """Check that each archive file's header exactly matches ``target``, returning per-file and overall status."""
    return headers.verify_schema(_read_archive_files(spark, data_dir), target)


def clean_archive(
    spark: SparkSession, data_dir: str, output_dir: str, *, apply: bool = False
) -> DataFrame:
    """Align every archive file to the six-column schema and return the resulting records as strings.

    By default this is a dry run, which writes nothing. With ``apply`` it writes the column inventory, copies the
    originals to ``backup/``, verifies every rewritten header, and only then publishes to ``published/``.
    Unreadable files are reported and skipped.
    """
    originals = _read_archive_files(spark, data_dir)
    cleaned = headers.align_schema(originals)
    if apply:
        column_inventory(spark, data_dir, output_dir)
        report_findings(archive.unreadable(originals), output_dir, "unreadable_files")
        write_files(originals, f"{output_dir}/backup", overwrite=False)
        cleaned = materialize(cleaned)
        if not cleaned.filter(~archive.has_header(SIX_COLUMNS)).isEmpty():
            raise RuntimeError(
                "a rewritten file does not have the six-column header; nothing was published"
            )
        log.info("published %d files", write_files(cleaned, f"{output_dir}/published"))
    else:
        log.warning(
            "dry run, nothing is written; %d files cannot be read",
            archive.unreadable(originals).count(),
        )
    columns = (
        get_cell_or_empty("cells", index).alias(SNAPSHOT_HEADER[name])
        for index, name in enumerate(SIX_COLUMNS)
    )
    return archive.parse_csv_records(cleaned).select(*FILE_KEY, *columns)


def archive_clean_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``clean_archive`` with ``apply=True``, writing to a new folder so nothing is overwritten."""
    return clean_archive(
        spark,
        data_dir,
        resolve_output_folder(spark, None, "archive_clean_and_publish"),
        apply=True,
    )


def suspicious_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List wrong field counts, date mismatches and non-integer counters in six-column archive files, by file and line.

    Any findings are also written as CSV.
    """
    findings = materialize(
        quality.suspicious_rows(_read_archive_files(spark, data_dir))
    )
    write_quarantine(
        findings, resolve_output_folder(spark, output_dir, "suspicious_cells")
    )
    return findings


def problem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of invalid lines and the first example per archive file and error type."""
    return quality.problem_summary(
        quality.suspicious_rows(_read_archive_files(spark, data_dir))
    )


def _read_bucket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = F.col("file_path")
    return read_table(spark, data_dir, "snapshot_files").filter(
        path.startswith(f"{BUCKET}/") & path.endswith(".csv")
    )


def bucket_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bucket files that would fail a strict read and compute totals for the valid ones. See ``bucket_rows``."""
    return quality.audit_strict_scan(_read_bucket_files(spark, data_dir))


def bucket_rows(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the valid bucket files into a typed DataFrame with the ``video_snapshots`` schema.

    ``file_path`` is relative to the bucket. With ``strict``, invalid files are not skipped: the query fails on the
    first malformed record with an error that names the file.
    """
    files = _read_bucket_files(spark, data_dir)
    snapshots = quality.scan_snapshots_strict(
        files if strict else quality.sound_files(files)
    )
    return snapshots.withColumn("file_path", to_relative_path(BUCKET))
