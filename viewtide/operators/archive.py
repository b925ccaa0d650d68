"""Operators on the archive of daily CSV files, represented as a DataFrame with one row per file.

See ``functions.paths`` for the layout. Per root and date, a channel has one plain file or one collected directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, string_array
from viewtide.functions.dates import parse_compact_date
from viewtide.functions.delimited import (
    BOM,
    csv_cells,
    first_line,
    first_column_index,
    lines,
)
from viewtide.functions.numbers import (
    DIGITS_PATTERN,
    parse_integer,
    parse_whole_decimal,
)
from viewtide.functions.paths import (
    BUCKET,
    FLAT,
    SNAPSHOT_NAME_INFIX,
    PRIMARY,
    to_canonical_path,
)
from viewtide.functions.text import strip
from viewtide.operators.series import (
    add_diffs,
    dedup_snapshots,
    find_hot_videos,
    dedup_and_partition_by_video,
)
from viewtide.schemas import COUNTER_HEADERS, COUNTERS, SEVEN_COLUMNS, SNAPSHOT_HEADER

FILE_KEY = ("channel", "file_date")
UNREADABLE = "unreadable"


def parse_snapshot_paths(files: DataFrame, root: str) -> DataFrame:
    """Return all files under ``root``, with ``channel`` and ``file_date`` parsed from the file name.

    Both are null if the name does not match the expected pattern or is inconsistent with its directory.
    """
    channel_pattern = "([^/]+)" if root == FLAT else r"([^/]+)/\1"
    pattern = rf"^{root}/{channel_pattern}{SNAPSHOT_NAME_INFIX}([0-9]{{8}})\.csv\z"
    return files.filter(F.col("file_path").startswith(f"{root}/")).withColumns(
        {
            "root": F.lit(root),
            "channel": null_if_empty(F.regexp_extract(to_canonical_path(), pattern, 1)),
            "file_date": null_if_empty(
                F.regexp_extract(to_canonical_path(), pattern, 2)
            ),
        }
    )


def snapshot_files(
    files: DataFrame, root: str = PRIMARY, years: Sequence[int] = ()
) -> DataFrame:
    """Return the files under ``root`` with valid snapshot names, optionally filtered to ``years``."""
    valid = parse_snapshot_paths(files, root).dropna(subset=["channel"])
    return (
        valid.filter(
            F.col("file_date").substr(1, 4).isin([f"{year:04d}" for year in years])
        )
        if years
        else valid
    )


def build_snapshot_manifest(files: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Select one file per channel and date, preferring the primary root to the flat one. Does not read file content.

    A collected directory is listed under its first file, with the total size of its files.
    """
    candidates = snapshot_files(files, PRIMARY, years).unionByName(
        snapshot_files(files, FLAT, years)
    )
    copies = candidates.groupBy(*FILE_KEY, "root").agg(
        F.min("file_path").alias("file_path"), F.sum("size_bytes").alias("size_bytes")
    )
    preferred_copy = F.max_by(
        F.struct("root", "file_path", "size_bytes"), F.col("root") == PRIMARY
    )
    manifest = copies.groupBy(*FILE_KEY).agg(
        preferred_copy.alias("pick"), (F.count("*") > 1).alias("has_copy")
    )
    return manifest.select(*FILE_KEY, "pick.*", "has_copy")


def select_manifest_files(files: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Return the files that ``build_snapshot_manifest`` selects, with content, without shuffling the primary files."""
    primary = snapshot_files(files, PRIMARY, years)
    flat_only = snapshot_files(files, FLAT, years).join(
        primary.select(*FILE_KEY), list(FILE_KEY), "left_anti"
    )
    return primary.unionByName(flat_only)


def unreadable(files: DataFrame) -> DataFrame:
    """Return the paths of the files that could not be read."""
    return files.filter(F.col("content").isNull()).select("file_path")


def header_cells() -> Column:
    """Return the raw header cells from a file's first line."""
    return csv_cells(first_line("content"))


def column_names() -> Column:
    """Return a file's trimmed header cells, without the byte order mark that spreadsheets add."""
    return F.transform(csv_cells(F.ltrim(first_line("content"), F.lit(BOM))), strip)


def has_header(names: Sequence[str]) -> Column:
    """Check whether a file's header exactly matches ``names``."""
    return header_cells() == string_array(names)


def parse_csv_records(files: DataFrame, mark_unreadable: bool = False) -> DataFrame:
    """Explode files into one row per line with ``line_no`` and ``cells``, skipping the header and trailing empty lines.

    With ``mark_unreadable``, an unreadable file yields one row with a null ``line``, avoiding a second scan to find it.
    """
    passthrough_cols = files.drop("content").columns
    explode = F.posexplode_outer if mark_unreadable else F.posexplode
    exploded = files.select(
        *passthrough_cols, explode(lines("content")).alias("place", "line")
    )
    line_no = (F.col("place") + 1).cast("bigint").alias("line_no")
    data_lines = exploded.filter(~F.col("place").eqNullSafe(0))
    return data_lines.select(
        *passthrough_cols, line_no, "line", csv_cells("line").alias("cells")
    )


def scan_snapshots(files: DataFrame) -> DataFrame:
    """Parse snapshot files with mixed schemas, resolving columns from each file's header.

    Missing or non-integer counters become null. Files without a date column use the date in the file name.
    ``fault`` is ``bad_id`` or ``bad_date`` for a record with an invalid series key, and ``unreadable`` for the
    placeholder row of an unreadable file.
    """
    fields = ("videoId", *COUNTER_HEADERS, "view_date")
    positions = F.struct(
        *(first_column_index("header", name).alias(name) for name in fields)
    )
    with_positions = files.withColumn("header", column_names()).select(
        "file_path", *FILE_KEY, "content", positions.alias("at")
    )
    cells = {name: F.get("cells", F.col("at")[name]) for name in fields}
    raw_date = F.when(F.col("at.view_date") < 0, F.col("file_date")).otherwise(
        cells["view_date"]
    )
    records = (
        parse_csv_records(with_positions, mark_unreadable=True)
        .filter(~F.col("line").eqNullSafe(""))
        .select(
            "file_path",
            "line_no",
            "channel",
            null_if_empty(cells["videoId"]).alias("video_id"),
            parse_compact_date(raw_date).alias("view_date"),
            *(
                parse_whole_decimal(cells[name]).alias(SNAPSHOT_HEADER[name])
                for name in COUNTER_HEADERS
            ),
        )
    )
    error_code = (
        F.when(F.isnull("line_no"), UNREADABLE)
        .when(F.isnull("video_id"), "bad_id")
        .when(F.isnull("view_date"), "bad_date")
    )
    return records.withColumn("fault", error_code)


def get_unreadable_paths(records: DataFrame) -> DataFrame:
    """Return the paths of the files that a scan marked as unreadable."""
    return records.filter(F.col("fault") == UNREADABLE).select("file_path")


def combine_snapshots(records: DataFrame) -> DataFrame:
    """Deduplicate the valid records from ``scan_snapshots`` into one series and add the three counter diffs."""
    valid = records.filter(F.col("fault").isNull()).withColumn(
        "file_path", to_canonical_path()
    )
    return add_diffs(
        dedup_and_partition_by_video(valid, COUNTERS, find_hot_videos(valid))
    )


def _add_view_date(files: DataFrame) -> DataFrame:
    return files.withColumn("view_date", parse_compact_date("file_date")).dropna(
        subset=["view_date"]
    )


def archive_row_counts(files: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each archive file with a valid date in its name. Unreadable files count as 0."""
    records = F.array_remove(
        F.slice(lines("content"), 2, F.octet_length("content")), ""
    )
    row_count = F.zeroifnull(F.array_size(records)).cast("bigint")
    return (
        _add_view_date(snapshot_files(files))
        .groupBy("channel", "view_date")
        .agg(F.sum(row_count).alias("row_count"))
    )


def select_correction_files(files: DataFrame) -> DataFrame:
    """Select the seven-column bucket files with a valid date in their name. Each restates one channel-day."""
    return _add_view_date(snapshot_files(files, BUCKET)).filter(
        has_header(SEVEN_COLUMNS)
    )


def parse_corrections(corrections: DataFrame) -> DataFrame:
    """Parse correction files into deduplicated series rows. Channel and date always come from the file name."""
    records = parse_csv_records(
        corrections.select("file_path", "channel", "view_date", "content")
    )
    counters = {
        name: parse_integer(F.get("cells", index), DIGITS_PATTERN)
        for index, name in enumerate(COUNTERS, start=1)
    }
    parsed = records.withColumns(
        {"video_id": null_if_empty(F.get("cells", 0)), **counters}
    )
    return dedup_snapshots(parsed.dropna(subset=["video_id"]), COUNTERS)
