"""Header audits and schema alignment for archive files.

The audits read only the first line of each file. They group files by channel, and a channel has one file per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, fill_null, string_array
from viewtide.functions.delimited import (
    BOM,
    get_cell_or_empty,
    csv_cells,
    csv_line,
    first_line,
    last_column_index,
    lines,
)
from viewtide.functions.paths import snapshot_file_name
from viewtide.functions.text import strip
from viewtide.functions.videos import watch_url
from viewtide.operators.archive import FILE_KEY, column_names, has_header
from viewtide.operators.ranking import collect_ordered_list
from viewtide.schemas import SIX_COLUMNS
from viewtide.workspace import materialize

# Fill rules for columns missing from a file. Any other missing column is left blank.
FILL_RULES = {"videoURL": "from_video_id", "view_date": "from_file_name"}


def extract_file_columns(archive: DataFrame) -> DataFrame:
    """Return the trimmed header names of each non-empty file as ``columns``."""
    return archive.filter(F.col("content") != "").select(
        *FILE_KEY, column_names().alias("columns")
    )


def column_inventory(headers: DataFrame) -> DataFrame:
    """Return a ``present`` flag for each file and each column that its channel has ever used.

    ``column_no`` numbers a channel's columns in order of first appearance.
    """
    first_seen = (
        headers.select(*FILE_KEY, F.posexplode("columns").alias("place", "column_name"))
        .groupBy("channel", "column_name")
        .agg(F.min(F.struct("file_date", "place")).alias("first_seen"))
        .withColumn(
            "column_no",
            F.row_number().over(Window.partitionBy("channel").orderBy("first_seen")),
        )
    )
    is_present = F.array_contains("columns", F.col("column_name"))
    return headers.join(first_seen, "channel").select(
        *FILE_KEY, "column_name", "column_no", is_present.alias("present")
    )


def render_inventory_csv(inventory: DataFrame) -> DataFrame:
    """Render each channel's inventory as a CSV for spreadsheets: one row per file, with 1 for each column present."""
    file_rows = inventory.groupBy(*FILE_KEY).agg(
        collect_ordered_list("column_name", "column_no").alias("names"),
        collect_ordered_list(F.when(F.col("present"), "1"), "column_no").alias("marks"),
    )
    line = csv_line(F.concat(F.array(snapshot_file_name(), "file_date"), "marks"))
    channel_reports = file_rows.groupBy("channel").agg(
        F.max("names").alias("names"),
        collect_ordered_list(line, "file_date").alias("lines"),
    )
    header = csv_line(F.concat(string_array(["filename", "date"]), "names"))
    return channel_reports.select(
        F.format_string("column_inventory_%s.csv", "channel").alias("file_path"),
        F.concat(
            F.lit(BOM), header, F.lit("\n"), F.array_join("lines", "\n"), F.lit("\n")
        ).alias("content"),
    )


def build_column_history(inventory: DataFrame) -> DataFrame:
    """Return dated schema events per channel and column: ``always``, ``first_seen``, ``added`` or ``removed``."""
    column_window = Window.partitionBy("channel", "column_name")
    is_present = F.col("present")
    was_present = F.lag("present").over(column_window.orderBy("file_date"))
    event = (
        F.when(
            was_present.isNull() & F.bool_and(is_present).over(column_window), "always"
        )
        .when(was_present.isNull() & is_present, "first_seen")
        .when(is_present & ~was_present, "added")
        .when(was_present & ~is_present, "removed")
    )
    present_now = F.max_by(is_present, "file_date").over(column_window)
    events = inventory.select(
        "channel",
        "column_name",
        "file_date",
        event.alias("event"),
        present_now.alias("present_now"),
    )
    return events.dropna(subset=["event"])


def build_alignment_plan(
    headers: DataFrame, target_columns: Sequence[str] = SIX_COLUMNS
) -> DataFrame:
    """Count the files missing each target column per channel, and report how ``align_schema`` would fill it."""
    plans = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("file_count"),
            F.count_if(~F.array_contains("columns", name)).alias("missing_files"),
            F.lit(FILL_RULES.get(name, "blank")).alias("fill_rule"),
        )
        for name in target_columns
    ]
    return (
        headers.groupBy("channel")
        .agg(F.array(*plans).alias("plans"))
        .select("channel", F.inline("plans"))
    )


def _aligned_cell(cells: Column, name: str) -> Column:
    fill_values = {
        "videoURL": fill_null(
            watch_url(null_if_empty(strip(F.get(cells, F.col("at.videoId"))))), ""
        ),
        "view_date": F.col("file_date"),
    }
    position = F.col("at")[name]
    return F.when(position >= 0, get_cell_or_empty(cells, position)).otherwise(
        fill_values.get(name, "")
    )


def align_schema(
    archive: DataFrame, target_columns: Sequence[str] = SIX_COLUMNS
) -> DataFrame:
    """Rewrite the ``content`` of each readable file to match the target columns, without a shuffle.

    Only columns missing from the header are filled. Existing values are preserved, even if they are invalid.
    """
    positions = F.struct(
        *(
            last_column_index("header", name).alias(name)
            for name in dict.fromkeys(["videoId", *target_columns])
        )
    )
    records = F.transform(
        F.filter(lines("content"), lambda line, index: (index > 0) & (line != "")),
        csv_cells,
    )
    aligned = F.transform(
        records,
        lambda cells: csv_line(
            F.array(*(_aligned_cell(cells, name) for name in target_columns))
        ),
    )
    content = F.array_join(
        F.concat(
            F.array(csv_line(string_array(target_columns))), aligned, string_array([""])
        ),
        "\n",
    )
    return (
        archive.dropna(subset=["content"])
        .withColumn("header", column_names())
        .withColumn("at", positions)
        .select("file_path", *FILE_KEY, content.alias("content"))
    )


def verify_schema(
    archive: DataFrame, target_columns: Sequence[str] = SIX_COLUMNS
) -> DataFrame:
    """Validate each file's header. ``status`` is ``ok`` only on an exact match; ``all_ok`` is the overall result."""
    is_readable = fill_null(F.col("content") != "", False)
    status = (
        F.when(~is_readable, "unreadable")
        .when(has_header(target_columns), "ok")
        .otherwise("mismatch")
    )
    header = F.when(is_readable, first_line("content"))
    results = materialize(
        archive.select(
            "file_path", "channel", status.alias("status"), header.alias("header")
        )
    )
    return results.withColumn(
        "all_ok", results.agg(F.bool_and(F.col("status") == "ok")).scalar()
    )
