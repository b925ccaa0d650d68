"""Incrementally sync stored rows with their source files.

The *ledger* has one row per file ever loaded: its ``modified_at`` and ``size_bytes`` at load time, and the ``days``
for which the store may contain its rows. A file with a null timestamp and size is treated as not yet loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.series import SERIES_KEY
from viewtide.operators.skew import join_aggregate, join_lookup
from viewtide.schemas import COUNTERS

LEDGER_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes bigint, days array<date>"
)

_VERSION_COLUMNS = ("modified_at", "size_bytes")
_VALUE_COLUMNS = (*COUNTERS, "video_url")


def detect_file_changes(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the files that differ from the ledger, with their listed timestamp and size and their recorded ``days``.

    ``change`` is ``added``, ``replaced`` or ``deleted``. Any different timestamp counts as a change, even an earlier
    one (e.g. after a restore).
    """
    loaded = ledger.select(
        "file_path", F.struct(*_VERSION_COLUMNS).alias("loaded"), "days"
    )
    joined = listing.join(loaded, "file_path", "full")
    is_untracked = F.isnull("loaded.size_bytes") & (
        F.zeroifnull(F.array_size("days")) == 0
    )
    change_type = (
        F.when(F.isnull("size_bytes"), F.when(~is_untracked, "deleted"))
        .when(is_untracked, "added")
        .when(F.col("loaded") != F.struct(*_VERSION_COLUMNS), "replaced")
    )
    days = F.coalesce("days", F.array().cast("array<date>")).alias("days")
    return joined.select(
        "file_path", *_VERSION_COLUMNS, days, change_type.alias("change")
    ).dropna(subset=["change"])


def add_new_days(changes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Add ``new_days``, the distinct dates that each changed file has in ``new_rows``."""
    days = new_rows.groupBy("file_path").agg(
        F.collect_set("view_date").alias("new_days")
    )
    return changes.join(days, "file_path", "left").withColumn(
        "new_days", F.coalesce("new_days", F.slice("days", 1, 0))
    )


def pending_ledger_rows(changes: DataFrame) -> DataFrame:
    """Build the ledger rows for an in-progress sync: marked as not loaded and covering both old and new days."""
    return changes.withColumns(
        {
            "days": F.array_union("days", "new_days"),
            **dict.fromkeys(_VERSION_COLUMNS, F.lit(None)),
        }
    )


def committed_ledger_rows(changes: DataFrame, unreadable_files: DataFrame) -> DataFrame:
    """Build the ledger rows for a completed sync. Unreadable files stay marked as not loaded so they are retried."""
    flagged = changes.join(
        unreadable_files.select("file_path", F.lit(True).alias("failed")),
        "file_path",
        "left",
    )
    version_cols = {
        name: F.when(F.isnull("failed"), F.col(name)) for name in _VERSION_COLUMNS
    }
    return flagged.withColumns({"days": F.col("new_days"), **version_cols})


def apply_changes(
    stored: DataFrame, changes: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace all stored rows from the changed files with ``new_rows``.

    Each file is deduplicated to its greatest row per video and day. Rows superseded by a greater file path are flagged
    as ``beaten`` and retained, so they can be restored without re-reading their files.
    """
    updates = new_rows.groupBy(*SERIES_KEY, "file_path").agg(
        F.max(F.struct(*_VALUE_COLUMNS)).alias("values")
    )
    unchanged = join_lookup(
        stored.drop("beaten"), changes.select("file_path"), ["file_path"], "left_anti"
    )
    merged = unchanged.unionByName(updates.select(*SERIES_KEY, "values.*", "file_path"))
    max_paths = merged.groupBy(*SERIES_KEY).agg(
        F.max("file_path").alias("winner"), F.count("*").alias("rivals")
    )
    joined = join_aggregate(
        merged, max_paths.filter(F.col("rivals") > 1), SERIES_KEY, "left"
    )
    return joined.select(
        *merged.columns,
        (F.col("file_path") < F.coalesce("winner", "file_path")).alias("beaten"),
    )
