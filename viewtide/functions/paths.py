"""Path expressions for the two layouts of daily channel snapshots in the CSV store.

A *plain* file is named ``CHANNEL_video_statistics_yyyyMMdd.csv`` and is stored in ``primary/CHANNEL/`` (the archive),
``flat/`` (a legacy directory) or ``bucket/CHANNEL/`` (the seven-column store). The collection jobs instead write a
*collected* partition ``ROOT/day=yyyyMMdd/channel_name=CHANNEL/``, so a large channel can be split across tasks. The
partition's files are together equivalent to the plain file and take precedence if both exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column, null_if_empty, fill_null

PRIMARY = "primary"
FLAT = "flat"
BUCKET = "bucket"
SNAPSHOT_NAME_INFIX = "_video_statistics_"

_COLLECTED_PATH_PATTERN = r"^([^/]+)/day=([0-9]{8})/channel_name=([^/]+)/[^/]+\.csv\z"

# Characters that Spark escapes in partition directory names, and its placeholder for null or empty partition values.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def unescape_path_segment(segment: ColumnOrName) -> Column:
    """Percent-decode a path segment, returning null if an escape sequence is malformed."""
    return F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def partition_folder(column: str) -> Column:
    """Return the partition directory name that Spark writes for each value of a string column."""

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(_ESCAPED_CHARS_PATTERN), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    escaped_value = F.array_join(
        F.transform(F.regexp_extract_all(column, F.lit("(?s)."), 0), escape_char), ""
    )
    return F.concat(
        F.lit(f"{column}="),
        fill_null(null_if_empty(escaped_value), _HIVE_DEFAULT_PARTITION),
    )


def snapshot_file_name(
    channel: ColumnOrName = "channel", file_date: ColumnOrName = "file_date"
) -> Column:
    """Build the plain snapshot file name for a channel and ``yyyyMMdd`` date."""
    return F.concat(channel, F.lit(SNAPSHOT_NAME_INFIX), file_date, F.lit(".csv"))


def snapshot_path(
    root: Column,
    channel: ColumnOrName = "channel",
    file_date: ColumnOrName = "file_date",
) -> Column:
    """Build the store path of the plain snapshot file for a channel and date."""
    return F.concat_ws(
        "/",
        root,
        F.when(root != FLAT, as_column(channel)),
        snapshot_file_name(channel, file_date),
    )


def to_relative_path(root: str, path: ColumnOrName = "file_path") -> Column:
    """Strip the ``root`` prefix from the path of a file under that root."""
    return F.substr(path, F.lit(len(root) + 2))


def is_collected_path(path: ColumnOrName = "file_path") -> Column:
    """Check whether a store path points to a file in a collected partition."""
    return as_column(path).contains("/day=") & as_column(path).rlike(
        _COLLECTED_PATH_PATTERN
    )


def to_canonical_path(path: ColumnOrName = "file_path") -> Column:
    """Map a collected file's path to the equivalent plain file path, leaving other paths unchanged."""
    root, file_date, channel = (
        F.regexp_extract(path, _COLLECTED_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return F.when(
        is_collected_path(path),
        snapshot_path(root, unescape_path_segment(channel), file_date),
    ).otherwise(as_column(path))
