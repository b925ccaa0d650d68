"""Column expressions for video durations, types, URLs and catalog fields."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column, null_if_empty, fill_null
from viewtide.functions.documents import parse_typed_json_object
from viewtide.schemas import CATALOG_KEYS

WATCH_URL = "https://video.example/watch?v="
THUMBNAIL_URL = "https://img.example/vi/"

SHORTS_MAX_SECONDS = 60
SHORTS = "Shorts"
LONG_FORM = "Long-form"
UNKNOWN_TYPE = "Unknown"


def duration_seconds(duration: ColumnOrName, include_days: bool = False) -> Column:
    """Convert an ISO 8601 duration such as ``PT1H30M15S`` to seconds. Null or empty input yields null.

    Days are ignored by default to match the saved catalogs, so ``P1DT2H`` is 7200.
    """
    seconds_per_unit = {"H": 3600, "M": 60, "S": 1} | (
        {"D": 86400} if include_days else {}
    )
    seconds = sum(
        F.concat(F.lit("0"), F.regexp_extract(duration, f"([0-9]+){unit}", 1)).try_cast(
            "decimal(20,0)"
        )
        * multiplier
        for unit, multiplier in seconds_per_unit.items()
    )
    return F.when(as_column(duration) != "", seconds.try_cast("bigint"))


def is_short(seconds: ColumnOrName) -> Column:
    """Check whether a video is a Short based on its duration. A null duration yields false."""
    return fill_null(as_column(seconds) <= SHORTS_MAX_SECONDS, False)


def classify_video_type(seconds: ColumnOrName, unknown: str = UNKNOWN_TYPE) -> Column:
    """Return ``Shorts`` for 60 seconds or less, ``Long-form`` for longer videos, and ``unknown`` for a null duration."""
    return (
        F.when(as_column(seconds).isNull(), unknown)
        .when(is_short(seconds), SHORTS)
        .otherwise(LONG_FORM)
    )


def watch_url(video_id: ColumnOrName, base_url: str = WATCH_URL) -> Column:
    """Build the watch page URL for a video."""
    return F.concat(F.lit(base_url), video_id)


def thumbnail_url(
    video_id: ColumnOrName, quality: str = "hqdefault", base_url: str = THUMBNAIL_URL
) -> Column:
    """Build the standard thumbnail URL for a video, or return null for an empty ID."""
    return F.concat(F.lit(base_url), null_if_empty(video_id), F.lit(f"/{quality}.jpg"))


def watched_video_id(url: ColumnOrName) -> Column:
    """Extract the first ``v`` query parameter from a watch URL on any host. Posts and other pages yield null."""
    url, video_id_pattern = as_column(url), r"^[^#]*?[?&]v=([^&#]*)"
    return F.when(
        url.contains("/watch?") & url.rlike(video_id_pattern),
        F.regexp_extract(url, video_id_pattern, 1),
    )


def parse_catalog_video(
    video_json: ColumnOrName, keys: Collection[str] = CATALOG_KEYS
) -> Column:
    """Parse ``keys`` from a catalog video's JSON into a struct with their column names. Missing or mistyped values are null."""
    fields_ddl = ", ".join(f"{key}: {CATALOG_KEYS[key][1]}" for key in keys)
    return parse_typed_json_object(video_json, fields_ddl).cast(
        f"struct<{', '.join(': '.join(CATALOG_KEYS[key]) for key in keys)}>"
    )
