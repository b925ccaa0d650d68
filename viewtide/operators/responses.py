"""Parse and filter raw response pages from the video platform's API.

A *page* is one row of ``api_responses``; it is *valid* if the request succeeded and the body is a JSON object. All
pages from the same run share ``run_at``. A page may have been ingested more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.documents import (
    is_object,
    parse_json_object,
    parse_trusted_json_object,
)
from viewtide.operators.skew import join_lookup

RUN_KEY = ("channel", "run_at")
PAGE_KEY = ("request_key", "page_no", "channel", "run_at")

_PLAYLIST_ITEM_FIELDS = (
    "contentDetails: struct<videoId: string, videoPublishedAt: string>, "
    "snippet: struct<title: string, position: int, resourceId: struct<videoId: string>>"
)
_COMMENT_FIELDS = (
    "id: string, "
    "snippet: struct<authorDisplayName: string, textOriginal: string, likeCount: bigint, publishedAt: string>"
)

# Item schema for each resource, limited to the fields that are read.
ITEM_FIELDS = {
    "channel": "snippet: struct<title: string>, contentDetails: struct<relatedPlaylists: struct<uploads: string>>",
    "statistics": "id: string, statistics: struct<viewCount: string, likeCount: string, commentCount: string>",
    "uploads": _PLAYLIST_ITEM_FIELDS,
    "details": (
        "id: string, snippet: struct<title: string, publishedAt: string>, contentDetails: struct<duration: string>"
    ),
    "playlists": (
        "id: string, snippet: struct<title: string, description: string>, contentDetails: struct<itemCount: bigint>"
    ),
    "playlist_items": _PLAYLIST_ITEM_FIELDS,
    "threads": (
        f"snippet: struct<topLevelComment: struct<{_COMMENT_FIELDS}>, totalReplyCount: bigint>, "
        f"replies: struct<comments: array<struct<{_COMMENT_FIELDS}>>>"
    ),
    "replies": _COMMENT_FIELDS,
}


def filter_by_resource(responses: DataFrame, *resources: str) -> DataFrame:
    """Return the pages for the given resources."""
    return responses.filter(F.col("resource").isin(*resources))


def parse_page_body(resource: str, known_good: bool = False) -> Column:
    """Parse the page body into a struct with ``items`` typed for ``resource``, or null if the page is invalid."""
    schema = f"items: array<struct<{ITEM_FIELDS[resource]}>>"
    return (
        parse_trusted_json_object("body", schema)
        if known_good
        else F.when(F.col("error").isNull(), parse_json_object("body", schema))
    )


def is_valid_page() -> Column:
    """Check that a page of any resource has no error and that its body is a JSON object."""
    return F.col("error").isNull() & is_object("body")


def explode_page_items(
    responses: DataFrame, resource: str, known_good: bool = False
) -> DataFrame:
    """Explode the resource's valid, deduplicated pages into one row per ``item``, with its position as ``item_no``."""
    passthrough_cols = responses.drop("resource", "body", "error").columns
    pages = filter_by_resource(responses, resource).select(
        *passthrough_cols, parse_page_body(resource, known_good)["items"].alias("items")
    )
    return pages.dropDuplicates(list(PAGE_KEY)).select(
        *passthrough_cols, F.posexplode("items").alias("item_no", "item")
    )


def latest_complete_runs(
    responses: DataFrame, resource: str, also_good: Sequence[str] = ()
) -> DataFrame:
    """Return each channel's latest run with ``resource`` pages where those and any ``also_good`` pages are all valid."""
    runs = (
        filter_by_resource(responses, resource, *also_good)
        .groupBy(*RUN_KEY)
        .agg(
            (
                F.bool_and(is_valid_page()) & F.bool_or(F.col("resource") == resource)
            ).alias("complete")
        )
    )
    return (
        runs.filter("complete").groupBy("channel").agg(F.max("run_at").alias("run_at"))
    )


def filter_by_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages from the given runs, with any additional columns of ``runs``."""
    return join_lookup(responses, runs, RUN_KEY)


def failed_pages(responses: DataFrame) -> DataFrame:
    """Return the distinct invalid pages with their failure ``reason``."""
    reason = F.coalesce("error", F.lit("the body is not a JSON object"))
    return (
        responses.filter(~is_valid_page())
        .select("resource", *PAGE_KEY, reason.alias("reason"))
        .distinct()
    )
