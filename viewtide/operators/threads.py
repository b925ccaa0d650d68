"""Build comment tables from raw thread and reply pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import parse_instant
from viewtide.functions.text import clean_text
from viewtide.operators.ranking import number_rows, top_n
from viewtide.operators.responses import explode_page_items, filter_by_resource
from viewtide.operators.skew import join_lookup
from viewtide.workspace import materialize

# A thread embeds up to this many replies; for longer threads, only the reply pages have the full list.
EMBEDDED_REPLIES = 5


def _comment_columns(
    comment: Column, parent_id: Column, is_reply: Column
) -> list[Column]:
    snippet = comment["snippet"]
    return [
        comment["id"].alias("comment_id"),
        F.when(is_reply, parent_id).alias("parent_id"),
        snippet["authorDisplayName"].alias("author"),
        clean_text(snippet["textOriginal"]).alias("text"),
        snippet["likeCount"].alias("like_count"),
        parse_instant(snippet["publishedAt"]).alias("published_at"),
        is_reply.alias("is_reply"),
    ]


def _latest_threads(responses: DataFrame) -> DataFrame:
    pages = filter_by_resource(responses, "threads")
    latest_runs = pages.groupBy("request_key").agg(F.max("run_at").alias("run_at"))
    return explode_page_items(
        join_lookup(pages, latest_runs, ["request_key", "run_at"]), "threads"
    ).select(
        F.col("request_key").alias("video_id"),
        "run_at",
        F.struct("page_no", "item_no", "channel").alias("thread_place"),
        F.col("item.snippet.topLevelComment").alias("parent"),
        F.col("item.snippet.totalReplyCount").alias("reply_count"),
        F.col("item.replies.comments").alias("replies"),
    )


def flatten_comments(responses: DataFrame, max_comments: int = 0) -> DataFrame:
    """Flatten the comments from each video's latest run, numbered by ``seq_no`` with each parent before its replies.

    ``max_comments`` limits the rows per video, including replies; 0 means no limit.
    """
    threads = materialize(_latest_threads(responses))
    embeds_replies = (
        F.col("reply_count").between(1, EMBEDDED_REPLIES) & F.col("replies").isNotNull()
    )
    thread_comments = F.when(
        embeds_replies, F.array_prepend("replies", F.col("parent"))
    ).otherwise(F.array("parent"))
    embedded_comments = threads.select(
        "*", F.posexplode(thread_comments).alias("item_no", "item")
    ).select(
        "video_id",
        "thread_place",
        "item_no",
        *_comment_columns(F.col("item"), F.col("parent.id"), F.col("item_no") > 0),
    )
    long_threads = threads.filter(F.col("reply_count") > EMBEDDED_REPLIES).select(
        F.col("parent.id").alias("request_key"), "run_at", "video_id", "thread_place"
    )
    replies = explode_page_items(responses, "replies").hint("rebalance")
    paginated_replies = replies.join(long_threads, ["request_key", "run_at"]).select(
        "video_id",
        "thread_place",
        "page_no",
        "item_no",
        "channel",
        *_comment_columns(F.col("item"), F.col("request_key"), F.lit(True)),
    )
    comments = embedded_comments.unionByName(
        paginated_replies, allowMissingColumns=True
    )
    order_by = ["thread_place", F.asc_nulls_first("page_no"), "item_no", "channel"]
    if max_comments:
        numbered = top_n(comments, max_comments, order_by, ["video_id"], "seq_no")
    else:
        numbered = number_rows(comments, order_by, ["video_id"], "seq_no")
    comment_cols = embedded_comments.drop("video_id", "thread_place", "item_no").columns
    return numbered.select("video_id", F.col("seq_no").cast("bigint"), *comment_cols)
