"""Test data builders and result inspection helpers. All names, titles and comments here are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import to_tuples
from viewtide.schemas import SEVEN_COLUMNS, SIX_COLUMNS, TABLES

SIX_COLUMN_HEADER = ",".join(SIX_COLUMNS)
SEVEN_COLUMN_HEADER = ",".join(SEVEN_COLUMNS)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLES[name]))


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(name)), path)


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root: Path | str) -> dict[str, str]:
    visible_files = (path for path in Path(root).rglob("[!._]*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in sorted(visible_files)
    }


def read_exported_rows(directory: Path | str, delimiter: str = ",") -> list[list[str]]:
    """Return the header followed by the records of all part files in a directory, in order."""
    parts = [
        list(csv.reader(text.splitlines(True), delimiter=delimiter))
        for text in read_tree(directory).values()
    ]
    return (
        parts[0][:1] + [record for part in parts for record in part[1:]]
        if parts
        else []
    )


def reported(output_dir: str, name: str) -> list[list[str]]:
    return sorted(read_exported_rows(f"{output_dir}/reports/{name}")[1:])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = to_tuples(df.select(*columns or ["*"]).toArrow())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_file_name(channel: str, day: str) -> str:
    return f"{channel}_video_statistics_{day}.csv"


def make_snapshot(
    video_id: str,
    day: str | None,
    views: int | None,
    channel: str | None = "ch",
    **overrides: object,
) -> dict:
    path = f"{channel or 'ch'}/{make_file_name(channel or 'ch', day)}"
    return {
        "video_id": video_id,
        "view_date": day,
        "view_count": views,
        "channel": channel,
        "file_path": path,
    } | overrides


def video(
    video_id: str,
    channel: str = "ch",
    published: str | None = None,
    **overrides: object,
) -> dict:
    return {
        "video_id": video_id,
        "channel": channel,
        "published_at": published and parse_utc(published),
    } | overrides


def make_channel_rows(*names: str) -> list[dict]:
    return [{"channel": name, "channel_id": f"id-{name}"} for name in names]


def entry(
    playlist_id: str, video_id: str, title: str | None = None, channel: str = "ch"
) -> dict:
    return {
        "playlist_id": playlist_id,
        "video_id": video_id,
        "playlist_title": title,
        "channel": channel,
    }


def make_comment(
    video_id: str,
    text: str | None,
    comment_id: str = "c",
    at: str = "2026-05-01",
    **overrides: object,
) -> dict:
    defaults = {"like_count": 0, "is_reply": False, "published_at": parse_utc(at)}
    return (
        {"video_id": video_id, "comment_id": comment_id, "text": text}
        | defaults
        | overrides
    )


def make_watch_event(
    viewer_id: int, video_id: str, at: str = "2026-05-01", **overrides: object
) -> dict:
    url = f"https://video.example/watch?v={video_id}"
    return {
        "viewer_id": viewer_id,
        "title_url": url,
        "watched_at": parse_utc(at),
    } | overrides


def page(
    channel: str,
    resource: str,
    at: str,
    items: list | None,
    key: str = "k",
    number: int = 0,
) -> dict:
    """Build a raw API response row for one page, or for a failed request if ``items`` is None."""
    response = (
        {"error": "HTTP 500"}
        if items is None
        else {"body": json.dumps({"items": items})}
    )
    request = {
        "channel": channel,
        "resource": resource,
        "request_key": key,
        "page_no": number,
        "run_at": parse_utc(at),
    }
    return request | response


def make_collection_responses(channel: str, at: str, **view_counts: int) -> list[dict]:
    """Build the API response rows of a successful collection run for the given videos."""
    channel_item = {
        "snippet": {"title": channel},
        "contentDetails": {"relatedPlaylists": {"uploads": "up"}},
    }
    items = [
        {"id": video_id, "statistics": {"viewCount": str(count)}}
        for video_id, count in view_counts.items()
    ]
    return [
        page(channel, "channel", at, [channel_item], f"id-{channel}"),
        page(channel, "statistics", at, items),
    ]


def document(
    feed: str, at: str, videos: list | str | None, **extra_fields: object
) -> dict:
    """Build a catalog document row from a list of videos, or from a string used as the raw body."""
    body = (
        json.dumps({"videos": videos} | extra_fields)
        if isinstance(videos, list)
        else videos
    )
    return {"feed": feed, "fetched_at": parse_utc(at), "body": body}


def stored(root: str, day: str, content: str | None, channel: str = "ch") -> dict:
    directory = root if root == "flat" else f"{root}/{channel}"
    return make_unrecognized_file(
        f"{directory}/{make_file_name(channel, day)}", content
    )


def make_unrecognized_file(path: str, content: str | None) -> dict:
    return {
        "file_path": path,
        "modified_at": parse_utc("2026-01-01"),
        "size_bytes": len(content or ""),
        "content": content,
    }
