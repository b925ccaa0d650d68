"""Generate a randomly corrupted copy of the sample tables. All injected values are synthetic.

Only the constraints that the jobs rely on are preserved: non-null columns and unique keys.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import write_table
from viewtide.schemas import TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "tab\there",
    'line\r\nbreak, "quoted" \\',
    "🎈" * 60,
    "ｚ",
]
EDGE_CASE_VALUES = {
    "video_snapshots": {
        "video_id": ["", "shared"],
        "view_count": [None, 0, -5, 2**40],
        "like_count": [None, 0],
        "video_url": [None, ""],
        "view_date": [None, "", "20260231", "2026-8-31", "2026-08-30", "20241231"],
        "channel": [None],
    },
    "videos": {
        "title": EDGE_CASE_TEXTS,
        "published_at": [None],
        "duration_seconds": [None, 0, 60],
        "thumbnail": [None, ""],
    },
    "playlist_entries": {
        "playlist_title": EDGE_CASE_TEXTS,
        "playlist_id": ["shared"],
        "channel": ["stranger"],
    },
    "video_comments": {
        "text": EDGE_CASE_TEXTS,
        "author": [None, ""],
        "comment_id": ["shared"],
    },
    "api_responses": {"error": [None, None, ""]},
    "watch_history": {
        "title": EDGE_CASE_TEXTS,
        "title_url": [None, "https://video.example/watch?v="],
    },
}
TABLES_ALLOWING_DUPLICATES = (
    "video_snapshots",
    "playlist_entries",
    "video_comments",
    "api_responses",
    "catalog_documents",
)
EDGE_CASE_CELLS = [
    "",
    " ",
    " 7 ",
    "+7",
    "-0",
    "7.0",
    "7.5",
    "１",
    '"1,2"',
    '"say ""7"""',
    "20260230",
    "2/30/2026",
    "x",
]


def _corrupt_json(value: object, rng: random.Random) -> object:
    """Randomly drop keys, set values to null and duplicate array elements."""
    if isinstance(value, dict):
        return {
            key: _corrupt_json(child, rng)
            for key, child in value.items()
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        with_duplicates = value + rng.sample(value, min(len(value), 2))
        return [
            None if rng.random() < 0.02 else _corrupt_json(child, rng)
            for child in with_duplicates
        ]
    return None if rng.random() < 0.02 else value


def _corrupt_body(body: str, rng: random.Random) -> str:
    try:
        return json.dumps(_corrupt_json(json.loads(body), rng))
    except ValueError:
        return body


def _corrupt_lines(content: str, delimiter: str, rng: random.Random) -> str:
    """Randomly replace cells and truncate, extend or blank out lines."""
    lines = [line.split(delimiter) for line in content.splitlines()]
    for cells in lines:
        if rng.random() < 0.2:
            cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_CELLS)
        if rng.random() < 0.05:
            cells[:] = [*cells, "more"][: rng.randrange(len(cells) + 2)]
    return rng.choice(["\n", "\r\n"]).join(map(delimiter.join, lines)) + rng.choice(
        ["", "\n", "\r\n\r\n"]
    )


def _corrupt_row(name: str, row: dict, seed: int) -> dict:
    """Corrupt a row, seeding the RNG with its content so that duplicate rows stay identical."""
    rng = random.Random(f"{seed}{row}")
    overrides = {
        key: rng.choice(values)
        for key, values in EDGE_CASE_VALUES.get(name, {}).items()
        if rng.random() < 0.05
    }
    if row.get("body"):
        overrides["body"] = _corrupt_body(row["body"], rng)
    if row.get("content"):
        overrides["content"] = _corrupt_lines(
            row["content"], "\t" if name == "ranking_sheets" else ",", rng
        )
    return row | overrides


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    for name in TABLES:
        rows = [
            _corrupt_row(name, row, seed)
            for row in pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        write_table(target_dir / f"{name}.parquet", name, rows)
    return str(target_dir)
