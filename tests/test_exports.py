"""Test parsing of viewer export files. All entries, comments and corrupt records are synthetic."""

import csv
import io
import json
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import reported, rows, video, write_table, write_tree
from viewtide.sources import records
from viewtide.sources.exports import scan_watch_exports
from viewtide.sources.tables import read_table
from viewtide.sources.trees import list_files, read_records

TEXT_STRATEGY = st.text('a"\\,[]{}: \r\n\0歌', max_size=8)
VALUES = st.recursive(
    st.none() | st.integers() | TEXT_STRATEGY,
    lambda children: st.lists(children) | st.dictionaries(TEXT_STRATEGY, children),
    max_leaves=6,
)
TRUNCATION_FAULT = {"fault": "cut_off"}


def split(content):
    return [
        record.get("element", record)
        for record in records.array_elements(io.BytesIO(content))
    ]


def to_csv_text(*csv_rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(csv_rows)
    return buffer.getvalue()


@settings(deadline=None)
@given(st.lists(VALUES, max_size=5), st.sampled_from([None, 2]), st.integers(1, 40))
def test_array_elements_round_trip_across_chunk_boundaries(values, indent, chunk_bytes):
    with patch.object(records, "_CHUNK_BYTES", chunk_bytes):
        assert (
            list(
                map(
                    json.loads,
                    split(
                        json.dumps(values, indent=indent, ensure_ascii=False).encode()
                    ),
                )
            )
            == values
        )


@pytest.mark.parametrize(
    "bad",
    [
        b"null",
        b"7",
        b"{'a': 1}",
        b'{"a": [1}',
        b'{"a": 1]}',
        b'{"a": 1',
        b'{"a": "open\n}',
        b'{"a": "\xff"}',
        b"}",
    ],
)
def test_invalid_element_does_not_corrupt_adjacent_elements(bad):
    first, _, last = split(
        b'\xef\xbb\xbf [{"n": [1]}, ' + bad + b', {"n": [{}, {}]}]\n'
    )
    assert (first, last) == (b'{"n": [1]}', b'{"n": [{}, {}]}')


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**20])
@pytest.mark.parametrize("indent", [None, 2])
def test_missing_or_doubled_quote_affects_only_its_element(indent, chunk_bytes):
    entry = json.dumps(
        {"title": 'a "b", [c]', "subtitles": [{"name": "d"}], "time": "e"},
        indent=indent,
    ).encode()
    quote_offsets = [offset for offset, byte in enumerate(entry) if byte == ord('"')]
    for malformed in (
        entry[:offset] + replacement + entry[offset + 1 :]
        for offset in quote_offsets
        for replacement in (b"", b'""')
    ):
        with patch.object(records, "_CHUNK_BYTES", chunk_bytes):
            elements = split(b"[" + b",".join([entry, malformed, entry, entry]) + b"]")
        assert elements == [entry, malformed, entry, entry]


@pytest.mark.parametrize(
    ("content", "found"),
    [
        (b'[{}, {"a": "cu', [b"{}", TRUNCATION_FAULT]),
        (b"[{},", [b"{}", TRUNCATION_FAULT]),
        (b"[{}, []", [b"{}", b"[]", TRUNCATION_FAULT]),
        (b"[{}] more", [b"{}", b"more"]),
        (b"[ ]", []),
        (b"", [{"fault": "not_array"}]),
        (b"<html>[{}]", [{"fault": "not_array"}]),
    ],
)
def test_array_boundary_edge_cases(content, found):
    assert split(content) == found


def test_scan_flags_invalid_entries_without_listing_files_on_driver(spark, tmp_path):
    valid_entry = json.dumps(
        {
            "title": "kept",
            "time": "2026-05-01T00:00:00Z",
            "subtitles": [{"name": "label"}, 1],
        }
    )
    files = {
        "a b/5.json": f'[{valid_entry}, null, 3, {{"title": 1,}}, {{}}, {valid_entry}, {{"ti',
        "notes.txt": "[1]",
    }
    scanned_df = scan_watch_exports(spark, write_tree(tmp_path, files))
    faults = [None, *["not_object"] * 3, "no_time", None, "cut_off"]
    assert rows(scanned_df, "record_no", "fault") == list(enumerate(faults, 1))
    assert (
        rows(scanned_df.filter("fault IS NULL"), "viewer_id", "title", "subtitle")
        == [(5, "kept", "label")] * 2
    )
    assert scanned_df.inputFiles() == []


def test_file_deleted_after_listing_is_flagged_unreadable(spark, tmp_path):
    folder = write_tree(tmp_path, {"gone": "[1]", "long": json.dumps([0] * 5000)})
    listing = list_files(spark, folder)
    (tmp_path / "gone").unlink()
    records_df = read_records(listing, folder, records.array_elements, "element binary")
    last_records = rows(records_df.groupBy("file_path", "fault").max("record_no"))
    assert last_records == [("gone", "unreadable", 1), ("long", None, 5000)]


@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=5))
def test_csv_cells_round_trip(csv_rows):
    file = io.BytesIO(to_csv_text(["\N{BYTE ORDER MARK} b ", "A"], *csv_rows).encode())
    parsed = records.named_cells(
        file, {"A": "first", "B": "second", "C": "third"}, ["A", "B"]
    )
    assert list(parsed) == [{"first": a, "second": b} for b, a in csv_rows]


@pytest.mark.parametrize(
    "later", [[], ["plain"], ["plain"] * 3, ["plain", "two\nlines", 'a "b"', "plain"]]
)
def test_unclosed_quote_affects_only_its_record(later):
    content = (
        to_csv_text(["A", "B"])
        + 'me,"left open\r\n'
        + to_csv_text(*(["you", text] for text in later))
    )
    parsed = records.named_cells(io.BytesIO(content.encode()), {"B": "text"}, ["B"])
    assert list(parsed) == [{"fault": "malformed"}, *({"text": text} for text in later)]


def test_file_with_many_unbalanced_quotes_is_fully_read():
    file = io.BytesIO(b"A,B\n" + b'x","y\n' * 100_000 + b"you,kept")
    assert list(records.named_cells(file, {"B": "text"}, ["B"]))[99_999:] == [
        {"fault": "malformed"},
        {"text": "kept"},
    ]
    assert split(b'[{"a":"' + b'\\"' * 200_000 + b'},{"n":1}]')[1:] == [b'{"n":1}']


@pytest.fixture
def exported_comments(tmp_path):
    header = ["Channel ID", "Video ID", "Comment Text"]
    long_text = "x " * 100_000
    wide_header = [
        "Comment Text",
        "Price",
        "Comment Create Timestamp",
        "Video ID",
        "Parent Comment ID",
        "Channel ID",
    ]
    corrupt_content = (
        b'me,a\r\nme,a,"x"y\r\nme,a,\xff\r\n,a,nobody\r\nyou,a,song\r\nme,a,"cut'
    )
    files = {
        "comments.csv": to_csv_text(
            header,
            ["me", "a", 'song, "song"\\\r\n歌声'],
            ["me", "a", long_text],
            ["me", "gone", "song"],
        ),
        "more/comments(1).csv": to_csv_text(
            wide_header, [" song ", "0", "2026-05-01T09:00:00+09:00", "b", "p", "me"]
        ),
        "comments(2).csv": to_csv_text(header).encode() + corrupt_content,
        "comments(3).csv": "<html>",
        "live chats.csv": to_csv_text(header, ["me", "a", "chat"]),
    }
    write_tree(tmp_path / "comment_exports", files)
    write_table(
        tmp_path / "videos.parquet", "videos", [video("a"), video("b", "other")]
    )
    write_table(tmp_path / "vocabulary.parquet", "vocabulary", [])
    return str(tmp_path)
