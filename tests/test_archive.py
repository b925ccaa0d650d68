"""Tests for the archive jobs. The malformed files are synthetic test data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    SEVEN_COLUMN_HEADER,
    SIX_COLUMN_HEADER,
    read_exported_rows,
    make_file_name,
    read_tree,
    reported,
    rows,
    stored,
    make_unrecognized_file,
    write_tree,
)
from viewtide.plans import archive

WATCH_URL_PREFIX = "https://video.example/watch?v="

LAYOUT_SAMPLES = [
    stored("primary", "20251231", "videoId,viewCount\r\na,1\r\n\r\n b ,2\r\n"),
    stored("flat", "20251231", "videoId,viewCount\na,999\n"),
    stored(
        "flat",
        "20260101",
        'view_date, viewCount, videoId\n20260101,3.0,a\n20260101,"1,204",\n2026-01-01,5,c\n',
    ),
    stored("primary", "20260102", None),
    stored("flat", "20260102", "videoId,viewCount\na,999\n"),
    stored(
        "primary",
        "20260103",
        f'{SIX_COLUMN_HEADER},thumbnail\na,"1,204",7,,u,20260103,t\nb\n',
    ),
    stored("primary", "20260104", ""),
    make_unrecognized_file(
        f"primary/other/{make_file_name('ch', '20260105')}",
        "videoId,viewCount\na,999\n",
    ),
]


def test_parses_each_file_using_its_own_header(spark, tables, out):
    loaded_df = archive.archive_load(spark, tables(snapshot_files=LAYOUT_SAMPLES), out)
    assert rows(
        loaded_df, "video_id", "view_date", "view_count", "like_count", "view_diff"
    ) == [
        (" b ", date(2025, 12, 31), 2, None, None),
        ("a", date(2025, 12, 31), 1, None, None),
        ("a", date(2026, 1, 1), 3, None, 2),
        ("a", date(2026, 1, 3), None, 7, None),
    ]
    assert reported(out, "unreadable_files") == [
        [f"primary/ch/{make_file_name('ch', '20260102')}"]
    ]
    assert [record[1:] for record in reported(out, "records_left_out")] == [
        ["3", "bad_id"],
        ["4", "bad_date"],
        ["3", "bad_date"],
    ]


def test_loads_from_directories_and_filters_files_by_year_before_diffing(
    spark, tmp_path
):
    content_by_path = {
        file["file_path"]: b"\xff" if file["content"] is None else file["content"]
        for file in LAYOUT_SAMPLES
    }
    loaded_df = archive.archive_load(
        spark, write_tree(tmp_path, content_by_path), years=[2026]
    )
    assert rows(loaded_df, "view_date", "view_diff") == [
        (date(2026, 1, 1), None),
        (date(2026, 1, 3), None),
    ]


def test_tracks_schema_changes_across_channel_files(spark, tables, out):
    headers = {
        "20260101": "id,old",
        "20260102": "id, new",
        "20260103": "\n",
        "20260104": "new,id",
        "20260105": "",
    }
    files = [stored("primary", day, header) for day, header in headers.items()]
    data_dir = tables(
        snapshot_files=[*files, stored("primary", "20260102", "id", "steady")]
    )
    history_df = archive.column_history(spark, data_dir).filter("column_name <> 'old'")
    assert [(name, day[-1], event) for _, name, day, event, _ in rows(history_df)] == [
        ("id", "1", "first_seen"),
        ("id", "3", "removed"),
        ("id", "4", "added"),
        ("new", "2", "added"),
        ("new", "3", "removed"),
        ("new", "4", "added"),
        ("id", "2", "always"),
    ]
    archive.column_inventory(spark, data_dir, out)
    inventory_lines = read_tree(f"{out}/inventory")[
        "column_inventory_ch.csv"
    ].splitlines()
    assert inventory_lines[0] == "\N{BYTE ORDER MARK}filename,date,id,old,new"
    assert [line.split(",", 2)[2] for line in inventory_lines[1:]] == [
        "1,1,",
        "1,,1",
        ",,",
        "1,,1",
    ]


def test_clean_archive_defaults_to_dry_run_writes_backup_and_is_idempotent(
    spark, tables, out, tmp_path
):
    data_dir = tables(snapshot_files=LAYOUT_SAMPLES)
    expected = [
        ("ch", "20251231", " b ", "2", "", "", f"{WATCH_URL_PREFIX}b", "20251231"),
        ("ch", "20251231", "a", "1", "", "", f"{WATCH_URL_PREFIX}a", "20251231"),
        ("ch", "20260103", "a", "1,204", "7", "", "u", "20260103"),
        ("ch", "20260103", "b", "", "", "", "", ""),
    ]
    assert rows(archive.clean_archive(spark, data_dir, out)) == expected
    assert not Path(out).exists()

    assert rows(archive.clean_archive(spark, data_dir, out, apply=True)) == expected
    assert read_tree(f"{out}/backup") == {
        LAYOUT_SAMPLES[n]["file_path"]: LAYOUT_SAMPLES[n]["content"] for n in (0, 5, 6)
    }
    assert set(
        rows(archive.schema_verification(spark, f"{out}/published"), "status", "all_ok")
    ) == {("ok", True)}

    archive.clean_archive(
        spark, f"{out}/published", str(tmp_path / "again"), apply=True
    )
    assert read_tree(tmp_path / "again/published") == read_tree(f"{out}/published")


def test_reports_every_validation_error_in_a_line(spark, tables, out):
    content = f"{SIX_COLUMN_HEADER}\nkiri,8 400,-2,0,,20260306\n\numi,,７,0,\nsora,64,8,0,,20260307\n\n"
    files = [
        stored("primary", "20260307", content),
        stored("primary", "20260308", f"{SEVEN_COLUMN_HEADER}\nunchecked\n"),
    ]
    findings_df = archive.suspicious_cells(spark, tables(snapshot_files=files), out)
    assert rows(findings_df, "line_no", "column_name", "cell_value") == [
        (2, "likeCount", "-2"),
        (2, "viewCount", "8 400"),
        (2, "view_date", "20260306"),
        (3, "view_date", ""),
        (3, "width", "0"),
        (4, "likeCount", "７"),
        (4, "view_date", ""),
        (4, "width", "5"),
    ]
    assert read_exported_rows(out)[0] == ["file", "line", "column", "value", "reason"]


def test_valid_archive_writes_no_quarantine_output(spark, tables, out):
    data_dir = tables(
        snapshot_files=[
            stored(
                "primary",
                "20260307",
                f"{SIX_COLUMN_HEADER}\nsora,4096,,007,,20260307\n",
            )
        ]
    )
    assert archive.suspicious_cells(spark, data_dir, out).isEmpty()
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "bad_line", ["v,1,1,1,u,d", "v,1, 1,1,u,d,ch", f"v,{2**63},1,1,u,d,ch"]
)
def test_strict_read_raises_with_file_path_even_on_count(spark, tables, bad_line):
    files = [
        make_unrecognized_file("bucket/x/y/good.csv", 'junk\nv,"-3",,1,u,d,ch\n\n'),
        make_unrecognized_file("bucket/bad.csv", f"h\n\n{bad_line}"),
    ]
    data_dir = tables(snapshot_files=files)
    assert rows(archive.bucket_strict_scan(spark, data_dir)) == [
        ("bucket/bad.csv", "malformed", 3, None, None),
        ("bucket/x/y/good.csv", "ok", None, 1, -3),
    ]
    assert rows(archive.bucket_rows(spark, data_dir)) == [
        ("v", -3, None, 1, "u", "d", "ch", "x/y/good.csv")
    ]
    with pytest.raises(PySparkException, match="bucket/bad.csv: line 3"):
        archive.bucket_rows(spark, data_dir, strict=True).count()
