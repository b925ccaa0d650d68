from datetime import date

import pytest

from tests.builders import (
    entry,
    read_exported_rows,
    read_tree,
    reported,
    rows,
    make_snapshot,
    video,
    write_tree,
)
from viewtide.operators.sheets import Question
from viewtide.plans import sheets
from viewtide.schemas import REQUIRED_SHEET_COLUMNS, SHEET_COLUMNS

HEADER = "playlist_name videoid view_diff publish_date title from_view_date to_view_date thumbnail_url"
LINES = [
    'big|a|5|2023-05-12|"A|20260101|20260831',
    "small|c|1| 5/12/2023 |C",
    "",
    "big|b|7.9|2023-13-45|B|20260102|20260831",
    "big|a|99|2023-05-12|repeat|20260101|20260831",
    "big|c|5|2023-05-12|C again|20260101|20260831",
    "|d|1,204|2023-05-12",
]


@pytest.fixture
def folder(tmp_path):
    """Write one valid sheet (with a BOM, CRLF line endings and reordered columns) and two invalid sheets."""
    text = "\r\n".join(
        ["\N{BYTE ORDER MARK}", HEADER.replace(" ", "\t"), *LINES]
    ).replace("|", "\t")
    return write_tree(
        tmp_path / "in",
        {"good.tsv": text, "commas.tsv": HEADER.replace(" ", ","), "empty.tsv": ""},
    )


@pytest.mark.parametrize(
    ("include_blank", "blank"),
    [(False, (0, "unknown_playlist")), (True, (1, "ineligible"))],
)
def test_answer_key_has_answer_or_failure_status_for_each_question(
    spark, folder, out, include_blank, blank
):
    questions = list(
        map(Question.parse, ["big:2", "big:3", "small:1", "Big:1", ":1", "big:2"])
    )
    answer_key_df = sheets.quiz_answer_key(
        spark,
        folder,
        out,
        questions=questions,
        include_blank=include_blank,
        size=2,
        min_pool=3,
    )
    assert rows(
        answer_key_df, "question_no", "pool_size", "status", "title", "view_diff"
    ) == [
        (1, 3, "ok", '"A', 5),
        (2, 3, "no_such_rank", None, None),
        (3, 1, "ineligible", None, None),
        (4, 0, "unknown_playlist", None, None),
        (5, *blank, None, None),
        (6, 3, "ok", '"A', 5),
    ]
    assert [record[1] for record in read_exported_rows(f"{out}/answer_key", "\t")] == [
        "question_no",
        *"123456",
    ]
    assert [record[1] for record in reported(out, "unanswered_questions")] == list(
        "2345"
    )


def test_sheets_are_validated_by_column_name(spark, folder):
    assert rows(sheets.sheet_validation(spark, folder)) == [
        ("commas.tsv", False, REQUIRED_SHEET_COLUMNS, None, None, None),
        ("empty.tsv", False, REQUIRED_SHEET_COLUMNS, None, None, None),
        ("good.tsv", True, (), 6, 4, 1),
    ]


def test_top_ten_keeps_first_duplicate_and_breaks_ties_by_file_order(
    spark, folder, out
):
    top_ten_df = sheets.playlist_top_ten(spark, folder, out, min_pool=3)
    assert rows(top_ten_df, "rank_no", "title", "view_diff", "publish_date") == [
        (1, "B", 7, None),
        (2, '"A', 5, date(2023, 5, 12)),
        (3, "C again", 5, date(2023, 5, 12)),
    ]
    assert [record[1:] for record in reported(out, "sheet_warnings")] == [
        *[["rejected_for_missing_columns", " ".join(REQUIRED_SHEET_COLUMNS)]] * 2,
        ["differing_windows", "big"],
        ["nonstandard_dates", "1 lines, such as 5/12/2023"],
        ["repeated_videos", "big: 1 lines"],
        ["skipped_playlist_too_small", "small"],
        ["unparseable_dates", "1 lines, such as 2023-13-45"],
    ]


def test_allowlist_excludes_unlisted_pools_regardless_of_size(spark, folder):
    pools_df = sheets.playlist_pools(
        spark, folder, min_pool=1, only_playlists=["small"]
    )
    assert [row[1:] for row in rows(pools_df)] == [
        ("big", 1, 3, 1, False, "2023.05", "2023.05", "2026/01/01", "2026/08/31", True),
        ("small", 2, 1, 0, True, "2023.05", "2023.05", "", "", False),
    ]


def test_featured_videos_are_exported_in_order_of_first_appearance(spark, folder, out):
    sheets.featured_videos(spark, folder, out, min_pool=1)
    records = read_exported_rows(f"{out}/featured_videos", "\t")[1:]
    assert [record[1:] for record in records] == [
        ["b", "B"],
        ["a", '"A'],
        ["c", "C again"],
    ]


def test_quiz_picks_flag_small_pools_and_missing_ranks(spark, folder):
    picks_df = sheets.quiz_rank_picks(spark, folder, ranks=[1, 2], min_pool=3)
    assert rows(picks_df, "playlist_name", "rank_no", "status", "video_id") == [
        ("big", 1, "ok", "b"),
        ("big", 2, "ok", "a"),
        ("small", 1, "ineligible", "c"),
        ("small", 2, "no_such_rank", None),
    ]


def test_generated_sheet_is_unquoted_and_can_be_ranked(spark, tables, out):
    gains = {"a": 1, "b": 8}
    data_dir = tables(
        video_snapshots=[
            make_snapshot(v, f"2026010{day}", n * day)
            for v, n in gains.items()
            for day in (1, 2)
        ],
        videos=[
            video("a", published="2023-01-01", title='"Raw"\ttab\\'),
            video("b", published="2023-01-01"),
        ],
        playlist_entries=[entry("p", "a", "two\nlines"), entry("q", "a", "two lines")],
    )
    sheet_df = sheets.ranking_sheet_build(spark, data_dir, out)
    assert rows(sheet_df, "playlist_name", "title", "view_diff") == [
        ("", "", 8),
        ("two lines", '"Raw" tab\\', 1),
    ]
    (text,) = read_tree(out).values()
    header, *lines = (line.split("\t") for line in text.splitlines())
    assert tuple(header) == SHEET_COLUMNS
    assert [line[1:3] for line in lines] == [["b", ""], ["a", '"Raw" tab\\']]
    assert rows(sheets.playlist_top_ten(spark, out, min_pool=1), "video_id") == [("a",)]


def test_dated_titles_and_ages_match_expected_values(spark, tmp_path):
    cases = {
        ("2023-05-12", "20260831"): ("T（2023.05.12）", 3),
        (" 8/31/2025 ", "20260831"): ("T（2025.08.31）", 0),
        ("20250830", "20260831"): ("T（2025.08.30）", 1),
        ("2022/9/1", "20260901"): ("T（2022.09.01）", 4),
        ("2026-09-01", "20260831"): ("T（2026.09.01）", -1),
        ("2023-05-12", "20260231"): ("T（2023.05.12）", None),
        ("2023-02-29", "20260831"): ("T", None),
    }
    lines = [
        HEADER.replace(" ", "|"),
        *(f"p|v|1|{published}|T|20260101|{end_date}" for published, end_date in cases),
    ]
    labels_df = sheets.sheet_labels(
        spark, write_tree(tmp_path, {"s.tsv": "\n".join(lines).replace("|", "\t")})
    )
    assert [
        row[1:] for row in rows(labels_df, "row_no", "dated_title", "age_years")
    ] == list(cases.values())
