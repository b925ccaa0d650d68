"""Integration tests for the daily pipelines, where each job reads the previous job's output."""

from datetime import date

from tests.builders import (
    SIX_COLUMN_HEADER,
    make_collection_responses,
    document,
    make_file_name,
    page,
    read_tree,
    make_channel_rows,
    reported,
    rows,
    stored,
)
from viewtide.plans import collection, daily, rankings
from viewtide.sinks import delimited

FIRST = "2026-09-18 16:00"
SECOND = "2026-09-19 16:00"
RETRY = "2026-09-20 01:00"


def test_ranking_reads_published_files_and_reflects_reruns(spark, tables, out):
    pages = [
        *make_collection_responses("ch", FIRST, a=10, b=10),
        *make_collection_responses("ch", SECOND, a=15, b=30, c=1),
    ]
    pages += [
        *make_collection_responses("other", SECOND, d=7),
        page("down", "channel", SECOND, None),
    ]
    catalogs = [
        document(
            "x",
            FIRST,
            [{"videoId": "a", "title": "From x"}, {"videoId": "b", "title": "B"}],
        ),
        document(
            "y",
            FIRST,
            [{"videoId": "a", "title": title} for title in ("Z first", "A last")],
        ),
        document("y", SECOND, []),
        document("z", FIRST, [{"videoId": "c", "title": 7}]),
    ]
    registry = make_channel_rows("ch", "other", "down")
    data_dir = tables(
        channels=registry, api_responses=pages, catalog_documents=catalogs
    )
    ranking_df = daily.collect_and_rank(spark, data_dir, out).filter(
        "view_date = '2026-09-19'"
    )
    assert rows(
        ranking_df, "rank_no", "video_id", "title", "view_diff", "diff_days"
    ) == [
        (1, "b", "B", 20, 1),
        (2, "a", "A last", 5, 1),
        (3, "c", None, None, None),
        (4, "d", None, None, None),
    ]
    assert [
        reported(out, name)[0][0] for name in ("failed_runs", "invalid_catalogs")
    ] == ["down", "y"]

    collection.daily_stats_ingest(
        spark,
        tables(
            channels=registry,
            api_responses=make_collection_responses("ch", RETRY, a=99),
        ),
        out,
    )
    top_videos_df = rankings.day_top_twenty(spark, out)
    assert rows(top_videos_df, "rank_no", "title", "view_count", "view_diff") == [
        (1, "A last", 99, 89),
        (2, None, 7, None),
    ]


def test_collected_days_are_upserted_into_archive(spark, tables, out):
    files = [
        stored("primary", "20260917", "\N{BYTE ORDER MARK}videoId,viewCount\na,4\n"),
        stored("primary", "20260918", None),
        stored(
            "primary",
            "20260919",
            f"{SIX_COLUMN_HEADER}\na,999,,,,20260919\nreplaced,1,,,,20260919\n",
        ),
        stored("flat", "20260916", "videoId,viewCount\na,1\n"),
    ]
    data_dir = tables(
        channels=make_channel_rows("ch"),
        snapshot_files=files,
        api_responses=make_collection_responses("ch", FIRST, a=10),
    )
    for _ in range(2):
        assert rows(daily.collect_and_extend_archive(spark, data_dir, out)) == [
            ("ch", "a", date(2026, 9, 17), 4, None),
            ("ch", "a", date(2026, 9, 19), 10, 6),
        ]
    assert (
        read_tree(f"{out}/primary/ch")[make_file_name("ch", "20260917")]
        == files[0]["content"]
    )
    assert reported(out, "unreadable_files") == [[files[1]["file_path"]]] * 2


def test_adds_new_days_to_archive_without_per_channel_commits(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(delimited, "replace_partitions", None)
    files = [
        stored("primary", day, "videoId,viewCount\na,4\n")
        for day in ("20260918", "20260920")
    ]
    pages = [
        *make_collection_responses("ch", FIRST, a=10),
        *make_collection_responses("ch", SECOND),
    ]
    data_dir = tables(
        channels=make_channel_rows("ch"), snapshot_files=files, api_responses=pages
    )
    history_df = daily.collect_and_extend_archive(spark, data_dir, out)
    assert rows(history_df) == [
        ("ch", "a", date(2026, 9, 18), 4, None),
        ("ch", "a", date(2026, 9, 19), 10, 6),
    ]
