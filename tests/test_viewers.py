import json
import random
from datetime import date

from tests.builders import (
    make_watch_event,
    reported,
    rows,
    parse_utc,
    video,
    write_table,
    write_tree,
)
from tests.compare import assert_matches_sql
from viewtide.plans import videos, viewers, viewers_sql


def test_strips_english_and_japanese_watched_markers_from_titles(spark, tables):
    expected_titles = {
        "Watched 歌🎈": "歌🎈",
        "🎈歌 を視聴しました": "🎈歌",
        "Watched A を視聴しました": "A を視聴しました",
        None: None,
    }
    history = [
        make_watch_event(n, "a", title=title, subtitle="wrong")
        for n, title in enumerate(expected_titles)
    ]
    history += [
        make_watch_event(9, "A"),
        make_watch_event(9, "a", title_url="https://video.example/post/a?v=a"),
        make_watch_event(9, "a", title_url=None),
    ]
    plays_df = viewers.watch_history_match(
        spark, tables(watch_history=history, videos=[video("a")])
    )
    assert [
        row[1:] for row in rows(plays_df, "viewer_id", "channel", "watched_title")
    ] == [("ch", title) for title in expected_titles.values()]


def test_watch_exports_are_summarized_and_used_when_history_table_is_missing(
    spark, tmp_path, out
):
    # The exports are synthetic test data.
    watch_url = "https://video.example/watch?v="
    watched_at = "2026-05-01T21:00:00+09:00"
    urls = [
        f"{watch_url}a&t=1",
        f"{watch_url}a",
        f"{watch_url}A",
        f"{watch_url}#a",
        "https://video.example/post/1",
    ]
    entries = [
        {
            "titleUrl": url,
            "title": "Watched It",
            "subtitles": 5,
            "time": watched_at,
            "more": [{}],
        }
        for url in urls
    ]
    entries.append(
        {"subtitles": [{"name": "label"}], "time": "2026-04-01T00:00:00.000001Z"}
    )
    exports = {
        "7.json": json.dumps(entries, indent=2),
        "8.json": '[{"title": "cut',
        "9.json": "[]",
    }
    write_tree(
        tmp_path / "watch_exports", exports | {"mine.json": json.dumps(entries[:1])}
    )
    write_table(tmp_path / "videos.parquet", "videos", [video("a")])

    summary_df = viewers.watch_export_import(spark, str(tmp_path), out)
    assert rows(summary_df) == [
        (
            7,
            6,
            1,
            3,
            2,
            2,
            2,
            1,
            parse_utc("2026-04-01 00:00:00.000001"),
            parse_utc("2026-05-01 12:00"),
        )
    ]
    assert reported(out, "unusable_exports") == [
        ["8.json", "cut_off", "1", "1"],
        ["mine.json", "bad_name", "1", "1"],
    ]
    plays_df = viewers.watch_history_match(spark, str(tmp_path))
    assert rows(plays_df) == [(7, parse_utc("2026-05-01 12:00"), "a", "ch", "It")] * 2


def test_unwatched_videos_can_filter_by_viewer_and_exclude_shorts(
    spark, tables, caplog
):
    catalog = [video("mine"), video("theirs"), video("short", is_short=True)]
    data_dir = tables(
        videos=catalog,
        watch_history=[
            make_watch_event(1, "mine", "2026-05-01"),
            make_watch_event(2, "theirs", "2026-06-01"),
        ],
    )
    assert rows(viewers.unwatched_videos(spark, data_dir), "video_id") == [("short",)]
    assert "from 2026-05-01T09:00:00+09:00 to 2026-06-01T09:00:00+09:00" in caplog.text
    filtered_df = viewers.unwatched_videos(
        spark, data_dir, viewer_id=1, include_shorts=False
    )
    assert rows(filtered_df, "video_id") == [("theirs",)]


def test_viewer_backlog_matches_naive_sql_join(spark, tables):
    rng = random.Random(4)
    publish_dates = [None, "2026-01-01", "2026-01-02", "2026-01-03"]
    catalog = [
        video(
            f"v{n}",
            f"ch{n % 3}",
            rng.choice(publish_dates),
            is_short=rng.choice([True, False, None]),
        )
        for n in range(12)
    ]
    history = [
        make_watch_event(viewer_id, f"v{rng.randrange(14)}")
        for viewer_id in range(40)
        for _ in range(viewer_id)
    ]
    data_dir = tables(videos=catalog, watch_history=history)
    backlog_df = viewers.viewer_backlog(spark, data_dir)
    assert_matches_sql(backlog_df, viewers_sql.VIEWER_BACKLOG, data_dir)
    assert not backlog_df.filter("next_video_id IS NULL").isEmpty()


def test_rewatched_video_is_suggested_after_cooldown(spark, tables):
    last_played_at = {
        "rested": "2026-08-02 15:00",
        "fresh": "2026-08-03 15:00",
        "gone": "2026-05-02",
    }
    history = [
        make_watch_event(1, v, ts)
        for v, last_ts in last_played_at.items()
        for ts in ("2026-05-01", last_ts)
    ] + [make_watch_event(1, "once")]
    catalog = [
        video("rested"),
        video("fresh"),
        video("once"),
        video("gone", available=False),
    ]
    data_dir = tables(videos=catalog, watch_history=history)
    suggestions_df = viewers.repeat_suggestions(spark, data_dir, today=date(2026, 9, 2))
    assert rows(suggestions_df, "video_id", "days_since") == [("rested", 30)]


def test_new_arrivals_span_month_boundary_and_exclude_today(spark, tables):
    days = ["2026-08-30", "2026-08-31", "2026-09-01", "2026-09-02"]
    data_dir = tables(videos=[video(day, published=day) for day in days])
    assert rows(
        videos.new_arrivals(spark, data_dir, today=date(2026, 9, 2)),
        "video_id",
        "bucket",
    ) == [
        ("2026-08-31", "this_week"),
        ("2026-09-01", "yesterday"),
    ]
