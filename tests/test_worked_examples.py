"""Report tests with hand-computed expected results, covering ties, nulls and boundary conditions."""

from datetime import date

import pytest

from tests.builders import (
    SIX_COLUMN_HEADER,
    make_comment,
    entry,
    make_file_name,
    page,
    make_watch_event,
    make_channel_rows,
    rows,
    make_snapshot,
    stored,
    make_unrecognized_file,
    parse_utc,
    video,
)
from viewtide.functions.dates import Period
from viewtide.plans import (
    anniversary,
    archive,
    collection,
    listings,
    rankings,
    trends,
    videos,
    viewers,
)

UNCLASSIFIED = "未分類"


def make_video_history(video_id, channel="ch", **views_by_day):
    """Build snapshot rows from view counts keyed by day, e.g. ``d20260101=5``."""
    return [
        make_snapshot(video_id, day[1:], count, channel)
        for day, count in views_by_day.items()
    ]


def test_view_trend_report(spark, tables):
    snapshots = [
        *make_video_history(
            "a",
            d20241231=0,
            d20260110=100,
            d20260131=130,
            d20260208=140,
            d20260209=145,
            d20260210=165,
        ),
        *make_video_history(
            "b", d20251231=10, d20260101=40, d20260207=50, d20260210=51
        ),
        *make_video_history("c", d20260208=0, d20260209=9, d20260210=10),
        make_snapshot("d", "20260104", None, like_count=1, comment_count=9),
        make_snapshot("d", "20260105", None, like_count=4, comment_count=7),
        *make_video_history("e", "behind", d20251130=1, d20251231=3, d20260101=4),
    ]
    data_dir = tables(
        video_snapshots=snapshots, videos=[video("a", title="A"), video("b")]
    )
    assert rows(
        rankings.view_trend_report(spark, data_dir),
        "channel",
        "board",
        "rank_no",
        "title",
        "score",
    ) == [
        ("behind", "comments", 1, "e", 0),
        ("behind", "likes", 1, "e", 0),
        ("behind", "momentum", 1, "e", -1),
        ("behind", "views", 1, "e", 2),
        *[("ch", "comments", *row) for row in [(1, "A", 0), (2, "b", 0), (3, "d", -2)]],
        *[("ch", "likes", *row) for row in [(1, "d", 3), (2, "A", 0), (3, "b", 0)]],
        *[
            ("ch", "momentum", *row)
            for row in [(1, "A", 15), (2, "c", -8), (3, "b", None)]
        ],
        *[("ch", "views", *row) for row in [(1, "A", 30), (2, "b", 30), (3, "d", 0)]],
    ]


@pytest.fixture
def first_year(tables):
    """Create songs with view gains of 4, 3, 3 and 0, a talk video with the same total gain, and unclassified videos."""
    cohort = {
        "s1": ("Song one", 3),
        "s2": (None, 3),
        "s3": ("SONG three", 4),
        "s4": ("song four", 0),
        "t1": ("A song in the talk list", 10),
        "u1": ("Other", 70),
        "u2": ("A song in another list", 70),
    }
    catalog = [
        video(v, title=title, published="2022-08-11 15:00")
        for v, (title, _) in cohort.items()
    ]
    catalog += [
        video("early", published="2022-08-11 14:59"),
        video("late", published="2023-08-11 15:00"),
    ]
    catalog += [
        video("flat", "quiet", "2023-08-11 14:59"),
        video("unseen", published="2023-01-01"),
    ]
    gains = {v: gain for v, (_, gain) in cohort.items()} | {"early": 5, "late": 5}
    snapshots = [
        row
        for v, n in gains.items()
        for row in make_video_history(
            v, d20260101=9996, d20260811=9996 + n, d20260812=0
        )
    ]
    return tables(
        videos=catalog,
        video_snapshots=[
            *snapshots,
            *make_video_history("flat", "quiet", d20260101=7),
            *make_video_history("unseen", d20260101=None),
        ],
        playlist_entries=[
            entry("p", "s2", "Songs"),
            entry("q", "t1", "Talk"),
            entry("r", "u2", "Misc"),
        ],
        genre_rules=[
            {"rule_no": n, "genre": genre, "patterns": [genre]}
            for n, genre in enumerate(["talk", "song"])
        ],
    )


def test_genre_summary(spark, first_year):
    assert rows(anniversary.genre_summary(spark, first_year)) == [
        ("ch", "song", 4, 10, 2, 4, 6.2, ("SONG three", "Song one", "s2")),
        ("ch", "talk", 1, 10, 10, 10, 6.2, ("A song in the talk list",)),
        ("ch", UNCLASSIFIED, 2, 140, 70, 70, 87.5, ("Other", "A song in another list")),
        ("quiet", UNCLASSIFIED, 1, 0, 0, 0, None, ("flat",)),
    ]


def test_genre_top_five(spark, first_year):
    top_videos_df = anniversary.genre_top_five(spark, first_year, size=2).filter(
        "channel = 'ch'"
    )
    assert rows(
        top_videos_df,
        "genre_no",
        "genre",
        "rank_no",
        "genre_videos",
        "video_id",
        "views_gained",
    ) == [
        (1, UNCLASSIFIED, 1, 2, "u1", 70),
        (1, UNCLASSIFIED, 2, 2, "u2", 70),
        (2, "song", 1, 4, "s3", 4),
        (2, "song", 2, 4, "s1", 3),
        (3, "talk", 1, 1, "t1", 10),
    ]


def test_unclassified_videos(spark, first_year):
    assert rows(anniversary.unclassified_videos(spark, first_year)) == [
        ("ch", 1, "u1", "Other", "", 70, 2, 7),
        ("ch", 2, "u2", "A song in another list", "Misc", 70, 2, 7),
        ("quiet", 1, "flat", None, "", 0, 1, 1),
    ]


def test_rediscovered_videos(spark, first_year):
    top_videos_df = anniversary.rediscovered_videos(spark, first_year)
    assert rows(
        top_videos_df,
        "rank_no",
        "video_id",
        "published_date",
        "views_at_end",
        "gain_share_pct",
    ) == [
        (1, "u1", date(2022, 8, 12), 10_066, 0.7),
        (2, "u2", date(2022, 8, 12), 10_066, 0.7),
        (3, "t1", date(2022, 8, 12), 10_006, 0.1),
        (4, "s3", date(2022, 8, 12), 10_000, 0.0),
    ]


@pytest.fixture
def uploads(tables):
    catalog = [
        video("a", published="2025-12-31 14:59", duration_seconds=60),
        video("b", published="2025-12-31 15:00", duration_seconds=61, is_short=True),
        video("c", published="2026-01-01 03:00", available=False),
        video("d", published="2026-03-01", duration_seconds=0),
        video("e", "undated"),
    ]
    return tables(videos=catalog)


def test_upload_activity_report(spark, uploads):
    assert rows(videos.upload_activity_report(spark, uploads)) == [
        ("ch", "month", "2025-12", 1, 1, 0),
        ("ch", "month", "2026-01", 2, 0, 2),
        ("ch", "month", "2026-03", 1, 1, 0),
        ("ch", "year", "2025", 1, 1, 0),
        ("ch", "year", "2026", 3, 1, 2),
    ]


def test_upload_calendar(spark, uploads):
    expected_days = [
        (1, 3, 1, 2),
        (2, 4, 1, 0),
        (3, 5, 1, 0),
        (4, 6, 1, 0),
        (5, 0, 2, 0),
    ]
    assert rows(
        videos.upload_calendar(
            spark, uploads, period=Period.parse("2026-01-01..2026-01-05")
        )
    ) == [
        *[
            ("ch", date(2026, 1, day), weekday, week, count)
            for day, weekday, week, count in expected_days
        ],
        *[
            ("undated", date(2026, 1, day), weekday, week, 0)
            for day, weekday, week, _ in expected_days
        ],
    ]


def test_viewer_top_nine(spark, tables):
    history = [
        make_watch_event(1, "c", "2026-03-31 15:00"),
        make_watch_event(1, "c", "2026-07-10 14:59"),
        make_watch_event(1, "b"),
        make_watch_event(1, "B"),
    ]
    history += [
        make_watch_event(1, "b", "2026-03-31 14:59"),
        make_watch_event(1, "b", "2026-07-10 15:00"),
        *[make_watch_event(2, "b"), make_watch_event(2, "gone")] * 3,
    ]
    data_dir = tables(
        watch_history=history,
        videos=[video("b"), video("B"), video("c", "other", title="C")],
    )
    assert rows(viewers.viewer_top_nine(spark, data_dir, size=2)) == [
        (1, 1, "c", "other", "C", 2),
        (1, 2, "B", "ch", None, 1),
        (2, 1, "b", "ch", None, 3),
    ]


def test_period_totals(spark, tables):
    snapshots = make_video_history("a", d20251228=1, d20251231=5, d20260101=7)
    snapshots.append(make_snapshot("b", "20260101", None, "x", like_count=3))
    totals_df = trends.period_totals(spark, tables(video_snapshots=snapshots)).filter(
        "channel <> 'ch'"
    )
    assert rows(totals_df) == [
        ("(all)", "day", date(2025, 12, 28), 1, 1, 0, 0, 0),
        ("(all)", "day", date(2025, 12, 31), 1, 5, 0, 0, 4),
        ("(all)", "day", date(2026, 1, 1), 2, 7, 3, 0, 2),
        ("(all)", "month", date(2025, 12, 1), 2, 6, 0, 0, 4),
        ("(all)", "month", date(2026, 1, 1), 2, 7, 3, 0, 2),
        ("(all)", "week", date(2025, 12, 22), 1, 1, 0, 0, 0),
        ("(all)", "week", date(2025, 12, 29), 3, 12, 3, 0, 6),
        ("x", "day", date(2026, 1, 1), 1, 0, 3, 0, 0),
        ("x", "month", date(2026, 1, 1), 1, 0, 3, 0, 0),
        ("x", "week", date(2025, 12, 29), 1, 0, 3, 0, 0),
    ]


def test_diff_anomalies(spark, tables):
    snapshots = make_video_history(
        "a", d20260101=9, d20260103=9, d20260104=8, d20260107=None, d20260108=1
    )
    assert rows(trends.diff_anomalies(spark, tables(video_snapshots=snapshots))) == [
        ("ch", "a", date(2026, 1, 4), 8, -1, 1),
        ("ch", "a", date(2026, 1, 7), None, None, 3),
    ]


def test_channel_freshness(spark, tables):
    snapshots = [
        *make_video_history("a", d20260101=1, d20260105=None) * 2,
        *make_video_history("b", "slow", d20260102=1, djunk=1),
    ]
    catalog = [
        video("a", is_short=True),
        video("z", duration_seconds=5),
        video("c", "listed", is_short=False),
    ]
    data_dir = tables(
        video_snapshots=snapshots,
        videos=catalog,
        channels=make_channel_rows("ch", "new"),
    )
    assert rows(trends.channel_freshness(spark, data_dir)) == [
        ("ch", 2, date(2026, 1, 5), 0, 2, 1),
        ("listed", 0, None, None, 1, 0),
        ("new", 0, None, None, 0, 0),
        ("slow", 1, date(2026, 1, 2), 3, 0, 0),
    ]


def test_labelled_video_cards(spark, tables):
    snapshots = [
        *make_video_history("a", d20260101=6, d20260109=1210),
        *make_video_history("b", d20260101=7, d20260102=0),
    ]
    catalog = [
        video(
            "a",
            title="🎈" * 56,
            published="2025-12-31 15:00",
            duration_seconds=60,
            thumbnail="own.jpg",
        ),
        video("b", title="", duration_seconds=61),
    ]
    data_dir = tables(
        video_snapshots=snapshots + make_video_history("", d20260101=1), videos=catalog
    )
    watch_url = "https://video.example/watch?v="
    thumbnail_url = "https://img.example/vi/b/hqdefault.jpg"
    assert [
        row[1:] for row in rows(rankings.labelled_video_cards(spark, data_dir))
    ] == [
        ("", date(2026, 1, 1), "", None, "Unknown", watch_url, None, "N/A"),
        (
            "a",
            date(2026, 1, 9),
            "🎈" * 55,
            date(2026, 1, 1),
            "Shorts",
            f"{watch_url}a",
            "own.jpg",
            "+1,204",
        ),
        (
            "b",
            date(2026, 1, 2),
            "b",
            None,
            "Long-form",
            f"{watch_url}b",
            thumbnail_url,
            "-7",
        ),
    ]


@pytest.fixture
def store(tables):
    files = [
        stored("primary", "20260106", None, "a_b"),
        stored("flat", "20260106", "x" * 256, "a_b"),
        stored("flat", "20260106", "x" * 768),
        stored("flat", "20259999", ""),
        stored("primary", "20241231", "x"),
        stored("bucket", "20260106", "x"),
        make_unrecognized_file(
            f"primary/other/{make_file_name('ch', '20260106')}", "x"
        ),
    ]
    return tables(snapshot_files=files, channels=make_channel_rows("a_b", "ch"))


def test_snapshot_manifest(spark, store):
    assert rows(archive.snapshot_manifest(spark, store)) == [
        (
            "a_b",
            "20260106",
            "primary",
            "primary/a_b/a_b_video_statistics_20260106.csv",
            0,
            True,
        ),
        ("ch", "20259999", "flat", "flat/ch_video_statistics_20259999.csv", 0, False),
        ("ch", "20260106", "flat", "flat/ch_video_statistics_20260106.csv", 768, False),
    ]


def test_arrival_check(spark, store, caplog):
    assert rows(collection.arrival_check(spark, store)) == [
        ("a_b", "flat", "flat/a_b_video_statistics_20260106.csv", True, 0.2),
        ("a_b", "primary", "primary/a_b/a_b_video_statistics_20260106.csv", True, 0.0),
        ("ch", "flat", "flat/ch_video_statistics_20260106.csv", True, 0.8),
        ("ch", "primary", "primary/ch/ch_video_statistics_20260106.csv", False, None),
    ]
    assert "no day was given, so the job runs as of 2026-01-06" in caplog.text


def test_alignment_plan(spark, tables):
    contents = [
        SIX_COLUMN_HEADER,
        " viewCount ,videoId,likecount,extra\r\n",
        "\nvideoId",
        "",
        None,
    ]
    data_dir = tables(
        snapshot_files=[
            stored("primary", f"2026010{n}", text) for n, text in enumerate(contents, 1)
        ]
    )
    assert [row[1:] for row in rows(archive.alignment_plan(spark, data_dir))] == [
        ("commentCount", 3, 2, "blank"),
        ("likeCount", 3, 2, "blank"),
        ("videoId", 3, 1, "blank"),
        ("videoURL", 3, 2, "from_video_id"),
        ("viewCount", 3, 1, "blank"),
        ("view_date", 3, 2, "from_file_name"),
    ]


def test_problem_summary(spark, tables):
    # The malformed file is synthetic test data.
    malformed_csv = f'{SIX_COLUMN_HEADER}\nx,8,,0,,20260307\ny,"4,096",0,0,,20260306\n\nz,-1,0,0,,20260307,more\n\n'
    files = [
        stored("primary", "20260307", malformed_csv),
        stored("primary", "20260308", "videoId\nunchecked,1"),
    ]
    assert [
        row[1:]
        for row in rows(archive.problem_summary(spark, tables(snapshot_files=files)))
    ] == [
        ("viewCount", 2, 3, "4,096"),
        ("view_date", 2, 3, "20260306"),
        ("width", 2, 4, "0"),
    ]


def test_playlist_listing(spark, tables):
    first_playlist = {
        "id": "p",
        "snippet": {"title": "First", "description": "two\nlines"},
        "contentDetails": {"itemCount": 7},
    }
    pages = [
        page("ch", "playlists", "2026-09-01", [{"id": "outdated"}]),
        page(
            "ch",
            "playlists",
            "2026-09-02",
            [{"id": "p", "snippet": {"title": "Again"}}, {"id": "q"}, {}],
            number=5,
        ),
        page("ch", "playlists", "2026-09-02", [first_playlist]),
        page("ch", "playlists", "2026-09-03", [{"id": "incomplete"}]),
        page("ch", "playlists", "2026-09-03", None, number=1),
    ]
    assert rows(listings.playlist_listing(spark, tables(api_responses=pages * 2))) == [
        ("ch", "p", "First", "two\nlines", 7),
        ("ch", "q", None, "", None),
    ]


def test_playlist_sizes(spark, tables):
    entry_args = [("p", "a", "Live")] * 2 + [
        ("q", "b", "Live"),
        ("r", "a", "live "),
        ("s", "a", ""),
        ("t", "a"),
    ]
    data_dir = tables(
        playlist_entries=[
            *(entry(*args) for args in entry_args),
            entry("u", "a", "Live", "other"),
        ]
    )
    assert rows(listings.playlist_sizes(spark, data_dir)) == [
        ("ch", "Live", 3, 2, 2),
        ("ch", "live ", 1, 1, 2),
        ("other", "Live", 1, 1, 1),
    ]


def test_video_details_lookup(spark, tables):
    def make_item(video_id, duration, **snippet):
        return {
            "id": video_id,
            "snippet": snippet,
            "contentDetails": {"duration": duration},
        }

    pages = [
        page(
            "ch",
            "details",
            "2026-09-01",
            [
                make_item("a", "PT9S", title="Old"),
                make_item("b", "P1DT2H"),
                make_item("", "PT1S"),
            ],
        ),
        page(
            "ch",
            "details",
            "2026-09-02",
            [make_item("c", "PT61S"), make_item("c", "PT1M", publishedAt="2026-01-01")],
        ),
        page("ch", "details", "2026-09-02", [make_item("a", "")], number=1),
        page("ch", "details", "2026-09-02", None, number=2),
    ]
    assert rows(listings.video_details_lookup(spark, tables(api_responses=pages))) == [
        ("a", None, None, None, "Unknown"),
        ("b", None, None, 7200, "Long-form"),
        ("c", None, parse_utc("2026-01-01"), 60, "Shorts"),
    ]


@pytest.fixture
def wordy(tables):
    terms = [
        ("compound", "so good", None),
        ("synonym", "gud", "so good"),
        ("stop", "the", None),
    ]
    columns = ["kind", "term", "replacement"]
    vocabulary = [
        dict(zip(columns, term), entry_no=n, preset="default")
        for n, term in enumerate(terms)
    ]
    comments = [
        make_comment("a", "so good, the song, a song"),
        make_comment("b", "gud"),
        make_comment("b", None),
        make_comment("gone", "song"),
    ]
    return tables(
        vocabulary=vocabulary,
        video_comments=comments,
        videos=[video("a"), video("b", "small")],
    )
