from tests.builders import (
    entry,
    read_exported_rows,
    page,
    make_channel_rows,
    reported,
    rows,
)
from viewtide.plans import listings

FIRST, SECOND = "2026-09-01", "2026-09-02"


def item(video_id, title=None):
    details = {"videoId": video_id, "videoPublishedAt": "2026-01-01T18:04:05Z"}
    return {"contentDetails": details, "snippet": {"title": title}}


def make_playlist_pages(channel, fetched_at, **videos_by_playlist):
    """Build API response pages for the given playlists. A playlist set to ``None`` gets a failed second page."""
    pages = [
        page(
            channel,
            "playlists",
            fetched_at,
            [
                {"id": playlist_id, "snippet": {"title": playlist_id.upper()}}
                for playlist_id in videos_by_playlist
            ],
        )
    ]
    for playlist_id, video_ids in videos_by_playlist.items():
        pages.append(
            page(
                channel,
                "playlist_items",
                fetched_at,
                [item(v) for v in ("x" if video_ids is None else video_ids)],
                playlist_id,
            )
        )
        if video_ids is None:
            pages.append(
                page(channel, "playlist_items", fetched_at, None, playlist_id, 1)
            )
    return pages


def test_video_master_is_overwritten_only_by_complete_listing(spark, tables, out):
    title = ' "Quoted", with a comma\nand a break '
    details = [
        {"id": "a", "contentDetails": {"duration": duration}}
        for duration in ("PT2M", "PT1M")
    ]
    first_batch = [
        page(
            "kept", "uploads", FIRST, [item("a", title), item("a", "listed again"), {}]
        ),
        page("kept", "details", FIRST, details),
        page("rebuilt", "uploads", FIRST, [item("old")]),
    ]
    listings.video_master_build(spark, tables(api_responses=first_batch), out)
    second_batch = [
        page("kept", "uploads", SECOND, [item("new")]),
        page("kept", "details", SECOND, None),
        page(
            "rebuilt",
            "uploads",
            SECOND,
            [{"snippet": {"title": "", "resourceId": {"videoId": "b"}}}],
        ),
    ]
    assert rows(
        listings.video_master_build(spark, tables(api_responses=second_batch), out)
    ) == [
        ("kept", "a", title, "2026-01-02T03:04:05+09:00", 60, True),
        ("rebuilt", "b", "", None, None, False),
    ]


def test_playlist_with_failed_page_is_dropped_entirely(spark, tables, out):
    pages = make_playlist_pages("ch", FIRST, good="aa", broken=None, empty="")
    result_df = listings.playlist_map_build(spark, tables(api_responses=pages), out)
    assert rows(result_df, "playlist_title", "video_id") == [("GOOD", "a")] * 2
    assert reported(out, "dropped_playlists") == [
        ["broken", "ch", "BROKEN", "HTTP 500"]
    ]


def test_playlist_maps_are_cached_unless_refreshed(spark, tables, out):
    pages = (
        make_playlist_pages("new", FIRST, p="ab")
        + make_playlist_pages("old", FIRST, p="abc")
        + make_playlist_pages("bare", FIRST)
    )
    data_dir = tables(
        channels=make_channel_rows("bare", "new", "old", "silent"),
        playlist_entries=[entry("p", "a", "Saved", "old")],
        api_responses=pages,
    )

    def run_cached_build(**options):
        return [
            row[1:3]
            for row in rows(
                listings.playlist_map_cached(spark, data_dir, out, **options)
            )
        ]

    assert run_cached_build() == [("built", 0), ("built", 2), ("saved", 1), ("none", 0)]
    assert run_cached_build() == [("saved", 0), ("saved", 2), ("saved", 1), ("none", 0)]
    assert run_cached_build(refresh=["old"]) == [
        ("saved", 0),
        ("saved", 2),
        ("built", 3),
        ("none", 0),
    ]


def test_export_includes_uploads_without_playlist(spark, tables, out):
    pages = [
        page("ch", "uploads", FIRST, [item("b"), item("a")]),
        *make_playlist_pages("ch", FIRST, q="az", p="a"),
    ]
    listings.video_playlist_export(spark, tables(api_responses=pages), out)
    header, *records = read_exported_rows(f"{out}/video_playlists", "\t")
    assert header[0] == "\N{BYTE ORDER MARK}channel"
    assert [(record[1], record[3]) for record in records] == [
        ("a", "p"),
        ("a", "q"),
        ("b", ""),
    ]
