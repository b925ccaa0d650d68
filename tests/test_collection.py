from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    SEVEN_COLUMN_HEADER,
    SIX_COLUMN_HEADER,
    make_collection_responses,
    document,
    page,
    read_tree,
    make_channel_rows,
    reported,
    rows,
)
from viewtide.functions.dates import Period
from viewtide.operators.series import add_diffs, build_daily_series
from viewtide.plans import collection
from viewtide.sources.published import read_snapshots

NIGHT = "2026-09-18 15:30"
RETRY = "2026-09-19 01:00"
NEXT_NIGHT = "2026-09-19 15:30"
COLLECTION_DATE = date(2026, 9, 18)


def test_snapshots_use_previous_date_and_missing_counters_default_to_zero(
    spark, tables, out
):
    items = [
        {"id": "b"},
        {"id": "c", "statistics": {"viewCount": "1.5", "likeCount": 3}},
        {"statistics": {}},
        None,
    ]
    pages = [
        *make_collection_responses("ch", NIGHT, a=10),
        page("ch", "statistics", NIGHT, items, number=2),
    ]
    data_dir = tables(
        channels=make_channel_rows("ch"),
        api_responses=pages * 2 + make_collection_responses("unregistered", NIGHT, z=1),
    )
    result_df = collection.daily_stats_ingest(spark, data_dir, out)
    assert rows(result_df, "view_date", "video_id", "view_count", "like_count") == [
        (COLLECTION_DATE, "a", 10, 0),
        (COLLECTION_DATE, "b", 0, 0),
        (COLLECTION_DATE, "c", None, 3),
    ]
    (content,) = read_tree(f"{out}/bucket").values()
    assert content.startswith(f"{SEVEN_COLUMN_HEADER}\n")
    assert "a,10,0,0,https://video.example/watch?v=a,20260918,ch\n" in content


def test_rerun_overwrites_only_successfully_collected_partitions(spark, tables, out):
    channels = ["retried", "failing", "emptied", "absent"]
    initial_pages = [
        p
        for channel in channels
        for p in make_collection_responses(channel, NIGHT, a=1, b=1)
    ]
    collection.daily_stats_ingest(
        spark,
        tables(channels=make_channel_rows(*channels), api_responses=initial_pages),
        out,
    )
    # The truncated response body is synthetic test data.
    truncated_page = page("failing", "statistics", RETRY, [], number=1) | {
        "body": '{"items": [{"id'
    }
    rerun_pages = [
        *make_collection_responses("retried", RETRY, a=2),
        *make_collection_responses("emptied", RETRY),
    ]
    rerun_pages += [*make_collection_responses("failing", RETRY, a=2), truncated_page]
    result_df = collection.daily_stats_ingest(
        spark,
        tables(channels=make_channel_rows(*channels), api_responses=rerun_pages),
        out,
    )
    assert rows(result_df, "channel", "view_count") == [("absent", 1)] * 2 + [
        ("failing", 1)
    ] * 2 + [("retried", 2)]
    assert [record[0] for record in reported(out, "failed_runs")] == ["failing"]


def test_incrementally_published_snapshots_produce_daily_diffs(spark, tables, out):
    pages = make_collection_responses("ch", NIGHT, a=10) + make_collection_responses(
        "ch", NEXT_NIGHT, a=25
    )
    data_dir = tables(channels=make_channel_rows("ch"), api_responses=pages)
    for day in (COLLECTION_DATE, date(2026, 9, 19)):
        assert rows(
            collection.daily_stats_ingest(spark, data_dir, out, days=Period(day, day)),
            "view_date",
        ) == [(day,)]
    diffs_df = add_diffs(build_daily_series(read_snapshots(spark, f"{out}/bucket")))
    assert rows(diffs_df, "view_diff") == [(None,), (15,)]


@pytest.mark.parametrize(
    ("dual_write", "roots"), [(True, ["flat", "primary"]), (False, ["primary"])]
)
def test_manual_collection_uses_run_date(spark, tables, out, dual_write, roots):
    data_dir = tables(
        channels=make_channel_rows("ch"),
        api_responses=make_collection_responses("ch", NIGHT, a=10, b=5),
    )
    result_df = collection.manual_collect_dual_write(
        spark, data_dir, out, dual_write=dual_write
    )
    assert rows(result_df) == [(root, "ch", date(2026, 9, 19), 2, 15) for root in roots]
    assert sorted(path.name for path in Path(out).iterdir()) == roots
    assert all(
        content.startswith(f"{SIX_COLUMN_HEADER}\n")
        for content in read_tree(out).values()
    )


def test_successful_day_requires_all_channels_but_not_catalog(spark, tables, out):
    pages = [
        *make_collection_responses("one", NIGHT, a=1),
        page("two", "channel", NIGHT, None),
        *make_collection_responses("two", RETRY, a=1, b=1),
        page("one", "channel", NEXT_NIGHT, []),
    ]
    catalogs = [document("feed", NIGHT, []), document("feed", NEXT_NIGHT, [{}])]
    data_dir = tables(
        channels=make_channel_rows("one", "two"),
        api_responses=pages,
        catalog_documents=catalogs,
    )
    assert [
        row[1:] for row in rows(collection.scheduled_run_report(spark, data_dir, out))
    ] == [
        ("one", "ok", 1, 0, 1, True, False),
        ("two", "ok", 2, 1, 2, True, False),
        ("one", "failed", 1, 1, None, False, True),
        ("two", "missing", 0, 0, None, False, True),
    ]
    assert reported(out, "failed_days") == [["2026-09-19", "2"]]
    assert reported(out, "days_without_catalog") == [["2026-09-18"]]
    with pytest.raises(collection.CollectionFailedError):
        collection.scheduled_run_report(spark, data_dir, out, strict=True)


def test_empty_registry_raises(spark, tables):
    with pytest.raises(ValueError, match="registry is empty"):
        collection.scheduled_run_report(spark, tables())


def test_channel_lookup_uses_latest_response(spark, tables):
    pages = [
        *make_collection_responses("ok", NIGHT),
        *make_collection_responses("failed", NIGHT),
        page("failed", "channel", RETRY, None, "id-failed"),
        page("not_found", "channel", NIGHT, [], "id-not_found"),
        page(
            "no_uploads",
            "channel",
            NIGHT,
            [{"snippet": {"title": "T"}}],
            "id-no_uploads",
        ),
        page("no_response", "channel", NIGHT, [], "an-old-id"),
    ]
    channels = ["failed", "no_response", "no_uploads", "not_found", "ok"]
    result_df = collection.channel_lookup(
        spark, tables(channels=make_channel_rows(*channels), api_responses=pages)
    )
    assert rows(result_df, "channel", "status") == [
        (channel, channel) for channel in channels
    ]
    assert rows(result_df.dropna(subset=["title"]), "title", "uploads_playlist_id") == [
        ("T", None),
        ("ok", "up"),
    ]
