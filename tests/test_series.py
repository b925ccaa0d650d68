import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import read_exported_rows, rows, make_snapshot, video
from viewtide.functions.dates import Period
from viewtide.operators import coverage, gains, series
from viewtide.operators.skew import BROADCAST_SETTING
from viewtide.plans import history, rankings, trends
from viewtide.session import session_setting
from viewtide.sources.tables import read_table

DAYS = ["20260129", "20260130", "20260131", "20260201", "20260202", "20260203"]
ABSENT = object()
VIEW_COUNTS = {
    "a": [100, 110, ABSENT, 140, 140, 200],
    "b": [ABSENT, 50, None, 70, 65, 65],
    "c": [ABSENT] * 5 + [0],
}


@pytest.fixture
def week(tables):
    snapshots = [
        make_snapshot(video_id, day, count)
        for video_id, counts in VIEW_COUNTS.items()
        for day, count in zip(DAYS, counts)
        if count is not ABSENT
    ]
    return tables(
        video_snapshots=snapshots,
        videos=[video("a", title="A", duration_seconds=60), video("b", title="")],
    )


def collect_video_rows(df, video_id, *columns):
    return [
        row[1:]
        for row in rows(df.filter(F.col("video_id") == video_id), "view_date", *columns)
    ]


def make_random_snapshots(seed):
    rng = random.Random(seed)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(40)]
    return [
        make_snapshot(
            f"v{rng.randrange(30)}",
            rng.choice(days).strftime(
                rng.choice(["%Y%m%d"] * 5 + ["%Y-%m-%d", "%Y%m99"])
            ),
            rng.choice([None, *range(5)]),
            rng.choice(["ch", "other", None, f"small{rng.randrange(20)}"]),
        )
        for _ in range(600)
    ]


def test_dedup_keeps_row_with_max_file_path_and_drops_null_keys(spark, tables):
    data_dir = tables(
        video_snapshots=[
            make_snapshot("a", "20260101", 9, like_count=5),
            make_snapshot(
                "a", "2026-01-01", None, None, like_count=1, file_path="ch/z_fix.csv"
            ),
            make_snapshot(
                "a", "20260101", None, like_count=None, file_path="ch/z_fix.csv"
            ),
            make_snapshot("a", "20260230", 1),
            make_snapshot("a", None, 1),
            make_snapshot("a", "20260102", 1, None, file_path="no_folder.csv"),
        ]
    )
    result_df = history.snapshot_views(spark, data_dir)
    assert rows(result_df, "channel", "view_date", "view_count", "like_count") == [
        ("ch", date(2026, 1, 1), None, 1)
    ]


def test_diffs_span_date_gaps_and_sql_views_are_registered(spark, week):
    history.snapshot_views(spark, week)
    diffs_df = spark.sql("SELECT * FROM video_statistics_with_diff")
    assert collect_video_rows(diffs_df, "a", "view_diff", "diff_days") == [
        (None, None),
        (10, 1),
        (30, 2),
        (0, 1),
        (60, 1),
    ]
    assert collect_video_rows(diffs_df, "b", "view_diff") == [
        (None,),
        (None,),
        (None,),
        (-5,),
        (0,),
    ]
    assert spark.table("video_statistics").count() == 11


def test_monthly_and_period_gains(spark, week):
    assert rows(
        trends.monthly_gains(spark, week), "video_id", "month_end", "views_gain"
    ) == [
        ("a", date(2026, 1, 31), 10),
        ("b", date(2026, 1, 31), 0),
    ]
    assert rows(
        trends.period_gains(spark, week),
        "video_id",
        "views_gained",
        "days_covered",
        "gain_share_pct",
    ) == [
        ("a", 100, 5, 50.0),
        ("b", 15, 4, 23.1),
        ("c", 0, 0, None),
    ]


def test_monthly_gains_require_view_diff_column(spark):
    with pytest.raises(ValueError, match="view_diff"):
        gains.monthly_gains(spark.range(1))


def test_surge_scores_and_acceleration(spark, week):
    scores_df = rankings.surge_scores(spark, week)
    assert rows(
        scores_df,
        "video_id",
        "gain",
        "baseline_mean",
        "baseline_median",
        "score_median",
    ) == [
        ("a", 60, 100 / 3, 30.0, 60 / 31),
        ("b", 0, 0.0, 0.0, 0.0),
    ]
    assert rows(
        rankings.daily_acceleration(spark, week), "video_id", "acceleration"
    ) == [("a", 60), ("b", 5)]


def test_channels_are_compared_only_on_common_dates(spark, tables):
    days = {
        "ch": ["20260101", "20260103", "20260104"],
        "late": ["20260101", "20260102", "20260103"],
    }
    data_dir = tables(
        video_snapshots=[
            make_snapshot(name, day, int(day[-1]), name)
            for name in days
            for day in days[name]
        ]
    )
    assert rows(rankings.daily_diff(spark, data_dir), "gain") == [(2,), (2,)]
    assert rankings.latest_common_snapshots(spark, data_dir, days=3).isEmpty()
    assert rankings.daily_acceleration(spark, data_dir).isEmpty()
    assert {
        row.board for row in rankings.daily_ranking_report(spark, data_dir).collect()
    } == {
        "surge_mean",
        "surge_median",
    }


def test_video_type_leaderboards_use_only_top_gains_per_channel(spark, tables):
    ids = [f"v{n}" for n in range(6)]
    data_dir = tables(
        video_snapshots=[
            make_snapshot(v, day, n * step)
            for n, v in enumerate(ids)
            for step, day in enumerate(DAYS[:2])
        ],
        videos=[
            video(v, duration_seconds=seconds)
            for v, seconds in zip(ids, [30, 30, 90, 90, 90, None])
        ],
    )
    leaderboards_df = rankings.daily_ranking_report(spark, data_dir, size=1).filter(
        "board IN ('shorts', 'long_form')"
    )
    assert rows(leaderboards_df, "board", "video_id") == [("long_form", "v4")]


def test_recent_gains(spark, week):
    recent_df = trends.recent_gains(spark, week)
    assert collect_video_rows(
        recent_df, "a", "view_diff", "diff_delta", "diff_delta_pct", "direction"
    ) == [
        (30, None, None, "unknown"),
        (0, -30, -100.0, "down"),
        (60, 60, None, "unknown"),
    ]
    assert collect_video_rows(recent_df, "b", "diff_delta", "diff_delta_pct")[-1] == (
        5,
        -100.0,
    )


def test_interpolation_fills_gaps_forward_fills_and_keeps_leading_nulls(spark, tables):
    counts = {"01": 0, "02": 10, "05": 50, "07": None}
    data_dir = tables(
        video_snapshots=[
            make_snapshot("a", f"202601{day}", count) for day, count in counts.items()
        ]
    )
    filled_rows = collect_video_rows(
        trends.interpolated_daily_views(spark, data_dir),
        "a",
        "daily_views",
        "data_type",
    )
    assert [views for views, _ in filled_rows] == [None, 10, 20, 30, 40, 40, 40]
    assert [data_type[0] for _, data_type in filled_rows] == list("eaeeaee")
    date_range_df = trends.interpolated_daily_views(
        spark, data_dir, zoom=Period.parse("2026-01-03..2026-01-04")
    )
    assert rows(date_range_df, "daily_views") == [(20,), (30,)]


def test_milestone_is_recorded_only_on_first_upward_crossing(spark, tables):
    counts = [15, 90, None, 1000, 99, 1001]
    data_dir = tables(
        video_snapshots=[
            make_snapshot("a", day, count) for day, count in zip(DAYS, counts)
        ]
    )
    milestones_df = trends.view_milestones(
        spark, data_dir, milestones=[10, 100, 1000, 5000]
    )
    assert rows(milestones_df, "milestone", "reached_on", "last_below") == [
        (milestone, date(2026, 2, 1), date(2026, 1, 30)) for milestone in (100, 1000)
    ]


def test_period_slice_preserves_diff_of_first_row(spark, week):
    slice_df = trends.period_slice(
        spark,
        week,
        period=Period.parse("2026-02-01..2026-02-02"),
        channel="ch",
        video_id="a",
    )
    assert rows(slice_df, "title", "view_diff") == [("A", 0), ("A", 30)]
    assert set(rows(trends.period_slice(spark, week), "title")) == {
        ("A",),
        ("",),
        ("Unknown",),
    }


def test_trends_are_exported_in_date_order(spark, week, out):
    trends.video_trends(spark, week, out, video_id="a", target_views=150)
    header, *records = read_exported_rows(f"{out}/video_trends")
    assert header[-1] == "views_to_target"
    assert [record[-1] for record in records] == ["50", "40", "10", "10", "-50"]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_recent_diffs_match_full_history_diffs(spark, tables, broadcast_bytes):
    snapshots_df = read_table(
        spark, tables(video_snapshots=make_random_snapshots(1)), "video_snapshots"
    )
    first_day = date(2026, 2, 1)
    full_df = series.add_diffs(
        series.dedup_snapshots(series.normalize_snapshots(snapshots_df))
    )
    recent_df = series.diffs_within(snapshots_df, Period(first_day, date.max))
    assert rows(recent_df) == rows(full_df.filter(F.col("view_date") >= first_day))

    channel_start = F.when(F.col("channel") == "ch", date(2026, 1, 10)).otherwise(
        first_day
    )
    starts_df = full_df.select(
        "channel",
        channel_start.alias("first_day"),
        F.lit(date(2026, 3, 1)).alias("latest_date"),
    )
    with session_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        per_channel_df = series.diffs_since_channel_start(
            snapshots_df, starts_df.distinct()
        )
    assert rows(per_channel_df, *full_df.columns) == rows(
        full_df.filter(F.col("view_date") >= channel_start)
    )


def test_hot_key_is_detected_and_does_not_change_dedup_result(spark, tables):
    duplicates = [make_snapshot("v1", "20260105", n % 1000) for n in range(40_000)]
    df = read_table(
        spark,
        tables(video_snapshots=make_random_snapshots(2) + duplicates),
        "video_snapshots",
    )
    assert series.find_hot_videos(df) == ["v1"]
    assert rows(series.build_daily_series(df)) == rows(
        series.dedup_snapshots(series.normalize_snapshots(df))
    )


@pytest.mark.parametrize(
    ("period", "expected"),
    [(None, ["v1"]), (Period.parse("2026-01-06..2026-01-31"), [])],
)
def test_single_scan_returns_all_channel_days_and_hot_videos_in_period(
    spark, tables, period, expected
):
    duplicates = [make_snapshot("v1", "20260105", n % 1000) for n in range(40_000)]
    unique_rows = [
        make_snapshot(f"w{n}", "2026-01-07", n, f"channel{n}") for n in range(2000)
    ]
    malformed_rows = [
        make_snapshot("x", "junk", 1),
        make_snapshot("x", None, 1),
        make_snapshot(None, "20250101", 1, None),
    ]
    snapshots_df = read_table(
        spark,
        tables(video_snapshots=duplicates + unique_rows + malformed_rows),
        "video_snapshots",
    )
    channel_days_df, hot_video_ids = series.get_days_and_hot_videos(
        snapshots_df, period
    )
    assert hot_video_ids == expected
    assert rows(channel_days_df) == rows(coverage.get_channel_days(snapshots_df))
