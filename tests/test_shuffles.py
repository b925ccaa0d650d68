"""Tests for shuffle volume, and that shuffle optimizations leave results unchanged. All test data is synthetic."""

import uuid
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pytest

from tests.builders import rows, make_snapshot, write_tree
from tests.compare import assert_matches_sql
from viewtide.operators import coverage, series
from viewtide.operators.history import roll_up_to_months
from viewtide.operators.sizing import ROWS_PER_TASK_CONF_KEY
from viewtide.plans import history, history_sql, rankings, rankings_sql
from viewtide.session import session_setting
from viewtide.sources.tables import read_table


def get_stage_metrics(spark, job, *args):
    """Run a job, collect its result and return the Spark metrics for each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert rows(job(spark, *args))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, job, *args):
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job, *args)
    )


def make_daily_snapshots(n_videos, day_offsets):
    start = date(2026, 1, 1)
    return [
        make_snapshot(f"v{n}", f"{start + timedelta(day):%Y%m%d}", n * day)
        for day in day_offsets
        for n in range(n_videos)
    ]


def test_initial_retention_run_shuffles_only_series_and_stored_rows(spark, tables):
    data_dir = tables(video_snapshots=make_daily_snapshots(50, range(120)))
    n_stored = 50 * (30 + 3)
    with session_setting(spark, ROWS_PER_TASK_CONF_KEY, "2000"):
        assert count_shuffled_rows(
            spark, history.snapshot_retention, data_dir
        ) < 1.1 * (50 * 120 + n_stored)


def test_monthly_rollup_merge_shuffles_once(spark, tables, out):
    history.snapshot_retention(
        spark, tables(video_snapshots=make_daily_snapshots(3, range(40))), out
    )
    rollup_df = roll_up_to_months(
        spark.read.parquet(f"{out}/monthly"), spark.read.parquet(f"{out}/detail")
    )
    assert (
        rollup_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )


@pytest.mark.parametrize("rows_per_task", ["200", "500000"])
def test_initial_retention_result_matches_stored_data_for_edge_cases(
    spark, tables, out, rows_per_task
):
    edge_case_rows = [
        *[make_snapshot("v1", "20260110", 7)] * 2,
        make_snapshot("v1", "20260112", None, file_path="ch/z.csv"),
        make_snapshot("v1", "20260225", 5, file_path=None),
        make_snapshot("v2", "2026-01-31", 900, channel=None),
        make_snapshot("v2", "20260115", 1, channel="other"),
        make_snapshot("v3", None, 1),
        make_snapshot("v3", "soon", 1),
        make_snapshot("blank", "20260105", None),
        *(
            make_snapshot(None, day, views)
            for day, views in [("20260105", 3), ("20260106", 8), ("20260301", 20)]
        ),
    ]
    data_dir = tables(
        video_snapshots=make_daily_snapshots(20, range(70)) + edge_case_rows
    )
    with session_setting(spark, ROWS_PER_TASK_CONF_KEY, rows_per_task):
        initial_df = history.snapshot_retention(spark, data_dir, out)
        stored_df = history.snapshot_retention(spark, tables(), out)
    assert initial_df.dtypes == stored_df.dtypes
    assert rows(initial_df) == rows(stored_df)
    assert_matches_sql(initial_df, history_sql.SNAPSHOT_RETENTION, data_dir)


def test_retention_returns_no_rows_for_empty_input(spark, tables):
    assert rows(history.snapshot_retention(spark, tables())) == []


def write_comment_export(data_dir, records):
    content = "".join(
        ",".join(record) + "\n"
        for record in [("Channel ID", "Video ID", "Comment Text"), *records]
    )
    return write_tree(Path(data_dir), {"comment_exports/comments.csv": content})


def test_daily_ranking_shuffles_history_and_channel_days_once_each(spark, tables):
    days = [f"{date(2026, 1, 1) + timedelta(n):%Y%m%d}" for n in range(100)]
    snapshots = [
        make_snapshot(f"v{c}", day, n, f"ch{c}")
        for c in range(50)
        for n, day in enumerate(days)
    ]
    assert count_shuffled_rows(
        spark, rankings.daily_ranking_report, tables(video_snapshots=snapshots)
    ) < 2.2 * len(snapshots)


def test_common_dates_ignore_duplicates_and_null_channels(spark):
    day1, day2, day3 = (date(2026, 1, n) for n in (1, 2, 3))
    records = [
        ("a", day1),
        ("a", day2),
        ("a", day2),
        ("a", day3),
        ("b", day1),
        ("b", day3),
        (None, day2),
    ]
    channel_days_df = spark.createDataFrame(records, "channel string, view_date date")
    assert coverage.get_common_dates(channel_days_df) == [day3, day1]
    assert coverage.get_common_dates(channel_days_df.limit(0)) == []


def test_daily_ranking_does_not_shuffle_paths_derivable_from_channel_and_date(
    spark, tables
):
    def get_max_shuffle_bytes(snapshots):
        stages = get_stage_metrics(
            spark, rankings.daily_ranking_report, tables(video_snapshots=snapshots)
        )
        return max(stage.shuffleWriteBytes() for stage in stages)

    standard_path_rows = make_daily_snapshots(20, range(200))
    custom_path_rows = [
        row | {"file_path": row["file_path"].upper()} for row in standard_path_rows
    ]
    assert get_max_shuffle_bytes(standard_path_rows) < 0.9 * get_max_shuffle_bytes(
        custom_path_rows
    )


def test_shortened_paths_preserve_dedup_precedence(spark, tables):
    base = make_snapshot("v", "20260102", 0)["file_path"]
    variants = [
        base,
        f"{base}/",
        f"{base}.1",
        base[:-1],
        base.replace(".", "_fix."),
        base.replace("02.", "01."),
    ]
    paths = [None, "", "1", "a/b.csv", "ch/", "歌/1.csv", *variants]
    snapshots = [
        make_snapshot("v", None, 1),
        make_snapshot("v", "2026-0102", 1),
        make_snapshot(None, "20260102", 1),
    ]
    for n, (path_a, path_b, channel) in enumerate(product(paths, paths, ["ch", None])):
        snapshots += [
            make_snapshot(f"v{n}", "20260101", 0),
            make_snapshot(f"v{n}", "20260102", n if n % 5 else None, file_path=path_a),
            make_snapshot(f"v{n}", "2026-01-02", n + 1000, channel, file_path=path_b),
        ]
    input_df = read_table(spark, tables(video_snapshots=snapshots), "video_snapshots")
    assert rows(series.build_daily_series(series.shorten_paths(input_df))) == rows(
        series.build_daily_series(input_df)
    )

    data_dir = tables(video_snapshots=[row for row in snapshots if row["channel"]])
    assert assert_matches_sql(
        rankings.surge_scores(spark, data_dir), rankings_sql.SURGE_SCORES, data_dir
    )
