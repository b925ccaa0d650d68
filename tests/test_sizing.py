"""Tests that task count, not task size, grows with row count and results are unchanged. All test data is synthetic."""

import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_comment,
    rows,
    make_snapshot,
    video,
    write_table,
    write_tree,
)
from viewtide.operators import series
from viewtide.operators.sizing import ROWS_PER_TASK_CONF_KEY
from viewtide.plans import history, rankings, trends
from viewtide.session import session_setting
from viewtide.sources.exports import COMMENT_HEADER, REQUIRED_COMMENT_HEADER
from viewtide.sources.tables import (
    COMMENT_EXPORTS,
    read_history,
    read_table,
    table_path,
)
from viewtide.streaming.latest_gains import stream_latest_gains

ROWS_PER_TASK = 1000
FIRST_DAY = date(2026, 6, 20)


def make_sparse_snapshots(n_videos, n_days=70):
    """Build six snapshots per week for each video, including decreasing and null view counts."""
    return [
        make_snapshot(
            f"v{n}",
            str(FIRST_DAY + timedelta(day)),
            (n * day - 300 * (day % 9 == 0)) or None,
            f"c{n % 3}",
        )
        for n in range(n_videos)
        for day in range(n_days)
        if (n + day) % 7
    ]


@pytest.fixture
def histories(tables):
    return tables(video_snapshots=make_sparse_snapshots(200))


def assert_stages_sized_by_rows(spark, job, data_dir, stages=1):
    """Assert that a rows-per-task limit keeps the result and runs at least ``stages`` stages with 8+ tasks (default: 4)."""
    expected = rows(job(spark, data_dir))
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_setting(spark, ROWS_PER_TASK_CONF_KEY, str(ROWS_PER_TASK)):
            assert rows(job(spark, data_dir)) == expected != []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stages = [
        stage
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]
    assert sum(stage.numTasks >= 8 for stage in executed_stages) >= stages


@pytest.mark.parametrize("n_videos", [200, 800])
def test_sort_partition_size_stays_bounded_as_history_grows(spark, tables, n_videos):
    snapshots_df = read_table(
        spark,
        tables(video_snapshots=make_sparse_snapshots(n_videos)),
        "video_snapshots",
    )
    with session_setting(spark, ROWS_PER_TASK_CONF_KEY, str(ROWS_PER_TASK)):
        sizes = [
            size
            for _, size in rows(
                series.build_daily_series(snapshots_df)
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert sum(sizes) == 60 * n_videos
    assert max(sizes) <= 2 * ROWS_PER_TASK


def test_daily_leaders_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, rankings.daily_leaders, histories)


def test_gain_quantiles_tasks_scale_with_row_count(spark, tables):
    """Each month's data fits within the quantile sketch's capacity, so the results are exact."""
    assert_stages_sized_by_rows(
        spark,
        trends.approx_gain_quantiles,
        tables(video_snapshots=make_sparse_snapshots(40, n_days=350)),
    )


def test_anomaly_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, trends.diff_anomalies, histories)


def test_interpolation_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, trends.interpolated_daily_views, histories)


def test_milestone_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, trends.view_milestones, histories)


def test_retention_series_month_and_period_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, history.snapshot_retention, histories, stages=8)


def test_surge_scores_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, rankings.surge_scores, histories)


@pytest.fixture
def discussions(tables):
    """Write 2,000 comments as both a table and a CSV export."""
    comments = [
        make_comment(
            f"v{n % 30}",
            f"topic{n % 3} word{n % 41} great",
            f"c{n}",
            author=f"a{n % 7}",
        )
        for n in range(2000)
    ]
    data_dir = tables(
        video_comments=comments,
        videos=[video(f"v{n}", f"ch{n % 3}") for n in range(30)],
    )
    records = [
        [row[COMMENT_HEADER[name]] for name in REQUIRED_COMMENT_HEADER]
        for row in comments
    ]
    content = "".join(
        ",".join(record) + "\n" for record in [REQUIRED_COMMENT_HEADER, *records]
    )
    return write_tree(Path(data_dir), {f"{COMMENT_EXPORTS}/comments.csv": content})


def test_monthly_gains_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, trends.monthly_gains, histories)


def test_recent_gains_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, trends.recent_gains, histories)


def test_trend_report_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, rankings.view_trend_report, histories)


def test_streaming_gains_merge_tasks_scale_with_row_count(spark, tables, tmp_path):
    def run_stream(spark, data_dir):
        return stream_latest_gains(spark, data_dir, str(tmp_path / uuid.uuid4().hex))

    snapshots = [
        make_snapshot(f"v{n}", f"2026010{day}", n * day)
        for n in range(5000)
        for day in (1, 2)
    ]
    assert_stages_sized_by_rows(spark, run_stream, tables(video_snapshots=snapshots))


def test_snapshot_views_tasks_scale_with_row_count(spark, histories):
    assert_stages_sized_by_rows(spark, history.snapshot_views, histories)


def write_snapshot_parts(folder, snapshots, n_files=24):
    """Write a data folder with snapshots split across part files, which Spark reads with one task per core by default."""
    for part in range(n_files):
        write_table(
            folder / f"video_snapshots.parquet/{part}.parquet",
            "video_snapshots",
            snapshots[part::n_files],
        )
    write_table(folder / "videos.parquet", "videos", [video("v1", "c1")])
    return str(folder)


@pytest.fixture
def history_parts(tmp_path):
    return write_snapshot_parts(tmp_path, make_sparse_snapshots(200))


def assert_scans_sized_by_rows(spark, job, data_dir, sorts=1):
    """Assert that both history scans scale with row count, in addition to the ``sorts`` sort stages."""
    assert_stages_sized_by_rows(spark, job, data_dir, stages=2 + sorts)


@pytest.mark.parametrize("n_videos", [200, 800])
def test_scan_partition_size_stays_bounded_as_history_grows(spark, tables, n_videos):
    data_dir = tables(video_snapshots=make_sparse_snapshots(n_videos))
    path = table_path(data_dir, "video_snapshots")
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    with (
        session_setting(spark, ROWS_PER_TASK_CONF_KEY, str(ROWS_PER_TASK)),
        session_setting(spark, "spark.sql.files.openCostInBytes", "1k"),
    ):
        snapshots_df = read_history(spark, data_dir)
    assert (
        max(
            size
            for _, size in rows(snapshots_df.groupBy(F.spark_partition_id()).count())
        )
        <= 2 * ROWS_PER_TASK
    )
    assert rows(snapshots_df) == rows(read_table(spark, data_dir, "video_snapshots"))


def test_read_history_preserves_session_and_predicate_pushdown(spark, history_parts):
    with session_setting(spark, ROWS_PER_TASK_CONF_KEY, str(ROWS_PER_TASK)):
        original_conf = spark.conf.getAll
        snapshots_df = read_history(spark, history_parts)
        assert spark.conf.getAll == original_conf
    assert snapshots_df.sparkSession is spark
    plan = (
        snapshots_df.filter("video_id = 'v1'")
        .select("video_id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "EqualTo(video_id,v1)" in plan
        and "view_count" not in plan
        and "Union" not in plan
    )


@pytest.mark.parametrize("job", [trends.approx_gain_quantiles, trends.period_totals])
def test_quantiles_and_totals_scans_scale_with_row_count(spark, tmp_path, job):
    assert_scans_sized_by_rows(
        spark,
        job,
        write_snapshot_parts(tmp_path, make_sparse_snapshots(40, n_days=350)),
    )


def test_anomaly_scans_scale_with_row_count(spark, history_parts):
    assert_scans_sized_by_rows(spark, trends.diff_anomalies, history_parts)


def test_interpolation_scans_scale_with_row_count(spark, history_parts):
    assert_scans_sized_by_rows(spark, trends.interpolated_daily_views, history_parts)


def test_milestone_scans_scale_with_row_count(spark, history_parts):
    assert_scans_sized_by_rows(spark, trends.view_milestones, history_parts)


@pytest.mark.parametrize(
    "job",
    [rankings.surge_scores, rankings.daily_leaders, rankings.labelled_video_cards],
)
def test_ranking_scans_scale_with_row_count(spark, history_parts, job):
    assert_scans_sized_by_rows(spark, job, history_parts)


@pytest.mark.parametrize(
    "job", [trends.recent_gains, trends.monthly_gains, trends.period_gains]
)
def test_gains_scans_scale_with_row_count(spark, history_parts, job):
    assert_scans_sized_by_rows(spark, job, history_parts)


def test_large_trend_report_reuses_history_shuffle_across_leaderboards(
    spark, history_parts
):
    with session_setting(spark, ROWS_PER_TASK_CONF_KEY, str(ROWS_PER_TASK)):
        report_df = rankings.view_trend_report(spark, history_parts)
    assert report_df.collect()
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "view_count" in line for line in plan.splitlines())
        == 1
    )


def test_trend_report_scans_scale_with_row_count(spark, history_parts):
    assert_scans_sized_by_rows(
        spark, rankings.view_trend_report, history_parts, sorts=2
    )


def test_snapshot_views_scans_scale_with_row_count(spark, history_parts):
    assert_scans_sized_by_rows(spark, history.snapshot_views, history_parts)
