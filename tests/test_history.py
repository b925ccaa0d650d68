import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.builders import (
    SEVEN_COLUMN_HEADER,
    make_collection_responses,
    reported,
    rows,
    make_snapshot,
    stored,
)
from tests.compare import assert_matches_sql
from viewtide.plans import history, history_sql
from viewtide.sinks.table import StoredTable


def make_snapshot_history(num_days):
    """Build snapshots for two videos from 20 January, with gaps and null counts; one series ends after ten days."""
    return [
        make_snapshot(
            video_id,
            f"{date(2026, 1, 20) + timedelta(n):%Y%m%d}",
            None if n % 11 == 0 else n * n,
        )
        for video_id, length in {"a": num_days, "b": 10}.items()
        for n in range(length)
        if n % 7 != 3
    ]


def test_snapshot_merge_is_idempotent(spark, tables, out):
    existing_rows = [
        make_snapshot(v, "20260918", 1) for v in ("same", "changed", "unlisted")
    ]
    pages = make_collection_responses(
        "ch", "2026-09-18 16:00", same=1, changed=2, new=3
    )
    data_dir = tables(
        video_snapshots=[*existing_rows, make_snapshot("old", "20260101", 1)],
        api_responses=pages,
    )
    first_run = rows(
        history.snapshot_merge(spark, data_dir, out), "video_id", "view_count", "action"
    )
    assert first_run == [
        ("changed", 2, "updated"),
        ("new", 3, "inserted"),
        ("old", 1, "kept"),
        ("same", 1, "unchanged"),
        ("unlisted", 1, "kept"),
    ]
    second_run = rows(
        history.snapshot_merge(spark, data_dir, out), "video_id", "view_count", "action"
    )
    assert [row[:2] for row in second_run] == [row[:2] for row in first_run]
    assert {row[2] for row in second_run} == {"kept", "unchanged"}


def test_correction_overwrites_or_clears_its_channel_day(spark, tables, out):
    snapshots = [
        make_snapshot(v, f"2026010{n}", n * 10) for v in "ab" for n in (1, 2, 3, 4)
    ]
    corrections = [
        stored(
            "bucket", "20260102", f"{SEVEN_COLUMN_HEADER}\na,12,,,,,\na,15,,,,,\n,99\n"
        ),
        stored("bucket", "20260103", f"{SEVEN_COLUMN_HEADER}\n"),
        stored("bucket", "20260104", "videoId,viewCount\na,0\n"),
    ]
    data_dir = tables(
        video_snapshots=[*snapshots, make_snapshot("z", "20260102", 1, "other")],
        snapshot_files=corrections,
    )
    for _ in range(2):
        restated_df = history.snapshot_restatement(spark, data_dir, out)
        assert rows(
            restated_df, "video_id", "view_count", "restated", "view_diff", "diff_days"
        ) == [
            ("a", 10, False, None, None),
            ("a", 15, True, 5, 1),
            ("a", 40, False, 25, 2),
            ("b", 10, False, None, None),
            ("b", 40, False, 30, 3),
            ("z", 1, False, None, None),
        ]


def test_incremental_load_reads_previous_day_from_stored_table(
    spark, tables, out, caplog
):
    all_snapshots = make_snapshot_history(14)
    history.stored_diff_append(
        spark, tables(video_snapshots=all_snapshots), out, through=date(2026, 1, 25)
    )
    assert "rows without a view count: 2" in caplog.text
    incremental_dir = tables(
        video_snapshots=[row for row in all_snapshots if row["view_date"] > "20260125"]
    )
    for _ in range(2):
        summary_df = history.stored_diff_append(spark, incremental_dir, out)
        assert_matches_sql(
            summary_df,
            history_sql.STORED_DIFF_APPEND,
            tables(video_snapshots=all_snapshots),
        )


def test_late_arriving_channel_day_is_stored_and_updates_next_diff(spark, tables, out):
    on_time_rows = [
        make_snapshot("a", "20260101", 990),
        make_snapshot("z", "20260102", 1, "other"),
        make_snapshot("a", "20260103", 1010),
    ]
    history.stored_diff_append(spark, tables(video_snapshots=on_time_rows), out)
    partition_files = sorted(Path(out, "summary/view_date=2026-01-01").iterdir())
    summary_df = history.stored_diff_append(
        spark, tables(video_snapshots=[make_snapshot("a", "20260102", 1000)]), out
    )
    assert rows(summary_df, "view_count", "view_diff") == [
        (1, 1),
        (990, 990),
        (1000, 10),
        (1010, 10),
    ]
    assert (
        sorted(Path(out, "summary/view_date=2026-01-01").iterdir()) == partition_files
    )


def test_retention_reads_previous_row_from_stored_table(spark, tables, out):
    initial_dir = tables(
        video_snapshots=[
            make_snapshot("a", "20260101", 10),
            make_snapshot("a", "20260102", 30),
        ]
    )
    history.snapshot_retention(spark, initial_dir, out, keep_days=1)
    retained_df = history.snapshot_retention(
        spark,
        tables(video_snapshots=[make_snapshot("a", "20260103", 100)]),
        out,
        keep_days=1,
    )
    assert rows(retained_df, "grain", "observations", "view_count", "view_gain") == [
        ("day", 1, 100, 70),
        ("month", 2, 30, 20),
    ]


def test_retention_of_out_of_order_batches_matches_full_load(spark, tables, out):
    rng = random.Random(5)
    days = [f"{date(2026, 1, 20) + timedelta(n):%Y%m%d}" for n in range(60)]
    counts = [None] * 10 + list(range(90))
    all_snapshots = [
        make_snapshot(f"v{v}", day, rng.choice(counts))
        for v in range(8)
        for day in days
    ]
    batches = [[], [], []]
    for row in all_snapshots:
        for batch_index in rng.choices(range(3), [8, 1, 1], k=rng.choice([1, 1, 2])):
            batches[batch_index].append(row)
    for batch in batches:
        retained_df = history.snapshot_retention(
            spark, tables(video_snapshots=batch), out
        )
    assert_matches_sql(
        retained_df,
        history_sql.SNAPSHOT_RETENTION,
        tables(video_snapshots=all_snapshots),
    )


def test_incremental_retention_matches_full_load(spark, tables, out):
    for num_days in (20, 37, 55, 55):
        data_dir = tables(video_snapshots=make_snapshot_history(num_days))
        assert_matches_sql(
            history.snapshot_retention(spark, data_dir, out),
            history_sql.SNAPSHOT_RETENTION,
            data_dir,
        )
    detail_df = spark.read.parquet(f"{out}/detail").dropna(subset=["video_id"])
    assert rows(detail_df, "view_date")[0] == (date(2026, 2, 14),)


def test_retention_retry_after_failed_purge_does_not_double_count(
    spark, tables, out, monkeypatch
):
    history.snapshot_retention(
        spark, tables(video_snapshots=make_snapshot_history(33)), out
    )
    data_dir = tables(video_snapshots=make_snapshot_history(50))
    original_rewrite = StoredTable.rewrite

    def fail_on_detail_rewrite(table, *args, **kwargs):
        if table.path.endswith("detail"):
            raise OSError("stopped")
        original_rewrite(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "rewrite", fail_on_detail_rewrite)
        history.snapshot_retention(spark, data_dir, out)
    assert_matches_sql(
        history.snapshot_retention(spark, data_dir, out),
        history_sql.SNAPSHOT_RETENTION,
        data_dir,
    )


def make_correction(row, view_count, suffix="_fix.csv"):
    return row | {
        "view_count": view_count,
        "file_path": row["file_path"].replace(".csv", suffix),
    }


def make_conflicting_snapshots(seed):
    """Return ten days of snapshots for six videos, plus higher- and lower-precedence duplicates, often with null counts."""
    rng = random.Random(seed)
    originals = [
        make_snapshot(f"v{v}", f"202601{day}", rng.randrange(99))
        for v in range(6)
        for day in range(10, 20)
    ]
    conflicts = [
        make_correction(row, rng.choice([None, 7]), suffix)
        for suffix in ("_a", "_b", " c")
        for row in originals
    ]
    return originals, rng.sample(conflicts, 40)


def test_out_of_order_batches_with_null_corrections_match_full_load(spark, tables, out):
    originals, conflicts = make_conflicting_snapshots(0)
    for batch in (conflicts[:20], originals[::2], conflicts[20:], originals[1::2]):
        summary_df = history.stored_diff_append(
            spark, tables(video_snapshots=batch), out
        )
    assert_matches_sql(
        summary_df,
        history_sql.STORED_DIFF_APPEND,
        tables(video_snapshots=originals + conflicts),
    )


def test_monthly_rollups_apply_corrections_once_source_rows_are_replayed(
    spark, tables, out
):
    originals, conflicts = make_conflicting_snapshots(1)
    originals.append(make_snapshot("v0", "20260601", 100))
    for batch in (originals, conflicts[:20], originals + conflicts):
        retained_df = history.snapshot_retention(
            spark, tables(video_snapshots=batch), out
        )
    assert_matches_sql(
        retained_df,
        history_sql.SNAPSHOT_RETENTION,
        tables(video_snapshots=originals + conflicts),
    )


def test_null_correction_is_reported_and_deferred_until_adjacent_rows_are_replayed(
    spark, tables, out
):
    snapshots = [
        make_snapshot("a", f"2026010{day}", views)
        for day, views in enumerate([10, 20, 50, 90, 140], 1)
    ]

    def load_and_get_rollup(*batch):
        retained_df = history.snapshot_retention(
            spark, tables(video_snapshots=list(batch)), out
        )
        return rows(
            retained_df.filter("grain = 'month'"),
            "observations",
            "view_count",
            "view_gain",
        )

    assert load_and_get_rollup(*snapshots, make_snapshot("a", "20260601", 200)) == [
        (5, 140, 130)
    ]
    assert rows(
        spark.read.parquet(f"{out}/monthly").selectExpr(
            "size(anchors)", "size(origins)"
        )
    ) == [(2, 1)]
    null_correction = make_correction(snapshots[2], None)
    assert load_and_get_rollup(
        null_correction, make_correction(snapshots[1], None, " loses.csv"), snapshots[3]
    ) == [(5, 140, 130)]
    assert reported(out, "corrections_not_applied") == [
        ["ch", "a", "2026-01-03", null_correction["file_path"]]
    ]
    assert load_and_get_rollup(snapshots[1]) == [(5, 140, 60)]
    assert len(reported(out, "corrections_not_applied")) == 1
