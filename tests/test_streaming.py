from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_comment,
    make_collection_responses,
    document,
    page,
    reported,
    rows,
    make_snapshot,
    parse_utc,
    video,
    write_table,
)
from viewtide.sinks.layers import LayeredTable
from viewtide.sinks.table import StoredTable
from viewtide.sources.tables import stream_table
from viewtide.streaming.catalog_upsert import stream_catalog_upsert
from viewtide.streaming.keyword_counts import stream_keyword_counts
from viewtide.streaming.latest_gains import stream_latest_gains
from viewtide.streaming.runner import process_available_batches
from viewtide.streaming.stats_ingest import stream_stats_ingest


@pytest.fixture
def follow(spark, tmp_path, out):
    """Return a factory for functions that write each batch to a landing file and run the job on all available data."""

    def make_ingest(job, table_name, data_dir=""):
        landing_dir = tmp_path / "landing"
        file_counter = count()

        def ingest(*batches):
            for batch in batches:
                write_table(
                    landing_dir / f"{next(file_counter)}.parquet", table_name, batch
                )
            return job(
                spark, data_dir, out, landing_dir=str(landing_dir), files_per_batch=1
            )

        return ingest

    return make_ingest


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Return a function that fails a batch between its write and its checkpoint commit, so the next run replays it."""

    def ingest_with_failure(ingest, batch):
        def fail_after(write_fn):
            def write_and_fail(*args):
                write_fn(*args)
                raise OSError("stopped")

            return write_and_fail

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "rewrite", fail_after(StoredTable.rewrite))
            patch.setattr(LayeredTable, "append", fail_after(LayeredTable.append))
            ingest(batch)

    return ingest_with_failure


def test_late_pages_complete_or_invalidate_collection_runs(follow, stop_after_storing):
    nightly_run_at = "2026-09-18 16:00"
    retry_run_at = "2026-09-19 01:00"
    ingest = follow(stream_stats_ingest, "api_responses")
    lookup_page, statistics_page = make_collection_responses("ch", retry_run_at, a=5)
    assert rows(
        ingest(
            [
                *make_collection_responses("ch", nightly_run_at, a=1, b=2),
                statistics_page,
            ]
        )
    ) == [("ch", date(2026, 9, 18), parse_utc(nightly_run_at), 2, 3)]
    stop_after_storing(ingest, [lookup_page, statistics_page])
    assert rows(ingest(), "run_at", "row_count", "view_sum") == [
        (parse_utc(retry_run_at), 1, 5)
    ]
    assert rows(
        ingest([page("ch", "statistics", retry_run_at, None, number=1)]), "run_at"
    ) == [(parse_utc(nightly_run_at),)]
    assert ingest(
        [page("ch", "statistics", nightly_run_at, None, number=1)],
        [page("ch", "uploads", nightly_run_at, [])],
    ).isEmpty()


def test_late_and_corrected_rows_update_latest_gain(follow, stop_after_storing):
    ingest = follow(stream_latest_gains, "video_snapshots")

    def ingest_and_collect(*batches):
        return rows(
            ingest(*batches), "video_id", "view_count", "view_diff", "diff_days"
        )

    unchanged_row = ("b", 1, None, None)
    assert ingest_and_collect(
        [make_snapshot("a", "20260105", 50), make_snapshot("b", "20260101", 1)],
        [make_snapshot("a", "20260101", 10)],
    ) == [
        ("a", 50, 40, 4),
        unchanged_row,
    ]
    stop_after_storing(
        ingest,
        [make_snapshot("a", "2026-01-03", 30, None), make_snapshot("a", "junk", 99)],
    )
    assert ingest_and_collect() == [("a", 50, 20, 2), unchanged_row]
    correction = make_snapshot("a", "20260105", 45, file_path="ch/z_fix.csv")
    assert ingest_and_collect(
        [correction],
        [make_snapshot("a", "20260105", 50), make_snapshot("a", "20260102", 0)],
    ) == [
        ("a", 45, 15, 2),
        unchanged_row,
    ]


def test_single_row_batch_appends_one_row_without_rewriting_files(spark, follow, out):
    def get_file_mtimes():
        return {
            (str(path), path.stat().st_mtime_ns)
            for path in Path(out, "latest_gains").rglob("*.parquet")
        }

    ingest = follow(stream_latest_gains, "video_snapshots")
    ingest([make_snapshot(f"v{n}", "20260101", n) for n in range(500)])
    files_before = get_file_mtimes()
    gains_df = ingest([make_snapshot("v7", "20260102", 10)])
    assert (
        files_before < get_file_mtimes()
        and spark.read.parquet(
            *(path for path, _ in get_file_mtimes() - files_before)
        ).count()
        == 1
    )
    assert rows(gains_df, "view_diff") == [(None,)] * 499 + [(3,)]


@pytest.mark.parametrize(
    "file", ["video_snapshots.parquet", "video_snapshots.parquet/part.parquet"]
)
def test_stream_source_defaults_to_table_path(spark, tmp_path, out, file):
    write_table(
        tmp_path / "data" / file, "video_snapshots", [make_snapshot("a", "20260101", 7)]
    )
    assert rows(
        stream_latest_gains(spark, str(tmp_path / "data"), out), "view_count"
    ) == [(7,)]


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, tables, out):
    root_node_names = []

    def capture_plan(batch_df):
        root_node_names.append(
            batch_df.groupBy("channel")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .nodeName()
        )

    data_dir = tables(video_snapshots=[make_snapshot("a", "20260101", 7)])
    process_available_batches(
        stream_table(spark, data_dir, "video_snapshots", None, 1), capture_plan, out
    )
    assert root_node_names == ["AdaptiveSparkPlan"]


def test_stale_and_invalid_documents_do_not_overwrite_catalog(
    follow, stop_after_storing, tables, out
):
    data_dir = tables(
        videos=[
            video("a", title="Saved", duration_seconds=5),
            video("b", title="Untouched"),
        ]
    )
    ingest = follow(stream_catalog_upsert, "catalog_documents", data_dir)
    newer_entries = [
        {"videoId": "a", "title": "First mention"},
        {"videoId": "a", "title": "Newer"},
        {"title": "No id"},
    ]
    assert rows(ingest([]), "title") == [("Saved",), ("Untouched",)]
    stop_after_storing(ingest, [document("feed", "2026-09-02", newer_entries)])
    result_df = ingest(
        [
            document(
                "feed",
                "2026-09-01",
                [{"videoId": "a", "title": "Older"}, {"videoId": "c"}],
            )
        ],
        [document("feed", "2026-09-03", [])],
    )
    assert rows(result_df, "video_id", "title", "duration_seconds", "fetched_at") == [
        ("a", "Newer", None, parse_utc("2026-09-02")),
        ("b", "Untouched", None, None),
        ("c", None, None, parse_utc("2026-09-01")),
    ]
    assert [record[2] for record in reported(out, "invalid_catalogs")] == ["no_videos"]


def test_deduplicates_comments_across_batches_and_restarts(
    follow, stop_after_storing, tables
):
    keyword = {"entry_no": 1, "preset": "default", "kind": "keyword", "term": "so good"}
    ingest = follow(
        stream_keyword_counts,
        "video_comments",
        tables(videos=[video("a")], vocabulary=[keyword]),
    )
    duplicate_comment = make_comment("a", "so\n good", "c1")
    ingest(
        [
            duplicate_comment,
            duplicate_comment,
            make_comment("elsewhere", "so good", "c2"),
            make_comment("a", None, "c3"),
        ]
    )
    stop_after_storing(
        ingest,
        [
            duplicate_comment | {"like_count": 4},
            make_comment("a", "so good, so good", "c4"),
        ],
    )
    assert rows(
        ingest([make_comment("a", "so good", "c5", at="2021-01-01 15:00")])
    ) == [
        ("ch", date(2021, 1, 2), "so good", 1),
        ("ch", date(2026, 5, 1), "so good", 2),
    ]
