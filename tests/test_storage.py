import itertools
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.builders import (
    SEVEN_COLUMN_HEADER,
    read_exported_rows,
    read_tree,
    rows,
    write_tree,
)
from viewtide.plans.rankings import day_top_twenty
from viewtide.sinks import delimited
from viewtide.sinks.delimited import (
    export_report,
    report_findings,
    write_csv_partitions,
)
from viewtide.sinks.files import write_files
from viewtide.sinks.layers import LayeredTable, make_latest_update_resolver
from viewtide.sinks.table import StoredTable
from viewtide.sources.delimited import read_csv
from viewtide.sources.tables import read_table
from viewtide.sources.trees import read_files

SCHEMA = "name string, day date, n int"
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def table(spark, out):
    stored_table = StoredTable.by_day(spark, out, SCHEMA, "day")
    stored_table.seed(
        spark.createDataFrame(
            [("a", MONDAY, 1), ("b", MONDAY, 2), ("a", TUESDAY, 3)], SCHEMA
        )
    )
    return stored_table


def test_csv_round_trip_preserves_special_characters(spark, out):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('a ,"\\\r\n#', repeat=length)
    ]
    df = spark.createDataFrame(
        [(text, "007") for text in [*texts, "歌🎈"]], "text string, channel string"
    )
    df = df.selectExpr(
        "text", "CAST(NULL AS STRING) AS nothing", "text AS again", "channel"
    )
    write_csv_partitions(df, out, ["channel"], rebuilt=df)
    assert rows(
        read_csv(
            spark, out, "text string, nothing string, again string, channel string"
        )
    ) == rows(df)


def test_task_written_nested_partitions_match_spark_csv_writer(
    spark, tmp_path, monkeypatch
):
    texts = [
        "".join(chars)
        for length in range(3)
        for chars in itertools.product('a ,"\\\r\n#', repeat=length)
    ]
    channels = [
        None,
        "",
        "歌 🎈",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    records = [
        (text, n, text, str(n % 2), channels[n % 5])
        for n, text in enumerate([*texts, None, "歌🎈"])
    ]
    schema = "text string, n int, again string, day string, channel string"
    partition_cols = ["day", "channel"]
    df = spark.createDataFrame(records, schema)
    df.write.options(**delimited.CSV).partitionBy(*partition_cols).csv(
        str(tmp_path / "spark")
    )
    monkeypatch.setattr(delimited, "replace_partitions", None)
    write_csv_partitions(df, str(tmp_path / "tasks"), partition_cols, rebuilt=df)

    def read_partition_lines(root):
        return {
            (Path(name).parent, line)
            for name, text in read_tree(root).items()
            for line in text.split("\n")
        }

    assert read_partition_lines(tmp_path / "tasks") == read_partition_lines(
        tmp_path / "spark"
    )
    assert sorted(path.name for path in (tmp_path / "tasks").iterdir()) == [
        "day=0",
        "day=1",
    ]
    assert rows(
        read_csv(spark, str(tmp_path / "tasks"), schema).drop("channel")
    ) == rows(df.drop("channel"))


def test_large_partition_is_split_into_files_and_overwritten_on_rerun(
    spark, out, monkeypatch
):
    monkeypatch.setattr(delimited, "RECORDS_PER_FILE", 100)
    for n_rows, n_files in ((450, 5), (3, 1)):
        df = spark.range(n_rows).selectExpr("id", "'1' AS day", "'a:b' AS channel")
        write_csv_partitions(df, out, ["day", "channel"], rebuilt=df)
        assert len(read_tree(out)) == n_files
        assert rows(
            read_csv(spark, out, "id bigint, day string, channel string")
        ) == rows(df)


def test_export_report_uses_unique_paths_and_supports_bom(spark, out):
    paths = {export_report(spark.range(1), out, bom=True) for _ in range(2)}
    assert [read_exported_rows(path) for path in paths] == [
        [["\N{BYTE ORDER MARK}id"], ["0"]]
    ] * 2


def test_report_findings_writes_nothing_for_empty_input(spark, out):
    assert report_findings(spark.range(0), out, "nothing") == 0
    assert not Path(out).exists()


def test_read_files_includes_empty_and_undecodable_files(spark, tmp_path):
    # The undecodable bytes are synthetic test data.
    files = {
        "a/x (1).csv": "one\r\n",
        "a/100%+.csv": "two",
        "b/empty.csv": "",
        "b/broken.csv": b"\xff\xfe",
    }
    assert rows(
        read_files(spark, write_tree(tmp_path / "a root", files)),
        "file_path",
        "size_bytes",
        "content",
    ) == [
        ("a/100%+.csv", 3, "two"),
        ("a/x (1).csv", 5, "one\r\n"),
        ("b/broken.csv", 2, None),
        ("b/empty.csv", 0, ""),
    ]


def test_read_files_lists_recursively_and_returns_null_content_for_deleted_file(
    spark, tmp_path
):
    paths = [
        "top.csv",
        "a/b/c/d/deep.csv",
        "a/gone.csv",
        "a/.hidden.csv",
        "a/_temporary/0/part.csv",
        "a/notes.txt",
    ]
    files_df = read_files(
        spark, write_tree(tmp_path, dict.fromkeys(paths, "x")), ".csv"
    )
    (tmp_path / "a/gone.csv").unlink()
    assert rows(files_df, "file_path", "content") == [
        ("a/b/c/d/deep.csv", "x"),
        ("a/gone.csv", None),
        ("top.csv", "x"),
    ]


def test_layered_table_compacts_layers_and_ignores_uncommitted_ones(spark, out):
    table = LayeredTable(
        spark,
        out,
        "name string, n int",
        make_latest_update_resolver(["name"]),
        fan_in=2,
    )
    expected = {}
    write_tree(Path(out), {"000000001-000000008-stopped/part.parquet": "unfinished"})
    assert table.is_new()
    for n, name in enumerate("abacbad"):
        expected[name] = [(name, n), (name, -n - 1)]
        table.append(spark.createDataFrame(expected[name], table.schema).coalesce(1))
    assert rows(table.read()) == sorted(
        row for update in expected.values() for row in update
    )
    active_folders = {str(folder) for folder in Path(out).iterdir()} - set(
        table.unused_folders()
    )
    assert sorted(
        Path(folder).name[:19].replace("0", "") for folder in active_folders
    ) == ["1-4", "5-6", "7-7"]


def test_write_files_preserves_content_and_respects_overwrite_flag(spark, tmp_path):
    def make_files_df(**contents):
        return spark.createDataFrame(
            [(f"x/{k}", v) for k, v in contents.items()],
            "file_path string, content string",
        )

    root = str(tmp_path / "a root")
    assert write_files(make_files_df(a="歌\r\n", b="", unreadable=None), root) == 2
    assert write_files(make_files_df(a="other", c="new"), root, overwrite=False) == 1
    assert read_tree(root) == {"x/a": "歌\r\n", "x/b": "", "x/c": "new"}


def test_write_files_rejects_path_traversal(spark, out):
    with pytest.raises(PythonException, match="not a plain path"):
        write_files(
            spark.createDataFrame(
                [("../escape", "x")], "file_path string, content string"
            ),
            out,
        )


def test_reads_channel_registry_from_json(spark, tmp_path):
    write_tree(
        tmp_path,
        {"channels.json": '{"channels": [\n {"id": "id-1", "name": "one"}\n]}'},
    )
    assert rows(read_table(spark, str(tmp_path), "channels")) == [("one", "id-1")]


def test_reports_run_on_raw_file_directory(spark, tmp_path):
    files = {
        "bucket/ch/first.csv": f"{SEVEN_COLUMN_HEADER}\r\na,10,,,u,20260101,\r\n",
        "bucket/ch/second.csv": f"{SEVEN_COLUMN_HEADER}\na,11,,,u,20260102,ch\n",
        "bucket/ch/second_fix.csv": f"{SEVEN_COLUMN_HEADER}\na,25,,,u,20260102,ch\n",
        "bucket/notes.txt": "not a snapshot",
        "videos.ndjson": '{"videoId": "a", "title": "A", "unknown": 1}\n' * 2,
    }
    top_videos_df = day_top_twenty(spark, write_tree(tmp_path, files))
    assert rows(top_videos_df, "channel", "title", "view_diff") == [("ch", "A", 15)]
    write_tree(
        tmp_path, {"bucket/ch/short.csv": f"{SEVEN_COLUMN_HEADER}\na,30,,,u,20260103\n"}
    )
    with pytest.raises(Exception, match="short.csv"):
        read_table(spark, str(tmp_path), "video_snapshots").select("video_id").collect()


def test_upsert_rewrites_only_affected_partitions(spark, table, out):
    unaffected_files = sorted(Path(out, f"day={TUESDAY}").iterdir())
    table.upsert(
        spark.createDataFrame([("a", MONDAY, 9), ("c", MONDAY, 8)], SCHEMA),
        ["name", "day"],
    )
    assert rows(table.read()) == [
        ("a", MONDAY, 9),
        ("a", TUESDAY, 3),
        ("b", MONDAY, 2),
        ("c", MONDAY, 8),
    ]
    assert sorted(Path(out, f"day={TUESDAY}").iterdir()) == unaffected_files
    assert spark.read.parquet(out).count() == 4


def test_replace_with_empty_input_clears_partition(table):
    table.replace(table.read().limit(0), scope=table.read([TUESDAY]).select("day"))
    assert rows(table.read(), "day") == [(MONDAY,)] * 2


def test_interrupted_partition_swap_is_recovered_on_open(
    spark, table, out, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(Path(out, f"day={MONDAY}"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "_publish", delete_partition_and_fail)
        table.upsert(spark.createDataFrame([("a", MONDAY, 9)], SCHEMA), ["name", "day"])
    reopened = StoredTable.by_day(spark, out, SCHEMA, "day")
    assert rows(reopened.read([MONDAY])) == [("a", MONDAY, 9), ("b", MONDAY, 2)]

    reopened.upsert(spark.createDataFrame([("a", MONDAY, 10)], SCHEMA), ["name", "day"])
    assert rows(StoredTable.by_day(spark, out, SCHEMA, "day").read([MONDAY]), "n") == [
        (2,),
        (10,),
    ]
