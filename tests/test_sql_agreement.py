"""Tests that each job with a reference SQL query matches that query on sample, corrupted and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import make_channel_rows, write_table
from tests.compare import assert_matches_sql
from tests.damage import write_corrupted_copy
from viewtide.cli import BATCH_MODULES, discover_jobs
from viewtide.schemas import TABLES

CASES = {
    name: (job, sql)
    for module in BATCH_MODULES
    for name, job in discover_jobs(module).items()
    if (
        sql := getattr(
            importlib.import_module(f"{module.__name__}_sql"), name.upper(), None
        )
    )
}


def compare(spark, name, data_dir):
    job, sql = CASES[name]
    result_df = job(spark, data_dir)
    row_count = assert_matches_sql(result_df, sql, data_dir)
    return row_count, result_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on small tables."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(
            empty_dir / f"{table}.parquet",
            table,
            make_channel_rows("ch") if table == "channels" else [],
        )
    data_dirs = {
        "empty": str(empty_dir),
        "samples": str(samples / "sf0.01"),
        "damaged": write_corrupted_copy(
            samples / "sf0.001", tmp_path_factory.mktemp("damaged"), seed=2
        ),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, spark.newSession(), case["name"], data_dirs[case["data"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["samples", "damaged", "empty"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(comparisons, name, data):
    row_count, plan = comparisons[name, data].result()
    assert row_count > 0 or data != "samples"
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "sql",
    ["SELECT 1 AS n, 0.6::DOUBLE AS x", "SELECT unnest([1, 1]) AS n, 0.5::DOUBLE AS x"],
)
def test_comparison_detects_wrong_value_and_missing_duplicate_row(spark, tmp_path, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n, 0.5D AS x"), sql, str(tmp_path))
