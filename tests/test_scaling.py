"""Tests for physical query plans and the helpers that mitigate data skew."""

import random
import re
from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import rows
from viewtide import workspace
from viewtide.operators import ranking, skew
from viewtide.operators.ranking import number_rows, top_n
from viewtide.plans import anniversary, history, rankings, trends
from viewtide.session import meanwhile, session_setting


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(0, 30_000, 1, 8).select("id", key.alias("key"))


@pytest.mark.parametrize(
    "job",
    [
        history.snapshot_views,
        rankings.surge_scores,
        trends.period_gains,
        trends.interpolated_daily_views,
    ],
)
def test_full_history_jobs_shuffle_and_sort_once(spark, samples, job):
    plan = get_executed_plan(job(spark, str(samples / "sf0.001")))
    assert plan.count("Exchange ") == 1
    assert plan.count("Sort [") == 1


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, samples):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        plan = get_executed_plan(
            rankings.daily_acceleration(spark, str(samples / "sf0.001"))
        )
    assert re.search(r"PushedFilters: .*In\(view_date, \[2026", plan)
    assert "like_count" not in re.search(r"ReadSchema: .*", plan)[0]


@pytest.fixture
def snapshot_scans(spark, monkeypatch):
    """Record the ``video_snapshots`` scans executed by ``checkpoint`` and ``collect`` calls."""
    scans, df_class = [], type(spark.range(1))

    def record_scans(action):
        def wrapper(self):
            result = action(self)
            final_plan = get_executed_plan(self).partition("== Initial Plan ==")[0]
            scans.extend(re.findall(r"FileScan .*video_snapshots.*", final_plan))
            return result

        return wrapper

    for method_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            df_class, method_name, record_scans(getattr(df_class, method_name))
        )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        yield scans


@pytest.mark.parametrize(
    "job",
    [
        trends.monthly_gains,
        trends.recent_gains,
        rankings.view_trend_report,
        rankings.daily_ranking_report,
        anniversary.anniversary_report,
    ],
)
def test_reports_scan_history_twice_and_read_view_count_once(
    spark, samples, snapshot_scans, job
):
    job(spark, str(samples / "sf0.001")).collect()
    assert ["view_count" in scan for scan in snapshot_scans] == [False, True]


@pytest.mark.parametrize(
    "job", [history.stored_diff_append, history.snapshot_retention]
)
def test_incremental_load_pushes_date_filter_to_every_scan(
    spark, samples, snapshot_scans, job
):
    job(spark, str(samples / "sf0.001"), since=date(2026, 8, 30))
    assert snapshot_scans
    assert all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(view_date,20260830\)", scan)
        for scan in snapshot_scans
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_n(skewed, 10, ["id"], per=["key"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("per", [[], ["key"]])
@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_range_partitioned_numbering_matches_window_row_number(
    spark, monkeypatch, per, broadcast_bytes
):
    monkeypatch.setattr(ranking, "LARGEST_WINDOW", 700)
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, None, "small"]
    values = [(n, rng.choice(keys), rng.choice([1, 2, None])) for n in range(3000)]
    df = spark.createDataFrame(values, "id int, key string, score int")
    order = [F.desc_nulls_last("score"), "id"]
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, skew.BROADCAST_SETTING, broadcast_bytes),
    ):
        numbered_df = number_rows(df, order, per, "n")
        top_n_df = top_n(df, 1200, order, per, "n")
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    )
    assert rows(numbered_df) == rows(expected_df)
    assert rows(top_n_df) == rows(expected_df.filter("n <= 1200"))


def test_row_numbers_are_stable_after_losing_shuffle_output_and_cached_blocks(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(ranking, "LARGEST_WINDOW", 700)
    with session_setting(spark, skew.BROADCAST_SETTING, "0"):
        numbered_df = number_rows(skewed, [F.desc("id")], ["key"], "n")
    expected = sorted(numbered_df.collect())
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(numbered_df.collect()) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_when_small_and_salted_otherwise(spark, skewed, how):
    lookup_df = spark.range(25).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    broadcast_join_df = skew.join_lookup(skewed, lookup_df, ["key"], how)
    with session_setting(spark, skew.BROADCAST_SETTING, "10"):
        salted_join_df = skew.join_lookup(skewed, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "BroadcastHashJoin" not in get_executed_plan(salted_join_df)
    assert (
        rows(broadcast_join_df)
        == rows(salted_join_df)
        == rows(skewed.join(lookup_df, "key", how))
    )


def test_join_aggregate_splits_skewed_partitions(spark, skewed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        joined_df = skew.join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("word_bits", "most_kept"), [(21, 1010), (4, 25_000)])
def test_prefilter_has_no_false_negatives_despite_hash_collisions(
    skewed, monkeypatch, word_bits, most_kept
):
    monkeypatch.setattr(skew, "_BITMAP_WORD_BITS", word_bits)
    matching_df = skewed.filter("id % 30 = 0")
    filtered_rows = rows(skew.prefilter(skewed, matching_df, "id"))
    assert set(rows(matching_df)) <= set(filtered_rows)
    assert len(filtered_rows) <= most_kept


def test_scratch_tables_share_one_folder_per_application(spark):
    files = [
        path
        for _ in range(2)
        for path in workspace.materialize_to_scratch(spark.range(1)).inputFiles()
    ]
    assert files and all(
        f"{workspace.get_scratch_folder(spark).removeprefix('file:')}/" in path
        for path in files
    )


def test_background_actions_inherit_local_properties_and_propagate_errors(spark):
    sc, events = spark.sparkContext, []
    sc.setLocalProperty("viewtide.test", "inherited")
    with pytest.raises(ZeroDivisionError):
        with meanwhile(
            spark,
            lambda: events.append(sc.getLocalProperty("viewtide.test")),
            lambda: 1 / 0,
        ):
            events.append("block")
    assert sorted(events) == ["block", "inherited"]


def test_default_output_folder_is_unique_and_under_shared_folder(spark):
    first_folder, second_folder = (
        workspace.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_folder != second_folder
    assert first_folder.startswith(workspace.get_shared_folder(spark))


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.viewtide.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_shared_folder(spark)


def test_distinct_texts_are_analysed_once_and_spread_across_all_partitions(spark):
    texts_df = spark.range(300).select(
        F.when(F.col("id") < 200, (F.col("id") % 100).cast("string")).alias("text")
    )
    tracking_cols = F.spark_partition_id().alias(
        "task"
    ), F.monotonically_increasing_id().alias("call")
    analysed_df = skew.analyse_distinct_texts(
        texts_df, lambda df: df.select(skew.TEXT_KEY, *tracking_cols)
    )
    assert analysed_df.agg(
        F.count("call"), F.count_distinct("call"), F.count_distinct("task")
    ).first() == (300, 101, 4)
