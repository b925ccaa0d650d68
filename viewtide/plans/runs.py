"""Run evaluation, the first step of every statistics collection job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.operators.collection import summarize_daily_runs, latest_successful_runs
from viewtide.sinks.delimited import report_findings
from viewtide.sources.tables import read_table
from viewtide.workspace import materialize


def evaluate_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    date_range: Period | None,
    lag_days: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the API responses for ``date_range`` and the latest successful run per registered channel and day.

    Failed runs are reported under ``failed_runs``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    if date_range is not None:
        responses = responses.filter(
            date_range.shifted(lag_days).covers_instant("run_at")
        )
    channels = read_table(spark, data_dir, "channels")
    runs = materialize(
        summarize_daily_runs(responses, lag_days)
        .drop("video_count")
        .join(channels, "channel", "left_semi")
    )
    report_findings(
        runs.filter(~F.col("succeeded")).select("channel", "view_date", "run_at"),
        output_dir,
        "failed_runs",
    )
    return responses, latest_successful_runs(runs)
