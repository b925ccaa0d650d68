"""Jobs for viewers' exported watch histories. A *play* is an entry whose watch URL matches a catalog video."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period, start_of_day, local_date, local_text
from viewtide.models.suggestions import suggest_unwatched
from viewtide.operators import viewers
from viewtide.plans.defaults import (
    SUGGESTIONS_CUTOFF,
    WATCH_PERIOD,
    get_date_or_default,
)
from viewtide.sinks.delimited import report_findings
from viewtide.sources.exports import (
    summarize_errors_by_file,
    scan_watch_exports,
    filter_valid_records,
)
from viewtide.sources.tables import WATCH_EXPORTS, read_table
from viewtide.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "watch_history"), read_table(
        spark, data_dir, "videos"
    )


def watch_export_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest JSON watch exports and summarize the kept, dropped and catalog-matched entries per viewer.

    Reads ``VIEWER_ID.json`` files from ``export_dir``. The default is ``watch_exports/`` in the data folder, which
    the other viewer jobs read in place of ``watch_history``. Misnamed files and invalid entries are reported and
    skipped; valid entries in a corrupt or truncated file are kept.
    """
    output_dir = resolve_output_folder(spark, output_dir, "watch_export_import")
    entries = materialize(
        scan_watch_exports(spark, export_dir or f"{data_dir}/{WATCH_EXPORTS}")
    )
    report_findings(summarize_errors_by_file(entries), output_dir, "unusable_exports")
    return viewers.export_summary(
        filter_valid_records(entries), read_table(spark, data_dir, "videos")
    )


def watch_history_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays in English or Japanese watch histories, with each video's channel."""
    return viewers.match_watch_history(*_read_inputs(spark, data_dir))


def viewer_top_nine(
    spark: SparkSession, data_dir: str, *, period: Period = WATCH_PERIOD, size: int = 9
) -> DataFrame:
    """Return each viewer's most played videos within ``period`` (Tokyo time)."""
    history, videos = _read_inputs(spark, data_dir)
    return viewers.most_watched(
        history.filter(period.covers_instant("watched_at")), videos, size
    )


def unwatched_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    viewer_id: int | None = None,
    include_shorts: bool = True,
) -> DataFrame:
    """Return catalog videos with no plays, across all viewers or for ``viewer_id`` if given.

    Exports cover a limited time range, so the earliest and latest watch timestamps are logged.
    """
    history, videos = _read_inputs(spark, data_dir)
    if viewer_id is not None:
        history = history.filter(F.col("viewer_id") == viewer_id)
    earliest, latest = history.agg(
        local_text(F.min("watched_at")), local_text(F.max("watched_at"))
    ).first()
    log.warning(
        "the history runs from %s to %s; videos played only before that count as unwatched",
        earliest,
        latest,
    )
    return viewers.unwatched_videos(history, videos, include_shorts)


def viewer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unwatched video counts and the latest unwatched video for each viewer and channel they watch."""
    return viewers.viewer_backlog(*_read_inputs(spark, data_dir))


def repeat_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    min_plays: int = 2,
    rest_days: int = 30,
    size: int = 10,
) -> DataFrame:
    """Suggest videos to rewatch: those a viewer has played at least ``min_plays`` times, but not for ``rest_days``.

    ``today`` defaults to the day after the latest entry across all histories.
    """
    history, videos = _read_inputs(spark, data_dir)
    today = (
        today
        or history.agg(F.date_add(local_date(F.max("watched_at")), 1)).first()[0]
        or date.max
    )
    return viewers.repeat_suggestions(
        history, videos, today, min_plays, rest_days, size
    )


def unwatched_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date | None = None,
    size: int = 10,
) -> DataFrame:
    """Recommend the top unwatched videos per viewer, training on all plays before ``learn_before`` (Tokyo time)."""
    history, videos = _read_inputs(spark, data_dir)
    learn_before = get_date_or_default(learn_before, SUGGESTIONS_CUTOFF, "learn_before")
    plays = viewers.match_watch_history(
        history.filter(F.col("watched_at") < start_of_day(learn_before)), videos
    )
    return suggest_unwatched(plays, size)
