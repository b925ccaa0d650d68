"""Build a daily time series from raw snapshots, with one row per channel, video and day.

*Snapshots* are raw ingested rows: the date is a string, the channel may be null, and a video can have any number of
duplicates per day. In a *series* the date is parsed and each key is unique, so a video has at most one row per
calendar day, and a window partitioned by video is always small.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, total
from viewtide.functions.dates import Period, parse_day
from viewtide.functions.paths import snapshot_file_name
from viewtide.operators.sizing import repartition_by_row_count
from viewtide.operators.skew import join_lookup, prefilter
from viewtide.schemas import COUNTERS, DIFF_COLUMN_BY_COUNTER, VIEW_COUNTERS
from viewtide.workspace import materialize

# The ID comes first because sorts compare a prefix of the first key, and channel names have low cardinality.
VIDEO_KEY = ("video_id", "channel")
SERIES_KEY = ("channel", "video_id", "view_date")

# A video with at least this many rows (27 years of daily data) is a hot key. Outside the top 10,000, no video can hold
# more than 1/10,000 of the rows, which a single task can process without skew handling.
_HOT_ROW_THRESHOLD = 10_000
_MAX_HOT_VIDEOS = 10_000
_HOT_SAMPLE_FRACTION = 0.005

_LOOKBACK = timedelta(days=3)
_MAX_LISTED_DAYS = 800


def by_day() -> WindowSpec:
    """Return a window partitioned by video and ordered by date."""
    return Window.partitionBy(*VIDEO_KEY).orderBy("view_date")


def is_in_periods(*periods: Period) -> Column:
    """Check whether a snapshot's date is in any of the periods, using the raw string for Parquet predicate pushdown.

    One malformed date makes a row group's min/max statistics useless, so short periods use an IN list, which is also
    checked against the row group's dictionary. Longer periods use one range predicate per date format.
    """
    if not periods:
        return F.lit(False)
    if sum(map(len, periods)) <= _MAX_LISTED_DAYS:
        literals = (
            f"'{date_str}'"
            for period in periods
            for day in period
            for date_str in _date_strings(day)
        )
        return F.expr(f"view_date IN ({', '.join(literals)})")
    return reduce(operator.or_, map(_within, periods))


def _within(period: Period) -> Column:
    (first, iso_first), (last, iso_last), raw_date = (
        _date_strings(period.first),
        _date_strings(period.last),
        F.col("view_date"),
    )
    in_either_range = raw_date.between(first, last) | raw_date.between(
        iso_first, iso_last
    )
    return in_either_range & F.replace(raw_date, F.lit("-")).between(first, last)


def _date_strings(day: date) -> tuple[str, str]:
    return day.isoformat().replace("-", ""), day.isoformat()


def filter_by_days(snapshots: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the snapshots for the given days."""
    return snapshots.filter(is_in_periods(*Period.runs_of(days)))


def filter_by_years(snapshots: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return the snapshots for the given years."""
    return snapshots.filter(is_in_periods(*map(Period.of_year, years)))


def fill_channel(snapshots: DataFrame) -> DataFrame:
    """Fill a null channel from the top-level directory of the file path; older files have no channel column."""
    channel_from_path = null_if_empty(F.regexp_extract("file_path", "^([^/]+)/", 1))
    return snapshots.withColumn("channel", F.coalesce("channel", channel_from_path))


def filter_by_channel(snapshots: DataFrame, channel: str) -> DataFrame:
    """Return one channel's snapshots. Rows with a different non-null channel are filtered out at the scan."""
    matches_channel = F.col("channel") == channel
    return fill_channel(
        snapshots.filter(matches_channel | F.col("channel").isNull())
    ).filter(matches_channel)


def shorten_paths(snapshots: DataFrame) -> DataFrame:
    """Replace ``file_path`` with a compact, order-preserving sort key, for jobs that only use it to deduplicate.

    Files in the bucket are named by channel and date, which each row already has, so that prefix is removed. Other
    paths are kept in full, prefixed with a digit that preserves their order within the same channel and date.
    """
    path = F.col("file_path")
    standard_path = F.col("usual_path")
    file_name = snapshot_file_name("channel", F.replace("view_date", F.lit("-")))
    sort_key = (
        F.when(path == standard_path, "1")
        .when(
            path.startswith(standard_path),
            F.concat(F.lit("1"), F.substr(path, F.length(standard_path) + 1)),
        )
        .when(path < standard_path, F.concat(F.lit("0"), path))
        .when(path > standard_path, F.concat(F.lit("2"), path))
    )
    with_standard_path = fill_channel(snapshots).withColumn(
        "usual_path", F.concat("channel", F.lit("/"), file_name)
    )
    return with_standard_path.withColumn("file_path", sort_key).drop("usual_path")


def normalize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Fill the channel and parse the date, dropping rows where either is null."""
    # Exploding a one-element array stops the null filter being pushed below the parse, which would parse dates twice.
    parsed = fill_channel(snapshots).withColumn(
        "view_date", F.explode(F.array(parse_day("view_date")))
    )
    return parsed.dropna(subset=["channel", "view_date"])


def _max_row_per_group(
    df: DataFrame, columns: Sequence[str], per: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*per)
        .agg(F.max(F.struct(*columns)).alias("winner"))
        .select(*per, "winner.*")
    )


def dedup_snapshots(
    df: DataFrame, columns: Sequence[str] = VIEW_COUNTERS, keep_path: bool = False
) -> DataFrame:
    """Deduplicate normalized snapshots, keeping the row with the greatest ``(file_path, *columns)`` per key.

    Nulls sort lowest. Corrected files sort after the originals, so they take precedence. Partial aggregation merges
    any number of duplicates before the shuffle.
    """
    series = _max_row_per_group(
        df, ["file_path", *columns], per=[*VIDEO_KEY, "view_date"]
    )
    return series.select(*SERIES_KEY, *columns, *(["file_path"] if keep_path else []))


class HotVideos(list[str]):
    """Hot (skewed) video IDs, with ``n_rows``, the estimated row count of the data they were detected in."""

    def __init__(self, ids: Iterable[str] = (), n_rows: int = 0) -> None:
        super().__init__(ids)
        self.n_rows = n_rows


def _select_hot_videos(counts: DataFrame, sample_fraction: float = 1.0) -> HotVideos:
    """Select hot videos by their ``count`` in a sample of the rows. The grand total is aggregated under a null ID."""
    hot_id = F.when(
        F.col("count") >= _HOT_ROW_THRESHOLD * sample_fraction, F.col("video_id")
    )
    exploded = counts.select(
        F.explode(F.array_distinct(F.array(hot_id, F.lit(None)))).alias("video_id"),
        "count",
    )
    totals = exploded.groupBy("video_id").agg(F.sum("count").alias("count"))
    counts_by_id = dict(
        totals.orderBy(F.desc("count")).limit(_MAX_HOT_VIDEOS + 1).collect()
    )
    sample_size = counts_by_id.pop(None, 0)
    return HotVideos(counts_by_id, round(sample_size / sample_fraction))


def find_hot_videos(snapshots: DataFrame) -> HotVideos:
    """Detect videos with far more than one row per day by sampling. The estimate affects the plan, never the result."""
    counts = (
        snapshots.select("video_id")
        .sample(_HOT_SAMPLE_FRACTION, seed=0)
        .groupBy("video_id")
        .count()
    )
    return _select_hot_videos(counts, _HOT_SAMPLE_FRACTION)


def get_days_and_hot_videos(
    snapshots: DataFrame, period: Period | None = None
) -> tuple[DataFrame, HotVideos]:
    """Return all distinct ``(channel, view_date)`` pairs and the hot videos within ``period``, in a single scan.

    Every row is counted by channel and date, and sampled rows are also counted by video. Only the counts for dates
    and hot videos are materialized.
    """
    in_period = F.lit(True) if period is None else is_in_periods(period)
    in_sample = (F.rand(seed=0) < _HOT_SAMPLE_FRACTION) & in_period
    grouping_flags = F.when(F.col("in_sample"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    df = (
        fill_channel(snapshots)
        .withColumn("in_sample", in_sample)
        .withColumn("as_video", F.explode(grouping_flags))
    )
    as_video = F.col("as_video")
    min_count = _HOT_ROW_THRESHOLD * _HOT_SAMPLE_FRACTION
    day_keys = (
        F.when(~as_video, F.col(name)).alias(name) for name in ("channel", "view_date")
    )
    counts = df.groupBy(
        *day_keys, F.when(as_video, F.col("video_id")).alias("video_id")
    ).count()
    filtered = materialize(
        counts.filter(F.isnull("video_id") | (F.col("count") >= min_count))
    )
    days = (
        normalize_snapshots(filtered.withColumn("file_path", F.lit("")))
        .select("channel", "view_date")
        .distinct()
    )
    n_rows = (
        filtered.filter(F.isnull("video_id") & in_period).agg(total("count")).first()[0]
    )
    return days, HotVideos(_select_hot_videos(filtered, _HOT_SAMPLE_FRACTION), n_rows)


def dedup_and_partition_by_video(
    df: DataFrame, columns: Sequence[str], hot: Sequence[str], keep_path: bool = False
) -> DataFrame:
    """Return the same rows as ``dedup_snapshots``, partitioned and sorted by video.

    Downstream per-video windows and aggregations reuse this single shuffle and sort. To avoid skew, the ``hot``
    videos are first pre-aggregated to one row per day. If ``hot`` is a ``HotVideos``, its row count also sets the
    number of partitions so that each task's sort stays small.
    """
    df = df.select(*SERIES_KEY, *columns, "file_path")
    if hot:
        is_hot = F.col("video_id").isin(list(hot))
        df = df.filter(~is_hot).union(
            dedup_snapshots(df.filter(is_hot).distinct(), columns, keep_path=True)
        )
    if isinstance(hot, HotVideos):
        df = repartition_by_row_count(df, VIDEO_KEY, hot.n_rows)
    dedup_window = Window.partitionBy(*VIDEO_KEY).orderBy(
        "view_date", "file_path", *columns
    )
    is_superseded = (
        F.lead("view_date").over(dedup_window).eqNullSafe(F.col("view_date"))
    )
    deduped = (
        df.withColumn("beaten", is_superseded).filter(~F.col("beaten")).drop("beaten")
    )
    return deduped if keep_path else deduped.drop("file_path")


def build_daily_series(
    snapshots: DataFrame,
    columns: Sequence[str] = VIEW_COUNTERS,
    keep_path: bool = False,
) -> DataFrame:
    """Build a series with the given columns from raw snapshots, partitioned and sorted by video."""
    return dedup_and_partition_by_video(
        normalize_snapshots(snapshots), columns, find_hot_videos(snapshots), keep_path
    )


def add_diffs(series: DataFrame) -> DataFrame:
    """Add each available counter's difference from the video's previous row, regardless of date gaps."""
    counters = [name for name in COUNTERS if name in series.columns]
    return series.withColumns(
        {
            DIFF_COLUMN_BY_COUNTER[name]: F.col(name) - F.lag(name).over(by_day())
            for name in counters
        }
    )


def add_diffs_with_gap(series: DataFrame) -> DataFrame:
    """Apply ``add_diffs`` and add ``diff_days``, the number of days each diff covers."""
    return add_diffs(series).withColumn(
        "diff_days", F.datediff("view_date", F.lag("view_date").over(by_day()))
    )


def diffs_within(
    snapshots: DataFrame, period: Period, counters: Sequence[str] = VIEW_COUNTERS
) -> DataFrame:
    """Return the series for a period with the same diffs as a full-history run, without shuffling the full history."""
    df, hot = _rows_for_diffs(snapshots, period, counters)
    return add_diffs(dedup_and_partition_by_video(df, counters, hot)).filter(
        F.col("view_date") >= period.first
    )


def diffs_since_channel_start(
    snapshots: DataFrame,
    start_dates: DataFrame,
    counters: Sequence[str] = VIEW_COUNTERS,
    hot: HotVideos | None = None,
) -> DataFrame:
    """Return the series with diffs from each ``channel``'s ``first_day`` onward, joined with ``start_dates``.

    The history is shuffled and sorted once. Pass ``hot`` to skip the scan for hot videos.
    """
    series = dedup_and_partition_by_video(
        normalize_snapshots(snapshots),
        counters,
        find_hot_videos(snapshots) if hot is None else hot,
    )
    return join_lookup(add_diffs(series), start_dates, ["channel"]).filter(
        F.col("view_date") >= F.col("first_day")
    )


def _rows_for_diffs(
    snapshots: DataFrame, period: Period, counters: Sequence[str]
) -> tuple[DataFrame, HotVideos]:
    """Return a period's normalized rows plus at least the latest prior row for each of its videos, and the hot videos.

    Nearly every video has a row in the lookback window. Only the rest need a baseline row from older history.
    """
    is_earlier = F.col("view_date") < period.first
    recent = normalize_snapshots(
        snapshots.filter(is_in_periods(Period(period.first - _LOOKBACK, period.last)))
    )
    videos = recent.groupBy(*VIDEO_KEY).agg(
        F.bool_or(is_earlier).alias("anchored"), F.count("*").alias("count")
    )
    videos = materialize(videos)
    history = normalize_snapshots(
        prefilter(snapshots, videos.filter(~F.col("anchored")), "video_id")
    ).filter(is_earlier)
    baselines = _max_row_per_group(
        history, ["view_date", "file_path", *counters], per=VIDEO_KEY
    )
    return recent.select(*baselines.columns).union(baselines), _select_hot_videos(
        videos
    )


def get_latest_rows(series: DataFrame) -> DataFrame:
    """Return the latest row for each video."""
    is_last = F.lead("view_date").over(by_day()).isNull()
    return series.withColumn("is_last", is_last).filter("is_last").drop("is_last")


def interpolate_series(
    series: DataFrame, value_col: str = "view_diff", zoom: Period | None = None
) -> DataFrame:
    """Fill date gaps between each video's first and last row, returning ``daily_views`` and ``data_type`` per day.

    Known values are ``actual``. Other days are ``estimated``: linearly interpolated between the nearest known values,
    forward-filled after the last one, and null before the first. Each row looks up its adjacent known values and is
    then exploded into the days since the previous row, so the gap-filled data is never joined or sorted.
    """
    day = F.col("view_date")
    known = F.when(
        F.col(value_col).isNotNull(),
        F.struct(day.alias("day"), F.col(value_col).cast("double").alias("value")),
    )
    with_bounds = series.withColumn("known", known).withColumns(
        {
            "before": F.expr("lag(known) IGNORE NULLS").over(by_day()),
            "after": F.coalesce(
                "known", F.expr("lead(known) IGNORE NULLS").over(by_day())
            ),
            "gap_start": F.coalesce(F.date_add(F.lag(day).over(by_day()), 1), day),
        }
    )
    days = with_bounds.withColumn("view_date", F.explode(F.sequence("gap_start", day)))
    slope = F.try_divide(
        F.col("after.value") - F.col("before.value"),
        F.datediff("after.day", "before.day"),
    )
    estimate = F.col("before.value") + F.coalesce(
        slope * F.datediff(day, "before.day"), F.lit(0.0)
    )
    is_actual = day == F.col("after.day")
    interpolated = days.select(
        *SERIES_KEY,
        F.when(is_actual, F.col("after.value"))
        .otherwise(estimate)
        .alias("daily_views"),
        F.when(is_actual, "actual").otherwise("estimated").alias("data_type"),
    )
    return interpolated.filter(zoom.covers(day)) if zoom else interpolated
