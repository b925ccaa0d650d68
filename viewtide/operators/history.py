"""Incremental updates to the stored history: appending, merging and rolling up expired daily rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null
from viewtide.functions.dates import format_compact_date, parse_day
from viewtide.operators.series import SERIES_KEY, VIDEO_KEY, by_day
from viewtide.operators.sizing import repartition_by_row_count

MONTH_KEY = ("channel", "video_id", "period_start")

_ANCHORS_TYPE = "array<struct<view_date: date, view_count: bigint, file_path: string>>"
MONTHLY_SCHEMA = (
    "channel string, video_id string, period_start date, observations bigint, view_count bigint, inner_gain bigint, "
    f"days bigint, anchors {_ANCHORS_TYPE}, origins array<struct<path: string, days: bigint>>, "
    "held array<struct<view_date: date, file_path: string>>"
)
# Placeholder for a row's date in its file path. This character cannot occur in a valid path.
_DAY_PLACEHOLDER = "\0"


def day_checksums(snapshots: DataFrame) -> DataFrame:
    """Compute a ``row_count`` and ``checksum`` per day, so that a load can detect data it has already processed."""
    raw_date_totals = snapshots.groupBy("view_date").agg(
        F.count("*").alias("row_count"), F.sum(F.hash("*")).alias("checksum")
    )
    by_parsed_date = raw_date_totals.groupBy(parse_day("view_date").alias("view_date"))
    return by_parsed_date.agg(
        F.sum("row_count").alias("row_count"), F.sum("checksum").alias("checksum")
    ).dropna()


def calendar_day_diff(series: DataFrame) -> DataFrame:
    """Add ``view_diff`` relative to the previous calendar day, treating a missing previous count as 0."""
    is_consecutive = F.datediff("view_date", F.lag("view_date").over(by_day())) == 1
    previous_day_count = F.when(is_consecutive, F.lag("view_count").over(by_day()))
    return series.withColumn(
        "view_diff", F.col("view_count") - F.zeroifnull(previous_day_count)
    )


def classify_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the merge ``action`` for each incoming row's view count: ``inserted``, ``updated`` or ``unchanged``."""
    stored_counts = stored.select(*SERIES_KEY, F.struct("view_count").alias("before"))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.view_count").eqNullSafe(F.col("view_count")), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(stored_counts, list(SERIES_KEY), "left")
        .withColumn("action", action)
        .drop("before")
    )


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))


def _day_bitmask(rows: Column, predicate: Callable[[Column], Column]) -> Column:
    def set_day_bit(bitmask: Column, row: Column) -> Column:
        return F.when(
            predicate(row), bitmask.bitwiseOR(_day_bit(row.view_date))
        ).otherwise(bitmask)

    return F.aggregate(rows, F.lit(0).cast("bigint"), set_day_bit)


def _is_day_in_bitmask(day: Column, bitmask: Column) -> Column:
    return bitmask.bitwiseAND(_day_bit(day)) != 0


def roll_up_to_months(monthly: DataFrame, expired: DataFrame) -> DataFrame:
    """Merge expired rows into the monthly aggregates per video. The merge is idempotent and order-independent.

    Within a run of consecutive days with counts, the daily diffs sum to the difference between its endpoints. A month
    therefore stores only a ``days`` bitmask and, as ``anchors``, the run endpoints and rows with a null count: two
    rows for a complete month. For the other days, counts are discarded and file paths are kept in ``origins`` as
    templates without the date, which nearly always deduplicate to one. This allows every late-arriving row to be
    compared with the stored row it conflicts with.

    A correction that sets a count to null splits a run, so it needs the counts of both adjacent days. While either
    has been discarded and is not among the expired rows, all such corrections for the month stay pending in ``held``
    and are excluded from its aggregates.

    The daily and monthly steps share one shuffle by video. New months need no shuffle if the expired rows are
    already partitioned by video.
    """
    rows = F.col("rows")
    days = _resolve_daily_conflicts(_collect_candidates(monthly, expired))
    months = days.groupBy(
        *VIDEO_KEY, F.trunc("view_date", "month").alias("period_start")
    ).agg(
        F.sort_array(F.collect_list(F.struct("view_date", "winner", "stored"))).alias(
            "rows"
        )
    )

    nulled_mask = _day_bitmask(
        rows, lambda row: row.stored.counted & ~row.winner.counted
    )
    discarded_mask = _day_bitmask(
        rows, lambda row: row.winner.counted & row.winner.view_count.isNull()
    )
    adjacent_mask = F.shiftleft("forgotten", 1).bitwiseOR(F.shiftright("forgotten", 1))
    pending_mask = F.when(
        F.col("blanked").bitwiseAND(adjacent_mask) != 0, F.col("blanked")
    ).otherwise(0)
    with_masks = months.withColumns(
        {"blanked": nulled_mask, "forgotten": discarded_mask}
    ).withColumn("waiting", pending_mask)

    def is_pending(row: Column) -> Column:
        return _is_day_in_bitmask(row.view_date, F.col("waiting"))

    def get_effective_row(row: Column) -> Column:
        return (
            F.when(is_pending(row), row.stored)
            .otherwise(row.winner)
            .withField("view_date", row.view_date)
        )

    pending_corrections = F.transform(
        F.filter(rows, is_pending),
        lambda row: F.struct(row.view_date, row.winner.file_path),
    )
    return _aggregate_months(
        with_masks.withColumns(
            {"rows": F.transform(rows, get_effective_row), "held": pending_corrections}
        )
    )


def _collect_candidates(monthly: DataFrame, expired: DataFrame) -> DataFrame:
    """Return a ``reading`` for each stored day, pending correction and expired row. The greatest takes precedence."""
    day = F.col("view_date")
    origin = F.get(
        F.filter("origins", lambda origin: _is_day_in_bitmask(day, origin.days)), 0
    )
    month_dates = F.sequence("period_start", F.last_day("period_start"))
    interior_dates = F.array_except(
        F.filter(month_dates, lambda day: _is_day_in_bitmask(day, F.col("days"))),
        "anchors.view_date",
    )
    interior_rows = monthly.select(
        *VIDEO_KEY, "origins", F.explode(interior_dates).alias("view_date")
    )
    interior_rows = interior_rows.withColumn(
        "file_path",
        F.replace(origin.path, F.lit(_DAY_PLACEHOLDER), format_compact_date(day)),
    )

    def to_candidates(
        df: DataFrame, stored: bool, has_count: Column | None = None
    ) -> DataFrame:
        view_count = (
            F.col("view_count")
            if "view_count" in df.columns
            else F.lit(None).cast("bigint")
        )
        has_count = view_count.isNotNull() if has_count is None else has_count
        reading = F.struct(
            "file_path", has_count.alias("counted"), view_count.alias("view_count")
        )
        return df.select(
            *SERIES_KEY, reading.alias("reading"), F.lit(stored).alias("stored")
        )

    return (
        to_candidates(expired, stored=False)
        .union(to_candidates(get_pending_corrections(monthly), stored=False))
        .union(to_candidates(_explode_monthly_column(monthly, "anchors"), stored=True))
        .union(to_candidates(interior_rows, stored=True, has_count=F.lit(True)))
    )


def _explode_monthly_column(monthly: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into rows. Unlike ``inline``, ``explode`` is optimised away when there are no months."""
    return monthly.select("channel", "video_id", F.explode(column).alias("row")).select(
        "channel", "video_id", "row.*"
    )


def _resolve_daily_conflicts(candidates: DataFrame) -> DataFrame:
    """Deduplicate by video and day, keeping the greatest reading as ``winner`` and the greatest ``stored`` reading."""
    same_day_window = by_day().rangeBetween(Window.currentRow, Window.currentRow)
    resolved = candidates.select(
        *SERIES_KEY,
        F.max("reading").over(same_day_window).alias("winner"),
        F.max(F.when(F.col("stored"), F.col("reading")))
        .over(same_day_window)
        .alias("stored"),
        F.lag("view_date")
        .over(by_day())
        .eqNullSafe(F.col("view_date"))
        .alias("repeated"),
    )
    return resolved.filter(~F.col("repeated")).drop("repeated")


def _aggregate_months(months: DataFrame) -> DataFrame:
    """Aggregate each month's ``rows``.

    Known counts adjacent to ``waiting`` days are kept as anchors until all the adjacent counts are available.
    """
    rows = F.col("rows")
    settled_mask = F.col("settled")
    anchor_counts = F.col("anchors.view_count")
    interior_mask = settled_mask.bitwiseAND(F.shiftleft(settled_mask, 1)).bitwiseAND(
        F.shiftright(settled_mask, 1)
    )

    def is_anchor(row: Column) -> Column:
        return ~_is_day_in_bitmask(row.view_date, interior_mask) & (
            row.view_count.isNotNull() | ~row.counted
        )

    def mask_path_date(row: Column) -> Column:
        return row.withField(
            "file_path",
            F.replace(
                row.file_path,
                format_compact_date(row.view_date),
                F.lit(_DAY_PLACEHOLDER),
            ),
        )

    def build_origin(path: Column) -> Column:
        return F.struct(
            path, _day_bitmask(F.col("others"), lambda row: row.file_path == path)
        )

    anchors = F.transform(
        F.filter(rows, is_anchor),
        lambda row: F.struct(row.view_date, row.view_count, row.file_path),
    )
    diffs = F.zip_with(
        anchor_counts,
        F.slice(anchor_counts, 2, F.size(anchor_counts)),
        lambda before, after: fill_null(after - before, 0),
    )
    return (
        months.withColumn(
            "settled", _day_bitmask(rows, lambda row: row.counted) - F.col("waiting")
        )
        .withColumn("anchors", anchors.cast(_ANCHORS_TYPE))
        .withColumn(
            "others",
            F.transform(F.filter(rows, lambda row: ~is_anchor(row)), mask_path_date),
        )
        .select(
            *MONTH_KEY,
            F.size(rows).alias("observations"),
            F.try_element_at(F.array_compact(anchor_counts), F.lit(-1)).alias(
                "view_count"
            ),
            F.aggregate(
                diffs, F.lit(0).cast("bigint"), lambda acc, diff: acc + diff
            ).alias("inner_gain"),
            _day_bitmask(rows, lambda _: F.lit(True)).alias("days"),
            "anchors",
            F.transform(F.array_distinct("others.file_path"), build_origin).alias(
                "origins"
            ),
            "held",
        )
    )


def get_pending_corrections(monthly: DataFrame) -> DataFrame:
    """Return the null-count corrections not yet applied to the monthly aggregates, each with its ``file_path``."""
    return _explode_monthly_column(monthly, "held")


def union_retained_periods(
    daily: DataFrame, monthly: DataFrame, by_video: bool = False
) -> DataFrame:
    """Union daily and monthly rows. The gain between periods is added here so that it reflects late-arriving rows.

    Set ``by_video`` to skip the shuffle when both inputs are already co-partitioned by video.
    """
    days = daily.select(
        *VIDEO_KEY,
        F.lit("day").alias("grain"),
        F.col("view_date").alias("period_start"),
        F.lit(1).cast("bigint").alias("observations"),
        "view_count",
        F.lit(0).cast("bigint").alias("inner_gain"),
        F.array(F.struct("view_date", "view_count", "file_path")).alias("anchors"),
    )
    periods = days.union(
        monthly.withColumn("grain", F.lit("month")).select(days.columns)
    )
    first_anchor = F.element_at("anchors", 1)
    last_anchor = F.element_at("anchors", -1)
    with_bounds = periods.withColumns(
        {
            "first_day": first_anchor.view_date,
            "opening": first_anchor.view_count,
            "closing": last_anchor.view_count,
        }
    )
    if not by_video:
        with_bounds = repartition_by_row_count(
            with_bounds.drop("anchors"), VIDEO_KEY, periods.count()
        )
    boundary_gain = F.col("opening") - F.lag("closing").over(
        Window.partitionBy(*VIDEO_KEY).orderBy("first_day")
    )
    gain = (F.col("inner_gain") + fill_null(boundary_gain, 0)).alias("view_gain")
    return with_bounds.select(
        "channel",
        "video_id",
        "grain",
        "period_start",
        "observations",
        "view_count",
        gain,
    )
