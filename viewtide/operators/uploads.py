"""Upload activity metrics by channel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import (
    TOKYO_TZ,
    Period,
    local_date,
    week_number,
    year_month,
)
from viewtide.functions.videos import is_short


def uploads_by_month_type(videos: DataFrame, zone: str = TOKYO_TZ) -> DataFrame:
    """Count total, Shorts (by duration) and regular uploads per channel and month (``period``) with uploads."""
    dated_videos = videos.dropna(subset=["published_at"])
    return dated_videos.groupBy(
        "channel", year_month(local_date("published_at", zone)).alias("period")
    ).agg(
        F.count("*").alias("uploads"),
        F.count_if(is_short("duration_seconds")).alias("shorts"),
        F.count_if(~is_short("duration_seconds")).alias("regular"),
    )


def uploads_by_year(monthly_uploads: DataFrame) -> DataFrame:
    """Roll up the output of ``uploads_by_month_type`` to yearly totals."""
    return monthly_uploads.groupBy(
        "channel", F.substring_index("period", "-", 1).alias("period")
    ).agg(*(F.sum(name).alias(name) for name in ("uploads", "shorts", "regular")))


def upload_calendar(
    videos: DataFrame, period: Period, zone: str = TOKYO_TZ
) -> DataFrame:
    """Return zero-filled daily upload counts per channel over ``period``, with heat map coordinates."""
    upload_date = local_date("published_at", zone).alias("calendar_date")
    uploads = (
        videos.filter(period.covers_instant("published_at", zone))
        .groupBy("channel", upload_date)
        .count()
    )
    date_spine = F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
    calendar = (
        videos.select("channel").distinct().withColumn("calendar_date", date_spine)
    )
    return calendar.join(uploads, ["channel", "calendar_date"], "left").select(
        "channel",
        "calendar_date",
        F.weekday("calendar_date").alias("weekday_no"),
        week_number("calendar_date", period.first.year).alias("week_no"),
        F.zeroifnull("count").alias("uploads"),
    )


def new_arrivals(videos: DataFrame, today: date, zone: str = TOKYO_TZ) -> DataFrame:
    """Return recent videos with their first matching ``bucket``: ``yesterday``, ``this_week`` or ``this_month``.

    Weeks start on Monday. Today is excluded because the nightly catalog does not contain today's videos yet.
    """
    yesterday = today - timedelta(1)
    week_start = today - timedelta(today.weekday())
    month_start = today.replace(day=1)
    recent = videos.filter(
        Period(min(yesterday, week_start, month_start), yesterday).covers_instant(
            "published_at", zone
        )
    )
    day = local_date("published_at", zone)
    bucket = (
        F.when(day == yesterday, "yesterday")
        .when(day >= week_start, "this_week")
        .otherwise("this_month")
    )
    return recent.withColumns({"published_date": day, "bucket": bucket})
