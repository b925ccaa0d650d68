"""Forecast each video's view gain from historical growth."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import total
from viewtide.functions.dates import Period, local_date
from viewtide.operators.series import (
    VIDEO_KEY,
    build_daily_series,
    is_in_periods,
    add_diffs_with_gap,
)
from viewtide.workspace import materialize

_RIDGE_PENALTY = 1.0
# Cap on the predicted log gain. It exceeds any real counter and keeps extrapolations finite.
_MAX_LOG_GAIN = 40.0


def _log_gain(gain: Column) -> Column:
    return F.log1p(F.greatest(gain, F.lit(0.0)))


def _aggregate_over_days(agg_expr: str, start_offset: int, end_offset: int) -> Column:
    """Aggregate a video's rows over a window of day offsets. Uses SQL because only SQL supports date range frames."""
    frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
    return F.expr(
        f"{agg_expr} OVER (PARTITION BY {', '.join(VIDEO_KEY)} ORDER BY view_date {frame})"
    )


def _median(sorted_col: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_col)
    return (
        F.get(sorted_col, F.shiftright(size - 1, 1))
        + F.get(sorted_col, F.shiftright(size, 1))
    ) / 2


def _build_examples(
    diffs: DataFrame, last_cutoff: date, horizon: int, lookback_days: int
) -> DataFrame:
    """Build one example per video and ``cutoff`` with its view count, median daily rates and subsequent gain.

    Cutoffs are ``horizon`` days apart. Window functions avoid duplicating a row for each cutoff it contributes to.
    """
    spans = {
        "latest_rate": min(3, lookback_days),
        "week_rate": min(7, lookback_days),
        "long_rate": lookback_days,
    }
    windowed = diffs.withColumn("rate", F.col("view_diff") / F.col("diff_days")).select(
        *VIDEO_KEY,
        F.col("view_date").alias("cutoff"),
        F.col("view_count").alias("views_at_cutoff"),
        _aggregate_over_days("max(view_count)", horizon, horizon).alias("later_views"),
        *(
            _aggregate_over_days("collect_list(rate)", 1 - days, 0).alias(name)
            for name, days in spans.items()
        ),
    )
    offset = F.datediff(F.lit(last_cutoff), "cutoff")
    examples = windowed.filter((offset >= 0) & (offset % horizon == 0)).withColumns(
        {name: F.sort_array(name) for name in spans}
    )
    gain = (F.col("later_views") - F.col("views_at_cutoff")).alias("actual_gain")
    return examples.select(
        *VIDEO_KEY,
        "cutoff",
        "views_at_cutoff",
        gain,
        *(_median(name).alias(name) for name in spans),
    )


def _build_features(horizon: int) -> list[Column]:
    """Build the features: log gains implied by three recent rates, log views, log age, inverse age and an intercept."""
    age = F.greatest(F.datediff("cutoff", local_date("published_at")), F.lit(0)) + 1
    age = F.when(F.col("published_at").isNull(), 365).otherwise(age)
    long_rate = F.coalesce("long_rate", F.col("views_at_cutoff") / age)
    week_rate = F.coalesce("week_rate", long_rate)
    latest_rate = F.coalesce("latest_rate", week_rate)
    implied_gains = [
        _log_gain(rate * horizon) for rate in (week_rate, latest_rate, long_rate)
    ]
    return [
        *implied_gains,
        _log_gain(F.col("views_at_cutoff")),
        F.log(age),
        1 / age,
        F.lit(1.0),
    ]


def _fit_ridge(
    examples: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Solve the normal equations for the ridge regression weights. All weights are 0 if there are no examples."""
    names = [f"x{i}" for i in range(len(features) + 1)]
    products = (
        total(F.col(left) * F.col(right)) for left in names[:-1] for right in names
    )
    sums = np.reshape(
        examples.select(*features, target).toDF(*names).agg(*products).first(),
        (len(features), -1),
    )
    return np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    ).tolist()


def forecast_gains(
    snapshots: DataFrame,
    videos: DataFrame,
    cutoff: date,
    horizon: int = 7,
    lookback_days: int = 28,
) -> DataFrame:
    """Return ``predicted_gain`` and ``actual_gain`` over ``horizon`` days for videos with a view count on ``cutoff``.

    The baseline extrapolates last week's rate, and a ridge regression fits its residuals on a log scale, so a small
    training set gives a small correction. Training examples use earlier cutoffs, every ``horizon`` days through the
    full history. Their labels are known by ``cutoff``, so no future data leaks into the model.
    """
    diffs = add_diffs_with_gap(
        build_daily_series(
            snapshots.filter(
                is_in_periods(Period(date.min, cutoff + timedelta(horizon)))
            )
        )
    )
    examples = _build_examples(diffs, cutoff, horizon, lookback_days).dropna(
        subset=["views_at_cutoff"]
    )
    examples = materialize(
        examples.join(videos.select("video_id", "published_at"), "video_id", "left")
    )
    features = _build_features(horizon)
    baseline = features[0]
    training_set = examples.filter(
        (F.col("cutoff") < cutoff) & F.col("actual_gain").isNotNull()
    )
    weights = _fit_ridge(
        training_set, features, _log_gain(F.col("actual_gain")) - baseline
    )
    log_gain = baseline + sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    predicted = F.expm1(F.least(F.greatest(log_gain, F.lit(0.0)), F.lit(_MAX_LOG_GAIN)))
    return examples.filter(F.col("cutoff") == cutoff).select(
        "channel",
        "video_id",
        "views_at_cutoff",
        "actual_gain",
        predicted.alias("predicted_gain"),
    )
