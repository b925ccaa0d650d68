"""Test sketches against exact results, and models against held-out data or a brute-force reference."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.builders import (
    make_comment,
    make_watch_event,
    rows,
    make_snapshot,
    parse_utc,
    video,
)
from tests.compare import run_sql, to_tuples
from viewtide.models.forecast import _build_examples
from viewtide.operators.series import add_diffs_with_gap
from viewtide.plans import rankings, trends, trends_sql, videos, viewers


@pytest.fixture(params=["samples", "crowded"])
def data_dir(request, samples, tables):
    """Return the sample tables, or a skewed dataset with edge cases and one channel-month far larger than any sketch."""
    if request.param == "samples":
        return str(samples / "sf0.01")
    rng = random.Random(8)
    snapshots = [make_snapshot(f"v{n}", "20260101", 0) for n in range(30_000)]
    snapshots += [
        make_snapshot(f"v{n}", "20260102", int(rng.paretovariate(0.5)) - 2)
        for n in range(30_000)
    ]
    snapshots += [
        make_snapshot("odd", f"2026010{day}", count, "tiny")
        for day, count in enumerate([9, 1, 2**60, None, 5])
    ]
    authors = [
        None,
        "",
        "@A",
        "@a",
        *(f"@{rng.randrange(40_000)}" for _ in range(60_000)),
    ]
    comments = [make_comment("v0", "", author=author) for author in authors] + [
        make_comment("unknown", "", author="@a")
    ]
    return tables(
        video_snapshots=snapshots, video_comments=comments, videos=[video("v0")]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_gains = {
        row[:2]: row[2]
        for row in to_tuples(run_sql(trends_sql.SORTED_POSITIVE_GAINS, data_dir))
    }
    estimates = rows(trends.approx_gain_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(gains) for group, gains in exact_gains.items()
    }
    for channel, month, size, *quantiles in estimates:
        gains, tolerance = exact_gains[channel, month], 0.002 * size + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in gains
            assert (
                bisect_left(gains, value) + 1 - tolerance
                <= probability * size
                <= bisect_right(gains, value) + tolerance
            )


def test_genre_classifier_beats_majority_class_baseline_on_test_split(spark, samples):
    predictions = videos.genre_classifier(spark, str(samples / "sf0.01")).collect()
    majority_genre = statistics.mode(
        row.rule_genre for row in predictions if row.split == "train"
    )
    held_out = [row for row in predictions if row.split == "test"]
    accuracy = statistics.mean(
        row.predicted_genre == row.rule_genre for row in held_out
    )
    assert (
        accuracy
        > statistics.mean(row.rule_genre == majority_genre for row in held_out) + 0.5
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("pattern", "expected"), [("song", ("music", 1.0)), ("nothing", (None, None))]
)
def test_genre_classifier_handles_one_or_zero_labeled_examples(
    spark, tables, pattern, expected
):
    rules = [{"rule_no": 1, "genre": "music", "patterns": [pattern]}]
    data_dir = tables(
        videos=[video("a", title="song", tags=[None]), video("b")], genre_rules=rules
    )
    assert (
        rows(videos.genre_classifier(spark, data_dir), "predicted_genre", "confidence")
        == [expected] * 2
    )


def test_forecast_error_is_at_most_half_of_median_baseline(spark, samples):
    forecast = rankings.view_forecast(spark, str(samples / "sf0.01")).collect()
    assert all(
        math.isfinite(row.predicted_gain) and row.predicted_gain >= 0
        for row in forecast
    )
    labeled_rows = [row for row in forecast if row.actual_gain is not None]
    actual = [math.log1p(max(row.actual_gain, 0)) for row in labeled_rows]
    error = sum(
        abs(math.log1p(row.predicted_gain) - value)
        for row, value in zip(labeled_rows, actual)
    )
    assert error <= sum(abs(value - statistics.median(actual)) for value in actual) / 2


@pytest.mark.parametrize("video_count", [3, 80], ids=["few examples", "many examples"])
def test_forecast_does_not_leak_data_after_cutoff(spark, tables, video_count):
    def predict_gains(post_cutoff_factor):
        days = {n: f"{date(2026, 8, 21) + timedelta(n):%Y%m%d}" for n in range(-20, 8)}
        snapshots = [
            make_snapshot(
                f"v{v:02d}", day, (30 + n) * v * (post_cutoff_factor if n > 0 else 1)
            )
            for v in range(video_count)
            for n, day in days.items()
        ]
        data_dir = tables(
            video_snapshots=[*snapshots, make_snapshot("w", "20260821", 5)]
        )
        return [
            gain
            for _, gain in rows(
                rankings.view_forecast(spark, data_dir), "video_id", "predicted_gain"
            )
        ]

    baseline = predict_gains(post_cutoff_factor=1)
    assert baseline[:-1] == pytest.approx(
        [7 * v for v in range(video_count)], rel=0.05, abs=0.5
    )
    assert predict_gains(post_cutoff_factor=50) == pytest.approx(baseline)


def test_recommendations_match_brute_force_scoring(spark, tables):
    rng = random.Random(6)
    channel_by_video = {f"v{n:02d}": f"ch{n % 4}" for n in range(40)}
    sizes = [1, 2, 5, 9, 20, 36, 40]
    watched_by_viewer = {
        viewer: set(rng.sample(sorted(channel_by_video), size))
        for viewer, size in enumerate(sizes)
    }
    events = [
        make_watch_event(viewer, v)
        for viewer in watched_by_viewer
        for v in watched_by_viewer[viewer]
    ] * 2 + [make_watch_event(99, "v00", "2026-07-31 15:00")]
    data_dir = tables(
        videos=[video(v, channel) for v, channel in channel_by_video.items()],
        watch_history=events,
    )

    viewer_counts = Counter(
        v for watched in watched_by_viewer.values() for v in watched
    )
    channel_totals = Counter(channel_by_video[v] for v in viewer_counts.elements())
    expected = []
    for viewer, watched in watched_by_viewer.items():
        channel_affinity = Counter(channel_by_video[v] for v in watched)
        scores = {
            v: channel_affinity[channel_by_video[v]]
            / len(watched)
            * viewer_counts[v]
            / channel_totals[channel_by_video[v]]
            or -1 / viewer_counts[v]
            for v in viewer_counts.keys() - watched
        }
        top_videos = sorted(scores, key=lambda v: (-scores[v], v))[:10]
        expected += [(viewer, rank, v) for rank, v in enumerate(top_videos, start=1)]
    assert (
        rows(
            viewers.unwatched_recommendations(spark, data_dir),
            "viewer_id",
            "rank_no",
            "video_id",
        )
        == expected
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, samples):
    data_dir = str(samples / "sf0.1")
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    plays_df = viewers.watch_history_match(spark, data_dir)
    for viewer, watched_at, video_id in rows(
        plays_df, "viewer_id", "watched_at", "video_id"
    ):
        (train if watched_at < parse_utc("2026-07-31 15:00") else held_out)[viewer].add(
            video_id
        )
    for viewer, video_id in rows(
        viewers.unwatched_recommendations(spark, data_dir), "viewer_id", "video_id"
    ):
        recommended[viewer].add(video_id)
    popular = [
        v
        for v, _ in Counter(
            v for watched in train.values() for v in watched
        ).most_common()
    ]
    baseline_hits = sum(
        bool(held_out[u].intersection([v for v in popular if v not in train[u]][:10]))
        for u in train
    )
    assert sum(bool(held_out[u] & recommended[u]) for u in train) > 1.5 * baseline_hits


@pytest.mark.parametrize(("horizon", "lookback_days"), [(7, 28), (3, 5)])
def test_forecast_examples_have_exact_medians_without_exploding_series(
    spark, horizon, lookback_days
):
    rng = random.Random(1)
    last_cutoff = date(2026, 8, 21)
    views = {
        day: rng.randrange(1000)
        for day in range(-70, horizon + 1)
        if rng.random() < 0.8
    }
    days = list(views)
    rates = {
        day: (views[day] - views[prev_day]) / (day - prev_day)
        for prev_day, day in zip(days, days[1:])
    }

    def build_expected_example(cutoff):
        window_sizes = (min(size, lookback_days) for size in (3, 7, lookback_days))
        windows = (
            [rate for day, rate in rates.items() if 0 <= cutoff - day < size]
            for size in window_sizes
        )
        gain = (
            views[cutoff + horizon] - views[cutoff]
            if cutoff + horizon in views
            else None
        )
        medians = (statistics.median(window) if window else None for window in windows)
        return "v", "ch", last_cutoff + timedelta(cutoff), views[cutoff], gain, *medians

    series_rows = [
        ("v", "ch", last_cutoff + timedelta(day), count) for day, count in views.items()
    ]
    series_df = spark.createDataFrame(
        series_rows,
        "video_id string, channel string, view_date date, view_count bigint",
    )
    examples_df = _build_examples(
        add_diffs_with_gap(series_df), last_cutoff, horizon, lookback_days
    ).dropna(subset=["views_at_cutoff"])
    assert rows(examples_df) == [
        build_expected_example(day) for day in days if day <= 0 and day % horizon == 0
    ]
    assert "Generate" not in examples_df._jdf.queryExecution().executedPlan().toString()
