"""DuckDB SQL reference queries for the trend jobs."""

from viewtide.plans.shared_sql import DIFFS_CTE, GAINS_CTE, SERIES_CTE, VIDEO_WINDOW

VIDEO_TRENDS = f"""
WITH {DIFFS_CTE}
SELECT channel, video_id, view_date, view_count, like_count, comment_count, view_diff, like_diff, comment_diff,
       1000000 - view_count AS views_to_target
FROM diffs WHERE year(view_date) = 2026"""

VIEW_MILESTONES = f"""
WITH {SERIES_CTE},
counted AS (
    SELECT *, unnest([10000, 100000, 1000000, 10000000])::BIGINT AS milestone FROM series WHERE view_count IS NOT NULL),
reached AS (
    SELECT channel, video_id, milestone, min(view_date) AS reached_on, arg_min(view_count, view_date) AS views
    FROM counted WHERE view_count >= milestone GROUP BY ALL)
SELECT channel, video_id, milestone, reached_on, max(view_date) AS last_below, views AS view_count
FROM reached JOIN counted USING (channel, video_id, milestone) WHERE view_date < reached_on GROUP BY ALL"""

PERIOD_SLICE = f"""
WITH {DIFFS_CTE}
SELECT diffs.channel, video_id, view_date, coalesce(title, 'Unknown') AS title, view_count, like_count, comment_count,
       view_diff
FROM diffs LEFT JOIN videos USING (video_id) WHERE view_date >= (SELECT max(view_date) FROM series) - 30"""

INTERPOLATED_DAILY_VIEWS = f"""
WITH {DIFFS_CTE},
calendar AS (
    SELECT channel, video_id, unnest(generate_series(min(view_date), max(view_date), INTERVAL 1 DAY))::DATE AS view_date
    FROM series GROUP BY channel, video_id),
known AS (SELECT channel, video_id, view_date, view_date AS day, view_diff FROM diffs WHERE view_diff IS NOT NULL)
SELECT channel, video_id, view_date,
       CASE WHEN later.day IS NULL OR later.day = earlier.day THEN earlier.view_diff::DOUBLE
            ELSE earlier.view_diff
                 + (later.view_diff - earlier.view_diff) * (view_date - earlier.day) / (later.day - earlier.day)
       END AS daily_views, if(earlier.day = view_date, 'actual', 'estimated') AS data_type
FROM (SELECT calendar.*, (a.day, a.view_diff)::STRUCT(day DATE, view_diff BIGINT) AS earlier,
             (b.day, b.view_diff)::STRUCT(day DATE, view_diff BIGINT) AS later
      FROM calendar
      ASOF LEFT JOIN known a
        ON a.channel = calendar.channel AND a.video_id = calendar.video_id AND calendar.view_date >= a.day
      ASOF LEFT JOIN known b
        ON b.channel = calendar.channel AND b.video_id = calendar.video_id AND calendar.view_date <= b.day)"""

DIFF_ANOMALIES = f"""
WITH {DIFFS_CTE}
SELECT channel, video_id, view_date, view_count, view_diff, diff_days FROM diffs WHERE view_diff < 0 OR diff_days > 2"""

MONTHLY_GAINS = f"""
WITH {DIFFS_CTE},
months AS (SELECT channel, date_trunc('month', max(view_date))::DATE - 1 AS month_end FROM series GROUP BY ALL)
SELECT channel, video_id, date_trunc('month', month_end)::DATE AS month_start, month_end,
       coalesce(sum(view_diff), 0)::BIGINT AS views_gain, coalesce(sum(like_diff), 0)::BIGINT AS likes_gain,
       coalesce(sum(comment_diff), 0)::BIGINT AS comments_gain
FROM diffs JOIN months USING (channel) WHERE last_day(view_date) = month_end GROUP BY ALL"""

PERIOD_GAINS = f"WITH {GAINS_CTE} SELECT * FROM gains"

RECENT_GAINS = f"""
WITH {DIFFS_CTE},
kept AS (SELECT * FROM diffs QUALIFY view_date >= max(view_date) OVER (PARTITION BY channel) - 2)
SELECT channel, video_id, view_date, view_count, view_diff, view_diff - earlier AS diff_delta,
       round_even(diff_delta / nullif(earlier, 0) * 100 * 10, 0) / 10 AS diff_delta_pct,
       coalesce(['down', 'flat', 'up'][sign(diff_delta_pct) + 2], 'unknown') AS direction
FROM (SELECT *, lag(view_diff) OVER video AS earlier FROM kept {VIDEO_WINDOW})"""

PERIOD_TOTALS = f"""
WITH {DIFFS_CTE},
scoped AS (SELECT * REPLACE (unnest([channel, '(all)']) AS channel) FROM diffs)
SELECT channel, grain, date_trunc(grain, view_date)::DATE AS period_start, count(*) AS row_count,
       coalesce(sum(view_count), 0)::BIGINT AS view_sum, coalesce(sum(like_count), 0)::BIGINT AS like_sum,
       coalesce(sum(comment_count), 0)::BIGINT AS comment_sum, coalesce(sum(view_diff), 0)::BIGINT AS view_diff_sum
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM scoped) GROUP BY ALL"""

WINDOW_COVERAGE = f"""
WITH {SERIES_CTE}
SELECT channel, min(view_date) AS first_date, max(view_date) AS last_date,
       (count(DISTINCT view_date) FILTER (view_date BETWEEN '2026-01-01' AND '2026-08-11'))::INT AS collected_days,
       (least(last_date, DATE '2026-08-11') - DATE '2026-01-01' + 1)::INT AS expected_days,
       collected_days * 5 < expected_days * 4 AS low_coverage
FROM series GROUP BY channel"""

CHANNEL_FRESHNESS = f"""
WITH {SERIES_CTE},
everything AS (
    SELECT channel, view_date FROM series UNION ALL BY NAME
    SELECT channel, video_id, is_short FROM videos UNION ALL BY NAME SELECT channel FROM channels)
SELECT channel, count(view_date) AS row_count, max(view_date) AS latest_date,
       ((SELECT max(view_date) FROM series) - latest_date)::INT AS days_behind, count(video_id) AS video_count,
       count(*) FILTER (is_short) AS shorts_count
FROM everything GROUP BY channel"""

# The values whose quantiles approx_gain_quantiles estimates.
SORTED_POSITIVE_GAINS = f"""
WITH {DIFFS_CTE}
SELECT channel, strftime(view_date, '%Y-%m') AS year_month, list(view_diff ORDER BY view_diff) AS gains
FROM (SELECT * REPLACE (unnest([channel, '(all)']) AS channel) FROM diffs WHERE view_diff > 0) GROUP BY ALL"""
