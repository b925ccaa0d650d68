"""DuckDB SQL reference queries for the ranking jobs."""

from viewtide.plans.shared_sql import (
    DIFF_COLUMNS,
    DIFFS_CTE,
    SERIES_CTE,
    TOKYO_DATE_EXPR,
    VIDEO_WINDOW,
)

_COMMON_DAYS_CTE = f"""{DIFFS_CTE},
common AS (
    SELECT view_date, (row_number() OVER (ORDER BY view_date DESC) - 1)::INT AS recency, count(*) OVER () AS common_days
    FROM series GROUP BY view_date HAVING count(DISTINCT channel) = (SELECT count(DISTINCT channel) FROM series)),
shared AS (SELECT * FROM series JOIN common USING (view_date)),
three_days AS (
    SELECT channel, video_id, v0.view_date, v0.view_count - v1.view_count AS increase_latest,
           v1.view_count - v2.view_count AS increase_previous, increase_latest - increase_previous AS acceleration
    FROM shared v0 JOIN shared v1 USING (channel, video_id) JOIN shared v2 USING (channel, video_id)
    WHERE v0.recency = 0 AND v1.recency = 1 AND v2.recency = 2),
two_days AS (
    SELECT channel, video_id, v0.view_count - v1.view_count AS gain
    FROM shared v0 JOIN shared v1 USING (channel, video_id) WHERE v0.recency = 0 AND v1.recency = 1),
surges AS (
    SELECT channel, video_id, gain, coalesce(mean, 0) AS baseline_mean, coalesce(middle, 0) AS baseline_median,
           gain / (baseline_mean + 1) AS score_mean, gain / (baseline_median + 1) AS score_median
    FROM two_days LEFT JOIN (
        SELECT channel, video_id, sum(view_diff)::DOUBLE / count(*) AS mean, median(view_diff) AS middle
        FROM diffs WHERE view_diff > 0 GROUP BY ALL) USING (channel, video_id))"""

LATEST_COMMON_SNAPSHOTS = f"""
WITH {_COMMON_DAYS_CTE}
SELECT channel, video_id, view_date, recency, common_days, view_count, like_count, comment_count
FROM shared WHERE recency < 2 AND common_days >= 2"""

DAILY_DIFF = f"WITH {_COMMON_DAYS_CTE} SELECT * FROM two_days"

DAILY_ACCELERATION = f"WITH {_COMMON_DAYS_CTE} SELECT * FROM three_days"

SURGE_SCORES = f"WITH {_COMMON_DAYS_CTE} SELECT * FROM surges"

DAILY_RANKING_REPORT = f"""
WITH {_COMMON_DAYS_CTE},
forty AS (SELECT * FROM two_days QUALIFY row_number() OVER (PARTITION BY channel ORDER BY gain DESC, video_id) <= 40),
entries AS (
    SELECT if(duration_seconds <= 60, 'shorts', 'long_form') AS board, forty.*, gain::DOUBLE AS score
    FROM forty JOIN videos USING (video_id) WHERE duration_seconds IS NOT NULL
    UNION ALL SELECT 'surge_mean', channel, video_id, gain, score_mean FROM surges
    UNION ALL SELECT 'surge_median', channel, video_id, gain, score_median FROM surges
    UNION ALL SELECT 'acceleration', channel, video_id, increase_latest, acceleration FROM three_days)
SELECT board, e.channel,
       (row_number() OVER (PARTITION BY board, if(board = 'acceleration', '', e.channel)
                           ORDER BY score DESC, e.channel, video_id))::INT AS rank_no,
       video_id, coalesce(title, video_id) AS title, gain, score
FROM entries e LEFT JOIN videos USING (video_id) WHERE score IS NOT NULL
QUALIFY rank_no <= if(board = 'acceleration', 20, 10)"""

VIEW_TREND_REPORT = f"""
WITH {SERIES_CTE},
diffs AS (
    SELECT *, {DIFF_COLUMNS}, max(view_date) OVER (PARTITION BY channel) AS latest
    FROM series WHERE year(view_date) IN (2025, 2026) {VIDEO_WINDOW}),
entries AS (
    SELECT channel, video_id, unnest(['views', 'likes', 'comments']) AS board,
           coalesce(unnest([sum(view_diff), sum(like_diff), sum(comment_diff)]), 0)::BIGINT AS score
    FROM diffs WHERE last_day(view_date) + 1 = date_trunc('month', latest) GROUP BY channel, video_id
    UNION ALL
    SELECT channel, video_id, 'momentum', if(diff_days <= 2, view_diff - lag(view_diff) OVER video, NULL)
    FROM diffs {VIDEO_WINDOW} QUALIFY view_date = latest)
SELECT e.channel, board,
       (row_number() OVER (PARTITION BY e.channel, board ORDER BY score DESC, video_id))::INT AS rank_no,
       video_id, coalesce(title, video_id) AS title, score
FROM entries e LEFT JOIN videos USING (video_id) QUALIFY rank_no <= 10"""

DAILY_LEADERS = f"""
WITH {DIFFS_CTE}
SELECT view_date,
       (row_number() OVER (PARTITION BY view_date ORDER BY view_diff DESC, diffs.channel, video_id))::INT AS rank_no,
       diffs.channel, video_id, title, view_count, view_diff, diff_days
FROM diffs LEFT JOIN videos USING (video_id) QUALIFY rank_no <= 20"""

DAY_TOP_TWENTY = f"""
WITH {DIFFS_CTE}
SELECT (row_number() OVER (ORDER BY view_diff DESC, diffs.channel, video_id))::INT AS rank_no, view_date,
       diffs.channel, video_id, title, view_count, view_diff
FROM diffs LEFT JOIN videos USING (video_id) WHERE view_date = (SELECT max(view_date) FROM series)
QUALIFY rank_no <= 20"""

LABELLED_VIDEO_CARDS = f"""
WITH {DIFFS_CTE}
SELECT diffs.channel, video_id, view_date, coalesce(nullif(title[:55], ''), video_id) AS short_title,
       {TOKYO_DATE_EXPR.format("published_at")} AS published_date,
       CASE WHEN duration_seconds <= 60 THEN 'Shorts' WHEN duration_seconds > 60 THEN 'Long-form' ELSE 'Unknown' END
           AS video_type,
       'https://video.example/watch?v=' || video_id AS video_url,
       coalesce(thumbnail, 'https://img.example/vi/' || nullif(video_id, '') || '/hqdefault.jpg') AS thumbnail_url,
       coalesce(if(view_diff < 0, '-', '+') || format('{{:,}}', abs(view_diff)), 'N/A') AS gain_label
FROM diffs LEFT JOIN videos USING (video_id)
QUALIFY view_date = max(view_date) OVER (PARTITION BY diffs.channel, video_id)"""
