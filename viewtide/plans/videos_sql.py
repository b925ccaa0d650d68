"""DuckDB SQL equivalents of the video catalog jobs."""

from viewtide.plans.shared_sql import GENRES_CTE, TOKYO_DATE_EXPR

_PUBLISHED_CTE = f"published AS (SELECT *, {TOKYO_DATE_EXPR.format('published_at')} AS published_date FROM videos)"

VIDEO_GENRES = f"WITH {GENRES_CTE} SELECT * FROM genres"

GENRE_PROPAGATION = f"""
WITH RECURSIVE {GENRES_CTE},
members AS (SELECT DISTINCT playlist_id, video_id FROM playlist_entries SEMI JOIN videos USING (video_id)),
reached(video_id, rule_no, hops) USING KEY (video_id) AS (
    SELECT video_id, rule_no, 0 FROM genres WHERE rule_no IS NOT NULL
    UNION ALL
    SELECT other.video_id, min(rule_no), min(hops) + 1
    FROM reached JOIN members own USING (video_id) JOIN members other USING (playlist_id)
    WHERE other.video_id NOT IN (SELECT video_id FROM recurring.reached) GROUP BY other.video_id)
SELECT video_id, channel, coalesce(genre, '未分類') AS genre, hops
FROM videos LEFT JOIN reached USING (video_id) LEFT JOIN genre_rules USING (rule_no)"""

UPLOAD_ACTIVITY_REPORT = f"""
WITH {_PUBLISHED_CTE}
SELECT channel, grain, period, count(*) AS uploads, count(*) FILTER (duration_seconds <= 60) AS shorts,
       uploads - shorts AS regular
FROM (SELECT *, unnest(['year', 'month']) AS grain,
             unnest([strftime(published_date, '%Y'), strftime(published_date, '%Y-%m')]) AS period FROM published)
WHERE published_at IS NOT NULL GROUP BY channel, grain, period"""

UPLOAD_CALENDAR = f"""
WITH {_PUBLISHED_CTE},
calendar AS (
    SELECT channel, DATE '2026-01-01' + unnest(range(181))::INT AS published_date
    FROM (SELECT DISTINCT channel FROM videos))
SELECT channel, published_date AS calendar_date, (isodow(published_date) - 1)::INT AS weekday_no,
       week(published_date)::INT AS week_no, count(video_id) AS uploads
FROM calendar LEFT JOIN published USING (channel, published_date) GROUP BY ALL"""

NEW_ARRIVALS = f"""
WITH {_PUBLISHED_CTE}
SELECT video_id, channel, title, published_date,
       CASE WHEN published_date = '2026-08-26' THEN 'yesterday' WHEN published_date >= '2026-08-24' THEN 'this_week'
            ELSE 'this_month' END AS bucket
FROM published WHERE published_date BETWEEN '2026-08-01' AND '2026-08-26'"""
