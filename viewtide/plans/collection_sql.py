"""DuckDB reference queries for the collection jobs."""

from viewtide.plans.shared_sql import CATALOGS_CTE, PAGES_CTE, RUNS_CTE, TOKYO_DATE_EXPR

DAILY_STATS_INGEST = f"""
WITH {RUNS_CTE}
SELECT channel, run_date - 1 AS view_date, video_id, counters[1] AS view_count, counters[2] AS like_count,
       counters[3] AS comment_count, 'https://video.example/watch?v=' || video_id AS video_url
FROM collected SEMI JOIN channels USING (channel)"""

MANUAL_COLLECT_DUAL_WRITE = f"""
WITH {RUNS_CTE}
SELECT unnest(['primary', 'flat']) AS root, *
FROM (SELECT channel, run_date AS view_date, count(*) AS row_count, coalesce(sum(counters[1]), 0)::BIGINT AS view_sum
      FROM collected SEMI JOIN channels USING (channel) GROUP BY ALL)"""

SCHEDULED_RUN_REPORT = f"""
WITH {RUNS_CTE}, {CATALOGS_CTE},
expected AS (SELECT channel, unnest((SELECT list(DISTINCT run_date) FROM runs)) AS run_date FROM channels),
sizes AS (
    SELECT channel, run_date, count(*) FILTER (resource = 'statistics') AS video_count
    FROM winners LEFT JOIN items USING (channel, run_at) GROUP BY ALL),
outcomes AS (
    SELECT run_date, channel, count(run_at) AS attempts, count(*) FILTER (NOT succeeded) AS failed_attempts,
           CASE WHEN bool_or(succeeded) THEN 'ok' WHEN count(run_at) = 0 THEN 'missing' ELSE 'failed' END AS status
    FROM expected LEFT JOIN runs USING (channel, run_date) GROUP BY ALL)
SELECT run_date - 1 AS view_date, channel, status, attempts, failed_attempts, video_count,
       bool_and(status = 'ok') OVER (PARTITION BY run_date) AS day_ok,
       run_date IN (SELECT {TOKYO_DATE_EXPR.format("fetched_at")} FROM catalogs) AS catalog_ok
FROM outcomes LEFT JOIN sizes USING (channel, run_date)"""

CHANNEL_LOOKUP = f"""
WITH {PAGES_CTE},
newest AS (
    SELECT channel, request_key AS channel_id, good, json_array_length(document, '$.items') AS found,
           document ->> '$.items[0].snippet.title' AS title,
           nullif(document ->> '$.items[0].contentDetails.relatedPlaylists.uploads', '') AS uploads_playlist_id
    FROM pages WHERE resource = 'channel'
    QUALIFY row_number() OVER (PARTITION BY channel, request_key ORDER BY run_at DESC, page_no) = 1)
SELECT channel, channel_id,
       CASE WHEN good IS NULL THEN 'no_response' WHEN NOT good THEN 'failed' WHEN coalesce(found, 0) = 0
            THEN 'not_found' WHEN uploads_playlist_id IS NULL THEN 'no_uploads' ELSE 'ok' END AS status,
       title, uploads_playlist_id
FROM channels LEFT JOIN newest USING (channel, channel_id)"""

ARRIVAL_CHECK = """
WITH expected AS (
    SELECT *, root || '/' || if(root = 'flat', '', channel || '/') || channel || '_video_statistics_20260106.csv'
              AS file_path
    FROM (SELECT channel, unnest(['primary', 'flat']) AS root FROM channels))
SELECT channel, root, file_path, modified_at IS NOT NULL AS arrived,
       round_even(size_bytes * 10 / 1024, 0) / 10 AS size_kb
FROM expected LEFT JOIN snapshot_files USING (file_path)"""
