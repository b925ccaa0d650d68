"""DuckDB reference queries for the catalog jobs."""

from viewtide.plans.shared_sql import CATALOGS_CTE

CATALOG_DOCUMENT_AUDIT = f"""
WITH {CATALOGS_CTE},
valid AS (
    SELECT feed, fetched_at, len(listed) AS video_count, document ->> 'updated_at' AS updated_at,
           coalesce(updated_at = lag(updated_at) OVER (PARTITION BY feed ORDER BY fetched_at), false) AS stale
    FROM catalogs)
SELECT feed, fetched_at,
       CASE WHEN body IS NULL THEN 'no_body' WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN video_count IS NULL THEN 'no_videos' ELSE 'valid' END AS verdict,
       video_count, updated_at, stale
FROM fetches LEFT JOIN valid USING (feed, fetched_at)"""

CATALOG_PUBLISH = f"""
WITH {CATALOGS_CTE}
SELECT feed, video ->> 'videoId' AS video_id, video ->> 'channel' AS channel, video ->> 'title' AS title,
       try_cast(video ->> 'publishedAt' AS TIMESTAMPTZ) AS published_at,
       try_cast(video ->> 'durationSec' AS BIGINT) AS duration_seconds,
       try_cast(video ->> 'isShort' AS BOOLEAN) AS is_short, video ->> 'thumbnail' AS thumbnail_url,
       try_cast(video -> 'tags' AS VARCHAR[]) AS tags, try_cast(video ->> 'available' AS BOOLEAN) AS available
FROM elements QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed)"""

CATALOG_CHANGE_LOG = f"""
WITH {CATALOGS_CTE},
listings AS (
    SELECT feed, fetched_at, count(*) AS total_videos, count(*) FILTER ((video ->> 'isShort') = 'true') AS shorts_count,
           list_sort(list_distinct(list(video ->> 'videoId'))) AS ids
    FROM elements GROUP BY ALL),
compared AS (
    SELECT *, [id FOR id IN ids IF NOT list_contains(earlier, id)] AS new_ids,
           [id FOR id IN earlier IF NOT list_contains(ids, id)] AS deleted_ids
    FROM (SELECT *, coalesce(lag(ids) OVER (PARTITION BY feed ORDER BY fetched_at), []) AS earlier FROM listings))
SELECT feed, fetched_at, total_videos, shorts_count, len(new_ids) AS new_count, len(deleted_ids) AS deleted_count,
       new_ids, deleted_ids
FROM compared"""

CATALOG_HISTORY = f"""
WITH {CATALOGS_CTE},
timeline AS (SELECT feed, fetched_at, row_number() OVER (PARTITION BY feed ORDER BY fetched_at) AS step FROM catalogs),
seen AS (
    SELECT feed, fetched_at, step, video ->> 'videoId' AS video_id, video ->> 'title' AS title,
           try_cast(video ->> 'available' AS BOOLEAN) AS available
    FROM elements JOIN timeline USING (feed, fetched_at) WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, fetched_at, video_id ORDER BY place DESC) = 1),
versions AS (
    SELECT feed, video_id, title, available, stretch, min(fetched_at) AS valid_from, max(step) + 1 AS step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY feed, video_id, title, available ORDER BY step) AS stretch
          FROM seen)
    GROUP BY ALL)
SELECT feed, video_id, valid_from, timeline.fetched_at AS valid_to, versions.title, versions.available,
       CASE WHEN seen.fetched_at IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM versions LEFT JOIN timeline USING (feed, step) LEFT JOIN seen USING (feed, step, video_id)"""
