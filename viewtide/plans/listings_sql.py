"""DuckDB SQL equivalents of the video master and playlist jobs."""

from viewtide.plans.shared_sql import PAGES_CTE

_LISTING_CTE_TEMPLATE = """
latest AS (
    SELECT channel, max(run_at) AS run_at
    FROM (SELECT channel, run_at FROM pages WHERE resource IN ({needed}) GROUP BY ALL
          HAVING bool_and(good) AND bool_or(resource = [{needed}][1]))
    GROUP BY ALL),
listed AS (
    SELECT *, coalesce(item ->> '$.contentDetails.videoId', item ->> '$.snippet.resourceId.videoId') AS video_id,
           item ->> 'id' AS id, item ->> '$.snippet.title' AS title
    FROM items JOIN latest USING (channel, run_at)),
uploads AS (
    SELECT * FROM listed WHERE resource = 'uploads' AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, video_id ORDER BY page_no, item_no) = 1),
playlists AS (
    SELECT * FROM listed WHERE resource = 'playlists' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY page_no, item_no) = 1),
entries AS (
    SELECT p.channel, p.id AS playlist_id, p.title AS playlist_title, i.video_id,
           (i.item ->> '$.snippet.position')::INT AS item_position
    FROM playlists p JOIN listed i ON i.resource = 'playlist_items' AND i.channel = p.channel AND i.request_key = p.id
    WHERE (p.channel, p.run_at, p.id) NOT IN (
        SELECT (channel, run_at, request_key) FROM pages WHERE resource = 'playlist_items' AND NOT good))"""

_PLAYLISTS_CTE = _LISTING_CTE_TEMPLATE.format(needed="'playlists'")
_MASTER_CTE = _LISTING_CTE_TEMPLATE.format(needed="'uploads', 'details'")
_EXPORT_CTE = _LISTING_CTE_TEMPLATE.format(
    needed="'uploads', 'playlists', 'playlist_items'"
)

_DURATION_SECONDS_EXPR = """
    CASE WHEN duration <> '' THEN
        ('0' || regexp_extract(duration, '([0-9]+)H', 1))::BIGINT * 3600
        + ('0' || regexp_extract(duration, '([0-9]+)M', 1))::BIGINT * 60
        + ('0' || regexp_extract(duration, '([0-9]+)S', 1))::BIGINT END"""

VIDEO_MASTER_BUILD = f"""
WITH {PAGES_CTE}, {_MASTER_CTE},
details AS (
    SELECT channel, id AS video_id, item ->> '$.contentDetails.duration' AS duration FROM listed
    WHERE resource = 'details'
    QUALIFY row_number() OVER (PARTITION BY channel, id ORDER BY page_no DESC, item_no DESC) = 1)
SELECT channel, video_id, title,
       strftime((item ->> '$.contentDetails.videoPublishedAt')::TIMESTAMP + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S+09:00')
           AS published_jst,
       {_DURATION_SECONDS_EXPR} AS duration_seconds, coalesce(duration_seconds <= 60, false) AS is_short
FROM uploads LEFT JOIN details USING (channel, video_id)"""

PLAYLIST_MAP_BUILD = f"WITH {PAGES_CTE}, {_PLAYLISTS_CTE} SELECT * FROM entries WHERE video_id IS NOT NULL"

PLAYLIST_MAP_CACHED = f"""
WITH {PAGES_CTE}, {_PLAYLISTS_CTE},
maps AS (
    SELECT channel, playlist_id, playlist_title FROM playlist_entries UNION ALL
    SELECT channel, playlist_id, playlist_title FROM entries ANTI JOIN playlist_entries USING (channel))
SELECT channel,
       CASE WHEN channel IN (SELECT channel FROM playlist_entries) THEN 'saved'
            WHEN channel IN (SELECT channel FROM latest) THEN 'built' ELSE 'none' END AS origin,
       count(playlist_id) AS entry_count, count(DISTINCT nullif(playlist_title, '')) AS title_count
FROM channels LEFT JOIN maps USING (channel) GROUP BY channel"""

VIDEO_PLAYLIST_EXPORT = f"""
WITH {PAGES_CTE}, {_EXPORT_CTE}
SELECT channel, video_id, title AS video_title, playlist_id, playlist_title AS playlist_name
FROM uploads LEFT JOIN entries USING (channel, video_id)"""

VIDEO_DETAILS_LOOKUP = f"""
WITH {PAGES_CTE},
newest AS (
    SELECT item, item ->> 'id' AS video_id, item ->> '$.contentDetails.duration' AS duration FROM items
    WHERE resource = 'details' AND video_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY video_id ORDER BY run_at DESC, page_no DESC, item_no DESC, channel DESC, request_key DESC))
SELECT video_id, item ->> '$.snippet.title' AS title, (item ->> '$.snippet.publishedAt')::TIMESTAMPTZ AS published_at,
       {_DURATION_SECONDS_EXPR} AS duration_seconds,
       CASE WHEN duration_seconds <= 60 THEN 'Shorts' WHEN duration_seconds > 60 THEN 'Long-form' ELSE 'Unknown' END
           AS video_type
FROM newest"""

PLAYLIST_LISTING = f"""
WITH {PAGES_CTE}, {_PLAYLISTS_CTE}
SELECT channel, id AS playlist_id, title AS playlist_title,
       coalesce(item ->> '$.snippet.description', '') AS playlist_description,
       (item ->> '$.contentDetails.itemCount')::BIGINT AS item_count
FROM playlists"""

PLAYLIST_SIZES = """
SELECT channel, playlist_title, count(*) AS entry_count, count(DISTINCT video_id) AS video_count,
       count(*) OVER (PARTITION BY channel) AS channel_titles
FROM playlist_entries WHERE playlist_title <> '' GROUP BY channel, playlist_title"""

PLAYLIST_FAMILIES = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT a.playlist_id AS source, b.playlist_id AS target
    FROM playlist_entries a JOIN playlist_entries b USING (video_id)),
reach AS (
    SELECT source AS origin, source AS playlist_id FROM links UNION
    SELECT origin, target FROM reach JOIN links ON source = playlist_id WHERE origin < target),
families AS (SELECT playlist_id, min(origin) AS family_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT family_id, count(DISTINCT playlist_id) AS family_playlists, count(DISTINCT video_id) AS family_videos
    FROM families JOIN playlist_entries USING (playlist_id) GROUP BY ALL)
SELECT playlist_id, family_id, family_playlists, family_videos FROM families JOIN sizes USING (family_id)"""
