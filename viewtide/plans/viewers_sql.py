"""DuckDB SQL equivalents of the watch history jobs."""

from viewtide.plans.shared_sql import TOKYO_DATE_EXPR

_PLAYS_CTE = f"""
plays AS (
    SELECT viewer_id, watched_at, {TOKYO_DATE_EXPR.format("watched_at")} AS day, h.title AS entry, videos.*
    FROM watch_history h JOIN videos ON video_id = regexp_extract(title_url, '[?&]v=([^&#]*)', 1)
    WHERE contains(title_url, '/watch?'))"""

WATCH_HISTORY_MATCH = f"""
WITH {_PLAYS_CTE}
SELECT viewer_id, watched_at, video_id, channel,
       if(entry LIKE 'Watched %', entry[9:], regexp_replace(entry, ' を視聴しました$', '')) AS watched_title
FROM plays"""

VIEWER_TOP_NINE = f"""
WITH {_PLAYS_CTE}
SELECT viewer_id, (row_number() OVER (PARTITION BY viewer_id ORDER BY count(*) DESC, video_id))::INT AS rank_no,
       video_id, channel, title, count(*) AS plays
FROM plays WHERE day BETWEEN '2026-04-01' AND '2026-07-10' GROUP BY viewer_id, video_id, channel, title
QUALIFY rank_no <= 9"""

UNWATCHED_VIDEOS = f"""
WITH {_PLAYS_CTE}
SELECT video_id, channel, title, published_at, coalesce(is_short, false) AS is_short
FROM videos ANTI JOIN plays USING (video_id)"""

VIEWER_BACKLOG = f"""
WITH {_PLAYS_CTE},
watched AS (SELECT viewer_id, channel, count(*) AS plays, list(DISTINCT video_id) AS seen FROM plays GROUP BY ALL)
SELECT viewer_id, watched.channel, plays, len(seen) AS watched_videos, count(video_id) AS unwatched_videos,
       count(*) FILTER (is_short) AS unwatched_shorts,
       first(video_id ORDER BY published_at DESC, video_id) AS next_video_id
FROM watched LEFT JOIN videos ON videos.channel = watched.channel AND NOT list_contains(seen, video_id) GROUP BY ALL"""

REPEAT_SUGGESTIONS = f"""
WITH {_PLAYS_CTE}
SELECT viewer_id,
       (row_number() OVER (PARTITION BY viewer_id ORDER BY count(*) DESC, max(day), video_id))::INT AS rank_no,
       video_id, channel, title, count(*) AS plays, max(day) AS last_date,
       ((SELECT max({TOKYO_DATE_EXPR.format("watched_at")}) + 1 FROM watch_history) - max(day))::INT AS days_since
FROM plays WHERE available IS NOT false GROUP BY viewer_id, video_id, channel, title
HAVING count(*) >= 2 AND days_since >= 30 QUALIFY rank_no <= 10"""
