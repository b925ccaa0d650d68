"""DuckDB SQL equivalents of the end-to-end jobs."""

from viewtide.plans.shared_sql import CATALOGS_CTE, FILES_CTE, RUNS_CTE, VIDEO_WINDOW

COLLECT_AND_RANK = f"""
WITH {RUNS_CTE}, {CATALOGS_CTE},
series AS (
    SELECT channel, video_id, run_date - 1 AS view_date, max(counters[1]) AS view_count
    FROM collected SEMI JOIN channels USING (channel) GROUP BY ALL),
diffs AS (
    SELECT *, view_count - lag(view_count) OVER video AS view_diff,
           (view_date - lag(view_date) OVER video)::INT AS diff_days
    FROM series {VIDEO_WINDOW}),
published AS (SELECT * FROM elements QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed)),
titles AS (
    SELECT video ->> 'videoId' AS video_id,
           if(json_type(video, '$.title') = 'VARCHAR', video ->> 'title', NULL) AS title
    FROM published QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY feed DESC, place DESC) = 1)
SELECT view_date,
       (row_number() OVER (PARTITION BY view_date ORDER BY view_diff DESC, channel, video_id))::INT AS rank_no,
       channel, video_id, title, view_count, view_diff, diff_days
FROM diffs LEFT JOIN titles USING (video_id) QUALIFY rank_no <= 20"""

COLLECT_AND_EXTEND_ARCHIVE = rf"""
WITH {RUNS_CTE}, {FILES_CTE},
replaced AS (SELECT channel, strftime(run_date, '%Y%m%d') AS file_date FROM winners SEMI JOIN channels USING (channel)),
texts AS (
    SELECT channel, file_date, cells[list_position(names, 'videoId')] AS video_id,
           if(list_contains(names, 'view_date'), cells[list_position(names, 'view_date')], file_date) AS day,
           trim(cells[list_position(names, 'viewCount')]) AS written
    FROM records ANTI JOIN replaced USING (channel, file_date) WHERE root = 'primary' AND channel IS NOT NULL
    UNION ALL
    SELECT channel, strftime(run_date, '%Y%m%d') AS file_date, video_id, file_date, counters[1]::VARCHAR
    FROM collected SEMI JOIN channels USING (channel)),
series AS (
    SELECT channel, video_id, try_strptime(day, '%Y%m%d')::DATE AS view_date,
           if(regexp_full_match(written, '[+-]?[0-9]+(\.0*)?'), split_part(written, '.', 1), NULL)::BIGINT AS view_count
    FROM texts WHERE video_id <> '' AND regexp_full_match(day, '[0-9]{{8}}') AND view_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY channel, video_id, view_date ORDER BY file_date DESC, view_count DESC))
SELECT *, view_count - lag(view_count) OVER video AS view_diff FROM series {VIDEO_WINDOW}"""
