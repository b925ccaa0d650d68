"""DuckDB SQL equivalents of the history table jobs."""

from viewtide.plans.shared_sql import (
    DIFFS_CTE,
    FILES_CTE,
    RUNS_CTE,
    SERIES_CTE,
    SEVEN_COLUMN_HEADER_EXPR,
    VIDEO_WINDOW,
)

SNAPSHOT_VIEWS = f"""
WITH {DIFFS_CTE}
SELECT channel, video_id, view_date, view_count, like_count, comment_count, video_url, view_diff, diff_days
FROM diffs"""

SNAPSHOT_MERGE = f"""
WITH {SERIES_CTE}, {RUNS_CTE},
fresh AS (
    SELECT channel, video_id, run_date - 1 AS view_date, max(counters[1]) AS views, true AS arrived
    FROM collected GROUP BY ALL)
SELECT channel, video_id, view_date, if(arrived, views, view_count) AS view_count,
       CASE WHEN arrived IS NULL THEN 'kept' WHEN file_path IS NULL THEN 'inserted'
            WHEN views IS DISTINCT FROM view_count THEN 'updated' ELSE 'unchanged' END AS action
FROM series FULL JOIN fresh USING (channel, video_id, view_date)"""

SNAPSHOT_RESTATEMENT = f"""
WITH {SERIES_CTE}, {FILES_CTE},
corrections AS (
    SELECT file_path, channel, file_day AS view_date FROM files
    WHERE root = 'bucket' AND file_day IS NOT NULL AND header = {SEVEN_COLUMN_HEADER_EXPR}),
restated AS (
    SELECT channel, video_id, view_date, view_count, false AS restated
    FROM series ANTI JOIN corrections USING (channel, view_date) UNION ALL
    SELECT channel, cells[1], file_day, max(if(regexp_full_match(cells[2], '[0-9]+'), cells[2], NULL)::BIGINT), true
    FROM records SEMI JOIN corrections USING (file_path) WHERE cells[1] <> '' GROUP BY ALL)
SELECT *, view_count - lag(view_count) OVER video AS view_diff,
       (view_date - lag(view_date) OVER video)::INT AS diff_days
FROM restated {VIDEO_WINDOW}"""

STORED_DIFF_APPEND = f"""
WITH {SERIES_CTE}
SELECT today.channel, today.video_id, today.view_date, today.view_count, today.like_count, today.comment_count,
       today.view_count - coalesce(earlier.view_count, 0) AS view_diff
FROM series today LEFT JOIN series earlier
  ON (earlier.channel, earlier.video_id, earlier.view_date + 1) = (today.channel, today.video_id, today.view_date)
WHERE today.view_count IS NOT NULL"""

SNAPSHOT_RETENTION = f"""
WITH {DIFFS_CTE},
graded AS (SELECT *, if(max(view_date) OVER () - view_date < 30, 'day', 'month') AS grain FROM diffs)
SELECT channel, video_id, grain, date_trunc(grain, view_date)::DATE AS period_start, count(*) AS observations,
       arg_max(view_count, view_date) AS view_count, coalesce(sum(view_diff), 0)::BIGINT AS view_gain
FROM graded GROUP BY ALL"""
