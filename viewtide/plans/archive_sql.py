"""DuckDB reference queries for the archive jobs."""

from viewtide.plans.shared_sql import (
    DIFF_COLUMNS,
    FILES_CTE,
    SIX_COLUMN_HEADER_EXPR,
    VIDEO_WINDOW,
)

_MANIFEST_CTES = f"""{FILES_CTE},
picks AS (
    SELECT channel, file_date, root, file_path, size_bytes, count(*) OVER same_day > 1 AS has_copy
    FROM files WHERE well_named AND root IN ('primary', 'flat')
    WINDOW same_day AS (PARTITION BY channel, file_date) QUALIFY root = max(root) OVER same_day)"""

_INVENTORY_CTES = f"""{FILES_CTE},
readable AS (SELECT channel, file_date, names FROM archive WHERE content <> ''),
used AS (
    SELECT channel, column_name, row_number() OVER (PARTITION BY channel ORDER BY min((file_date, place))) AS column_no
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM readable)
    GROUP BY channel, column_name),
inventory AS (
    SELECT channel, file_date, column_name, column_no::INT AS column_no, list_contains(names, column_name) AS present
    FROM readable JOIN used USING (channel))"""

_FINDINGS_CTES = f"""{FILES_CTE},
checked AS (
    SELECT file_path, file_date, line_no, ['width', 'viewCount', 'likeCount', 'commentCount', '', 'view_date'][n]
           AS column_name, if(n = 1, len(cells)::VARCHAR, coalesce(cells[n], '')) AS cell_value
    FROM (SELECT *, unnest([1, 2, 3, 4, 6]) AS n FROM records
          WHERE root = 'primary' AND channel IS NOT NULL AND header = {SIX_COLUMN_HEADER_EXPR})),
findings AS (
    SELECT file_path, line_no, column_name, cell_value,
           CASE column_name WHEN 'width' THEN if(cell_value <> '6', 'wrong_width', NULL)
                            WHEN 'view_date' THEN if(cell_value <> file_date, 'wrong_date', NULL)
                            ELSE if(regexp_full_match(cell_value, '[0-9]*'), NULL, 'not_integer') END AS reason
    FROM checked WHERE reason IS NOT NULL)"""

_BUCKET_CTES = f"""{FILES_CTE},
typed AS (
    SELECT file_path, line_no, cells, len(cells) <> 7 OR list_bool_or([
               cell <> '' AND (NOT regexp_full_match(cell, '-?[0-9]+') OR try_cast(cell AS BIGINT) IS NULL)
               FOR cell IN cells[2:4]]) AS bad
    FROM records WHERE root = 'bucket' AND line <> ''),
verdicts AS (
    SELECT file_path,
           CASE WHEN content IS NULL THEN 'unreadable' WHEN bool_or(bad) THEN 'malformed' ELSE 'ok' END AS status,
           min(line_no) FILTER (bad) AS first_bad_line, if(status = 'ok', count(line_no), NULL) AS row_count,
           if(status = 'ok', coalesce(sum(try_cast(cells[2] AS BIGINT)), 0), NULL)::BIGINT AS view_sum
    FROM snapshot_files LEFT JOIN typed USING (file_path) WHERE file_path LIKE 'bucket/%.csv'
    GROUP BY file_path, content)"""

SNAPSHOT_MANIFEST = (
    f"WITH {_MANIFEST_CTES} SELECT * FROM picks WHERE file_date[:4] IN ('2025', '2026')"
)

ARCHIVE_LOAD = rf"""
WITH {_MANIFEST_CTES},
texts AS (
    SELECT file_path, channel, cells[list_position(names, 'videoId')] AS video_id,
           if(list_contains(names, 'view_date'), cells[list_position(names, 'view_date')], file_date) AS day,
           [trim(cells[list_position(names, name)]) FOR name IN ['viewCount', 'likeCount', 'commentCount']] AS written
    FROM records SEMI JOIN picks USING (file_path)),
typed AS (
    SELECT *, try_strptime(day, '%Y%m%d')::DATE AS view_date,
           [if(regexp_full_match(n, '[+-]?[0-9]+(\.0*)?'), split_part(n, '.', 1), NULL)::BIGINT FOR n IN written] AS n
    FROM texts WHERE video_id <> '' AND regexp_full_match(day, '[0-9]{{8}}') AND view_date IS NOT NULL),
series AS (
    SELECT channel, video_id, view_date, n[1] AS view_count, n[2] AS like_count, n[3] AS comment_count FROM typed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel, video_id, view_date ORDER BY file_path DESC, n[1] DESC, n[2] DESC, n[3] DESC))
SELECT * EXCLUDE (diff_days) FROM (SELECT *, {DIFF_COLUMNS} FROM series {VIDEO_WINDOW})"""

COLUMN_INVENTORY = f"WITH {_INVENTORY_CTES} SELECT * FROM inventory"

COLUMN_HISTORY = f"""
WITH {_INVENTORY_CTES},
steps AS (
    SELECT *, lag(present) OVER (one_column ORDER BY file_date) AS earlier, bool_and(present) OVER one_column AS always,
           arg_max(present, file_date) OVER one_column AS present_now
    FROM inventory WINDOW one_column AS (PARTITION BY channel, column_name))
SELECT channel, column_name, file_date,
       CASE WHEN always THEN 'always' WHEN earlier IS NULL THEN 'first_seen' WHEN present THEN 'added'
            ELSE 'removed' END AS event, present_now
FROM steps WHERE present <> coalesce(earlier, false)"""

ALIGNMENT_PLAN = f"""
WITH {FILES_CTE}
SELECT channel, column_name, count(*) AS file_count,
       count(*) FILTER (NOT list_contains(names, column_name)) AS missing_files,
       CASE column_name WHEN 'videoURL' THEN 'from_video_id' WHEN 'view_date' THEN 'from_file_name' ELSE 'blank' END
           AS fill_rule
FROM (SELECT channel, names, unnest({SIX_COLUMN_HEADER_EXPR}) AS column_name FROM archive WHERE content <> '') GROUP BY ALL"""

SCHEMA_VERIFICATION = f"""
WITH {FILES_CTE},
verdicts AS (
    SELECT file_path, channel,
           CASE WHEN coalesce(content, '') = '' THEN 'unreadable' WHEN header = {SIX_COLUMN_HEADER_EXPR} THEN 'ok' ELSE 'mismatch' END
               AS status, if(content <> '', line, NULL) AS header
    FROM archive)
SELECT *, bool_and(status = 'ok') OVER () AS all_ok FROM verdicts"""

ARCHIVE_CLEAN_AND_PUBLISH = f"""
WITH {FILES_CTE},
aligned AS (
    SELECT channel, file_date,
           [if(list_contains(names, name), coalesce(cells[len(names) + 1 - list_position(list_reverse(names), name)],
                                                    ''), NULL) FOR name IN {SIX_COLUMN_HEADER_EXPR}] AS kept
    FROM records WHERE root = 'primary' AND channel IS NOT NULL AND line <> '')
SELECT channel, file_date, coalesce(kept[1], '') AS video_id, coalesce(kept[2], '') AS view_count,
       coalesce(kept[3], '') AS like_count, coalesce(kept[4], '') AS comment_count,
       coalesce(kept[5], 'https://video.example/watch?v=' || nullif(trim(kept[1]), ''), '') AS video_url,
       coalesce(kept[6], file_date) AS view_date
FROM aligned"""

SUSPICIOUS_CELLS = f"WITH {_FINDINGS_CTES} SELECT * FROM findings"

PROBLEM_SUMMARY = f"""
WITH {_FINDINGS_CTES}
SELECT file_path, column_name, count(*) AS finding_count, min(line_no) AS first_line,
       arg_min(cell_value, line_no) AS first_value
FROM findings GROUP BY ALL"""

BUCKET_STRICT_SCAN = f"WITH {_BUCKET_CTES} SELECT * FROM verdicts"

BUCKET_ROWS = f"""
WITH {_BUCKET_CTES}
SELECT nullif(cells[1], '') AS video_id, try_cast(cells[2] AS BIGINT) AS view_count,
       try_cast(cells[3] AS BIGINT) AS like_count, try_cast(cells[4] AS BIGINT) AS comment_count,
       nullif(cells[5], '') AS video_url, nullif(cells[6], '') AS view_date, nullif(cells[7], '') AS channel,
       file_path[8:] AS file_path
FROM typed JOIN verdicts USING (file_path) WHERE status = 'ok'"""
