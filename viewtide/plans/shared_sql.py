"""DuckDB CTEs and expressions shared by the reference queries in the ``*_sql`` modules."""

TOKYO_DATE_EXPR = "make_timestamp(epoch_us({}) + 32400000000)::DATE"

SERIES_CTE = """
dated AS (
    SELECT * REPLACE (
        coalesce(channel, nullif(regexp_extract(file_path, '^([^/]+)/', 1), '')) AS channel,
        CASE WHEN regexp_full_match(view_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(replace(view_date, '-', ''), '%Y%m%d')::DATE END AS view_date)
    FROM video_snapshots),
series AS (
    SELECT * FROM dated WHERE channel IS NOT NULL AND view_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel, video_id, view_date
        ORDER BY file_path DESC, view_count DESC, like_count DESC, comment_count DESC, video_url DESC))"""

DIFF_COLUMNS = """
    view_count - lag(view_count) OVER video AS view_diff,
    like_count - lag(like_count) OVER video AS like_diff,
    comment_count - lag(comment_count) OVER video AS comment_diff,
    (view_date - lag(view_date) OVER video)::INT AS diff_days"""

VIDEO_WINDOW = "WINDOW video AS (PARTITION BY channel, video_id ORDER BY view_date)"

DIFFS_CTE = (
    f"{SERIES_CTE},\ndiffs AS (SELECT *, {DIFF_COLUMNS} FROM series {VIDEO_WINDOW})"
)

GAINS_CTE = f"""{SERIES_CTE},
ends AS (
    SELECT channel, video_id, min(view_date) AS first_date, max(view_date) AS last_date,
           arg_min(view_count, view_date) AS views_at_start, arg_max(view_count, view_date) AS views_at_end
    FROM series WHERE view_count IS NOT NULL AND view_date BETWEEN '2026-01-01' AND '2026-08-11' GROUP BY ALL),
gains AS (
    SELECT *, views_at_end - views_at_start AS views_gained, (last_date - first_date)::INT AS days_covered,
           round_even(views_gained / nullif(views_at_end, 0) * 100 * 10, 0) / 10 AS gain_share_pct
    FROM ends)"""

COHORT_CTE = f"""{GAINS_CTE},
first_year AS (
    SELECT *, {TOKYO_DATE_EXPR.format("published_at")} AS published_date FROM videos
    WHERE published_date BETWEEN '2022-08-12' AND '2023-08-11'),
cohort AS (SELECT * FROM first_year JOIN gains USING (channel, video_id))"""

# DuckDB's word boundary and whitespace classes are ASCII-only, so rewrite the patterns with Unicode classes.
GENRES_CTE = r"""
patterns AS (
    SELECT rule_no, genre, replace(replace(unnest(patterns), '\b', '(?:^|$|[^\pL\pN_])'), '\s', '[\s\pZ]') AS pattern
    FROM genre_rules),
filed AS (
    SELECT v.video_id, v.channel, v.title,
           list(DISTINCT playlist_title ORDER BY playlist_title) FILTER (playlist_title <> '') AS names
    FROM videos v LEFT JOIN playlist_entries USING (channel, video_id) GROUP BY ALL),
tested AS (SELECT *, nullif(coalesce(array_to_string(names, ' / '), title), '') AS text FROM filed),
genres AS (
    SELECT video_id, channel, coalesce(names, []) AS playlists,
           coalesce(arg_min(genre, rule_no), '未分類') AS genre, min(rule_no) AS rule_no
    FROM tested LEFT JOIN patterns ON regexp_matches(text, pattern, 'i') GROUP BY ALL)"""

PAGES_CTE = """
pages AS (
    SELECT *, CASE WHEN error IS NULL AND json_valid(body) THEN body::JSON END AS document,
           coalesce(json_type(document) = 'OBJECT', false) AS good
    FROM (SELECT DISTINCT * FROM api_responses)),
items AS (
    SELECT channel, resource, request_key, page_no, run_at, unnest(listed) AS item,
           generate_subscripts(listed, 1) AS item_no
    FROM (SELECT *, json_extract(document, '$.items[*]') AS listed FROM pages WHERE good))"""

RUNS_CTE = f"""{PAGES_CTE},
runs AS (
    SELECT channel, run_at, {TOKYO_DATE_EXPR.format("run_at")} AS run_date,
           bool_and(good) AND bool_or(
               resource = 'channel'
               AND coalesce(document ->> '$.items[0].contentDetails.relatedPlaylists.uploads', '') <> '') AS succeeded
    FROM pages WHERE resource IN ('channel', 'statistics') GROUP BY ALL),
winners AS (SELECT channel, run_date, max(run_at) AS run_at FROM runs WHERE succeeded GROUP BY ALL),
collected AS (
    SELECT channel, run_date, run_at, item ->> 'id' AS video_id,
           [CASE WHEN regexp_full_match(coalesce(n, '0'), '[+-]?[0-9]+') THEN try_cast(coalesce(n, '0') AS BIGINT) END
            FOR n IN json_extract_string(item -> 'statistics', ['viewCount', 'likeCount', 'commentCount'])] AS stated,
           coalesce(stated, [0, 0, 0])::BIGINT[] AS counters
    FROM items JOIN winners USING (channel, run_at) WHERE resource = 'statistics' AND video_id IS NOT NULL)"""

CATALOGS_CTE = """
fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_type(document, '$.videos') = 'ARRAY' THEN json_extract(document, '$.videos[*]') END AS listed
    FROM (SELECT DISTINCT * FROM catalog_documents)),
catalogs AS (SELECT * FROM fetches WHERE len(listed) > 0),
elements AS (SELECT feed, fetched_at, unnest(listed) AS video, generate_subscripts(listed, 1) AS place FROM catalogs)"""

CSV_CELLS_EXPR = """
    CASE WHEN line = '' THEN []::VARCHAR[] ELSE
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] END"""

SIX_COLUMN_HEADER_EXPR = (
    "['videoId', 'viewCount', 'likeCount', 'commentCount', 'videoURL', 'view_date']"
)
SEVEN_COLUMN_HEADER_EXPR = f"list_append({SIX_COLUMN_HEADER_EXPR}, 'channel')"

FILES_CTE = rf"""
named AS (
    SELECT *, split_part(file_path, '/', 1) AS root, split_part(file_path, '/', -1) AS name,
           regexp_full_match(name, '.+_video_statistics_[0-9]{{8}}\.csv')
           AND file_path = root || '/' || if(root = 'flat', '', name[:-31] || '/') || name AS well_named,
           string_split(regexp_replace(replace(content, chr(13) || chr(10), chr(10)), '\n+$', ''), chr(10)) AS lines,
           lines[1] AS line
    FROM snapshot_files),
files AS (
    SELECT *, if(well_named, name[:-31], NULL) AS channel, if(well_named, name[-12:-5], NULL) AS file_date,
           try_strptime(file_date, '%Y%m%d')::DATE AS file_day, {CSV_CELLS_EXPR} AS header,
           [trim(cell) FOR cell IN header] AS names
    FROM named),
archive AS (SELECT * FROM files WHERE root = 'primary' AND well_named),
records AS (
    SELECT *, {CSV_CELLS_EXPR} AS cells
    FROM (SELECT file_path, root, channel, file_date, file_day, header, names, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line_no > 1)"""

NORMALIZE_WHITESPACE_EXPR = (
    r"trim(regexp_replace({}, '[\s\pZ\x0b\x85]+', ' ', 'g'), ' ')"
)

BUCKET_RECORDS_CTE = f"""{FILES_CTE},
in_bucket AS (SELECT * FROM records WHERE root = 'bucket' AND line <> '')"""

IS_VALID_RECORD_EXPR = """(
    len(cells) = 7 AND regexp_full_match(cells[6], '[0-9]{8}') AND try_strptime(cells[6], '%Y%m%d') IS NOT NULL
    AND list_bool_and([cell = '' OR regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
                       FOR cell IN cells[2:4]]))"""
