"""DuckDB SQL reference queries for the ranking sheet jobs."""

from viewtide.plans.shared_sql import COHORT_CTE

SHEET_LINES_CTE = r"""
sheets AS (
    SELECT sheet_name,
           [string_split(line, chr(9))
            FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF line <> ''] AS grid,
           [name FOR name IN ['thumbnail_url', 'videoid', 'title', 'publish_date', 'from_view_date', 'to_view_date',
                              'view_diff', 'playlist_name'] IF NOT list_contains(coalesce(header, []), name)]
               AS missing_columns, header
    FROM (SELECT *, string_split(regexp_extract(ltrim(content, chr(65279)), '[^\r\n]+'), chr(9)) AS header
          FROM ranking_sheets)),
cells AS (
    SELECT sheet_name, row_no::INT AS row_no, map(header, [coalesce(line[n], '') FOR n IN range(1, len(header) + 1)])
           AS cell
    FROM (SELECT sheet_name, header, unnest(grid[2:]) AS line, generate_subscripts(grid[2:], 1) AS row_no
          FROM sheets WHERE missing_columns = [])),
lines AS (
    SELECT sheet_name, row_no, cell['videoid'] AS video_id, cell['title'] AS title,
           cell['thumbnail_url'] AS thumbnail_url, cell['playlist_name'] AS playlist_name,
           cell['from_view_date'] AS from_view_date, cell['to_view_date'] AS to_view_date,
           regexp_full_match(trim(cell['view_diff']), '[+-]?[0-9]+(\.[0-9]*)?') AS is_number,
           if(is_number, split_part(trim(cell['view_diff']), '.', 1), '0')::BIGINT AS view_diff,
           trim(cell['publish_date']) AS written,
           CASE WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
                WHEN regexp_full_match(written, '\d{4}[-/]\d\d?[-/]\d\d?')
                    THEN try_strptime(replace(written, '/', '-'), '%Y-%m-%d')
                WHEN regexp_full_match(written, '\d\d?[-/]\d\d?[-/]\d{4}')
                    THEN try_strptime(replace(written, '/', '-'), '%m-%d-%Y') END::DATE AS publish_date
    FROM cells)"""

_POOLS_CTE = f"""{SHEET_LINES_CTE},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_name, playlist_name, video_id) - 1 AS repeats
    FROM lines WHERE playlist_name <> ''
    QUALIFY row_no = min(row_no) OVER (PARTITION BY sheet_name, playlist_name, video_id)),
ranked AS (
    SELECT *, (row_number() OVER (pool ORDER BY view_diff DESC, row_no))::INT AS rank_no,
           count(*) OVER pool AS size, min(row_no) OVER pool AS pool_row
    FROM kept WINDOW pool AS (PARTITION BY sheet_name, playlist_name))"""

SHEET_VALIDATION = f"""
WITH {SHEET_LINES_CTE}
SELECT sheet_name, missing_columns = [] AS accepted, missing_columns, if(accepted, count(row_no), NULL) AS row_count,
       if(accepted, count(DISTINCT video_id), NULL) AS video_count,
       if(accepted, count(*) FILTER (NOT is_number), NULL) AS bad_gains
FROM sheets LEFT JOIN lines USING (sheet_name) GROUP BY sheet_name, missing_columns"""

PLAYLIST_TOP_TEN = f"""
WITH {_POOLS_CTE}
SELECT sheet_name, playlist_name, rank_no, video_id, title, thumbnail_url, publish_date, view_diff
FROM ranked WHERE size >= 10 AND rank_no <= 10"""

PLAYLIST_POOLS = rf"""
WITH {_POOLS_CTE}
SELECT sheet_name, playlist_name,
       (row_number() OVER (PARTITION BY sheet_name ORDER BY min(row_no)))::INT AS playlist_no,
       count(*) AS pool_size, sum(repeats)::BIGINT AS duplicate_count, count(*) >= 10 AS eligible,
       coalesce(strftime(min(publish_date), '%Y.%m'), '') AS pub_from,
       coalesce(strftime(max(publish_date), '%Y.%m'), '') AS pub_to,
       regexp_replace(trim(arg_min(from_view_date, row_no)), '^(\d\d\d\d)(\d\d)(\d\d)$', '\1/\2/\3') AS from_date,
       regexp_replace(trim(arg_min(to_view_date, row_no)), '^(\d\d\d\d)(\d\d)(\d\d)$', '\1/\2/\3') AS to_date,
       count(DISTINCT (from_view_date, to_view_date)) > 1 AS windows_differ
FROM kept GROUP BY sheet_name, playlist_name"""

FEATURED_VIDEOS = f"""
WITH {_POOLS_CTE}
SELECT sheet_name, video_id, (row_number() OVER (PARTITION BY sheet_name ORDER BY pool_row, rank_no))::INT AS seq_no,
       playlist_name, rank_no, title
FROM (SELECT * FROM ranked WHERE size >= 10 AND rank_no <= 10
      QUALIFY row_number() OVER (PARTITION BY sheet_name, video_id ORDER BY pool_row, rank_no) = 1)"""

QUIZ_RANK_PICKS = f"""
WITH {_POOLS_CTE},
asked AS (SELECT sheet_name, playlist_name, size AS pool_size, unnest([2, 4, 9]) AS rank_no FROM ranked r
          WHERE r.rank_no = 1)
SELECT sheet_name, playlist_name, rank_no,
       CASE WHEN pool_size < rank_no THEN 'no_such_rank' WHEN pool_size < 10 THEN 'ineligible' ELSE 'ok' END AS status,
       video_id, title, view_diff
FROM asked LEFT JOIN ranked USING (sheet_name, playlist_name, rank_no)"""

SHEET_LABELS = f"""
WITH {SHEET_LINES_CTE}
SELECT sheet_name, row_no, publish_date, title || coalesce(strftime(publish_date, '（%Y.%m.%d）'), '') AS dated_title,
       view_diff,
       if(view_diff >= 10000, printf('約%.1f万回', view_diff / 10000),
          '約' || if(view_diff < 0, '-', '') || format('{{:,}}', abs(view_diff)) || '回') AS views_label,
       floor((try_strptime(to_view_date, '%Y%m%d')::DATE - publish_date) / 365.25)::INT AS age_years
FROM lines"""

PUBLISH_DATE_AUDIT = f"""
WITH {SHEET_LINES_CTE}
SELECT sheet_name, if(publish_date IS NULL, 'unparseable', 'nonstandard') AS problem, count(*) AS line_count,
       list(written ORDER BY row_no)[:3] AS examples
FROM lines WHERE written IS DISTINCT FROM publish_date::VARCHAR GROUP BY ALL"""

RANKING_SHEET_BUILD = rf"""
WITH {COHORT_CTE},
names AS (
    SELECT DISTINCT channel, video_id, regexp_replace(playlist_title, '[\t\r\n]', ' ', 'g') AS name
    FROM playlist_entries WHERE playlist_title <> '')
SELECT channel, video_id, coalesce(name, '') AS playlist_name,
       regexp_replace(coalesce(title, ''), '[\t\r\n]', ' ', 'g') AS title, published_date::VARCHAR AS publish_date,
       strftime(first_date, '%Y%m%d') AS from_view_date, views_at_start AS from_view_count,
       strftime(last_date, '%Y%m%d') AS to_view_date, views_at_end AS to_view_count, views_gained AS view_diff
FROM cohort LEFT JOIN names USING (channel, video_id)"""
