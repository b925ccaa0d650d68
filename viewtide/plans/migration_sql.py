"""DuckDB SQL equivalents of the migration jobs."""

from viewtide.plans.shared_sql import (
    BUCKET_RECORDS_CTE,
    FILES_CTE,
    IS_VALID_RECORD_EXPR,
    SERIES_CTE,
    SEVEN_COLUMN_HEADER_EXPR,
    SIX_COLUMN_HEADER_EXPR,
    VIDEO_WINDOW,
)

LEGACY_MIGRATION = f"""
WITH {FILES_CTE}
SELECT file_path, channel, file_date,
       CASE WHEN NOT well_named THEN 'bad_name' WHEN content IS NULL THEN 'unreadable' WHEN lines = [''] THEN 'empty'
            WHEN header NOT IN ({SIX_COLUMN_HEADER_EXPR}, {SEVEN_COLUMN_HEADER_EXPR}) THEN 'wrong_header'
            WHEN 'bucket/' || channel || '/' || name IN (SELECT file_path FROM snapshot_files) THEN 'exists'
            WHEN len(header) = 7 THEN 'copied' ELSE 'converted' END AS status,
       if(well_named AND header IN ({SIX_COLUMN_HEADER_EXPR}, {SEVEN_COLUMN_HEADER_EXPR}), len(lines) - 1, NULL) AS row_count
FROM files WHERE root = 'primary'"""

LEGACY_MIGRATION_DRY_RUN = f"""
SELECT count(*) FILTER (status <> 'bad_name') AS file_count, count(*) FILTER (status = 'bad_name') AS bad_names,
       count(*) FILTER (status = 'unreadable') AS failed_read,
       count(*) FILTER (status IN ('empty', 'wrong_header')) AS skipped_broken,
       count(*) FILTER (status = 'exists') AS skipped_existing,
       count(*) FILTER (status IN ('copied', 'converted')) AS to_write, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM ({LEGACY_MIGRATION})"""

MIGRATE_AND_VERIFY = f"""
WITH {BUCKET_RECORDS_CTE},
existing AS (SELECT * FROM files WHERE root = 'bucket' AND well_named),
due AS (
    SELECT *, coalesce(header IN ({SIX_COLUMN_HEADER_EXPR}, {SEVEN_COLUMN_HEADER_EXPR}), false) AS migrated
    FROM archive ANTI JOIN existing USING (channel, file_date)),
written AS (
    SELECT channel, file_date, cells FROM in_bucket WHERE channel IS NOT NULL
    UNION ALL
    SELECT channel, file_date, if(len(header) = 6, list_append(cells, channel), cells)
    FROM records SEMI JOIN (FROM due WHERE migrated) USING (file_path) WHERE line <> '' OR len(header) = 6),
broken AS (
    SELECT channel, file_date FROM written WHERE NOT {IS_VALID_RECORD_EXPR}
    UNION SELECT channel, file_date FROM existing WHERE content IS NULL),
history AS (
    SELECT channel, cells[1] AS video_id, try_strptime(cells[6], '%Y%m%d')::DATE AS view_date,
           try_cast(cells[2] AS BIGINT) AS views
    FROM written ANTI JOIN broken USING (channel, file_date) WHERE cells[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY channel, video_id, view_date ORDER BY file_date DESC, views DESC) = 1),
counted AS (
    SELECT channel, 'source' AS kind FROM archive
    UNION ALL SELECT channel, if(migrated, 'migrated', 'missing') FROM due
    UNION ALL SELECT channel, 'existing' FROM existing
    UNION ALL SELECT channel, 'broken' FROM broken
    UNION ALL
    SELECT channel, if(views < lag(views) OVER video OR view_date - lag(view_date) OVER video > 2, 'anomaly', 'row')
    FROM history {VIDEO_WINDOW})
SELECT channel,
       count(*) FILTER (kind = 'source') AS source_files, count(*) FILTER (kind = 'migrated') AS migrated_files,
       count(*) FILTER (kind = 'missing') AS missing_files, count(*) FILTER (kind = 'broken') AS broken_files,
       count(*) FILTER (kind IN ('row', 'anomaly')) AS history_rows, count(*) FILTER (kind = 'anomaly') AS anomalies
FROM counted GROUP BY channel"""

DAILY_ROW_COUNTS = f"WITH {SERIES_CTE} SELECT channel, view_date, count(*) AS row_count FROM series GROUP BY ALL"

LOAD_RECONCILIATION = f"""
WITH {FILES_CTE},
source AS (
    SELECT channel, file_day AS view_date, coalesce(len([1 FOR record IN lines[2:] IF record <> '']), 0) AS in_file
    FROM archive WHERE file_day IS NOT NULL)
SELECT channel, strftime(view_date, '%Y-%m') AS year_month, count(in_file) AS source_files,
       coalesce(sum(in_file), 0)::BIGINT AS source_rows, count(row_count) AS loaded_days,
       coalesce(sum(row_count), 0)::BIGINT AS loaded_rows,
       count(*) FILTER (in_file <> coalesce(row_count, 0)) AS differing_days
FROM source FULL JOIN ({DAILY_ROW_COUNTS}) USING (channel, view_date) GROUP BY ALL"""
