"""DuckDB reference queries for the anniversary jobs."""

from viewtide.plans.shared_sql import COHORT_CTE, GAINS_CTE, GENRES_CTE

_CLASSIFIED_CTES = f"""{COHORT_CTE}, {GENRES_CTE},
classified AS (
    SELECT * REPLACE (coalesce(array_to_string(playlists, ' / '), '') AS playlists),
           (row_number() OVER (PARTITION BY channel, genre ORDER BY views_gained DESC, video_id))::INT AS genre_rank,
           count(*) OVER (PARTITION BY channel, genre) AS genre_videos,
           sum(views_gained) OVER (PARTITION BY channel, genre) AS genre_gain
    FROM cohort JOIN genres USING (channel, video_id))"""

ANNIVERSARY_REPORT = f"""
WITH {_CLASSIFIED_CTES}
SELECT channel, video_id,
       (row_number() OVER (PARTITION BY channel ORDER BY views_gained DESC, video_id))::INT AS rank_no,
       title, published_date,
       CASE WHEN duration_seconds <= 60 THEN 'Shorts' WHEN duration_seconds > 60 THEN 'Long-form' ELSE 'Unknown' END
           AS video_type,
       playlists, genre, views_gained, views_at_end, gain_share_pct
FROM classified"""

ANNIVERSARY_TOP_FIFTY = f"""
WITH {GAINS_CTE}
SELECT gains.channel, video_id, (rank() OVER (PARTITION BY gains.channel ORDER BY views_gained DESC))::INT AS rank_no,
       title, make_timestamp(epoch_us(published_at))::DATE AS published_date,
       if(duration_seconds <= 60, 'Shorts', 'Long-form') AS video_type, views_gained, views_at_end AS total_views,
       round(views_gained * 1000 / nullif(views_at_end, 0)) / 10 AS gain_share_pct, first_date, last_date, days_covered
FROM gains JOIN videos USING (video_id) WHERE published_date BETWEEN '2022-08-12' AND '2023-08-11'
QUALIFY row_number() OVER (PARTITION BY gains.channel ORDER BY views_gained DESC, video_id) <= 50"""

REDISCOVERED_VIDEOS = f"""
WITH {COHORT_CTE}
SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY gain_share_pct DESC, video_id))::INT AS rank_no,
       video_id, title, published_date, views_gained, views_at_end, gain_share_pct
FROM cohort WHERE views_at_end >= 10000 QUALIFY rank_no <= 20"""

COHORT_MISSING = f"""
WITH {COHORT_CTE}
SELECT video_id, channel, title, published_date, available FROM first_year ANTI JOIN gains USING (channel, video_id)"""

GENRE_SUMMARY = f"""
WITH {_CLASSIFIED_CTES}
SELECT channel, genre, count(*) AS video_count, sum(views_gained)::BIGINT AS total_gain,
       round_even(total_gain / video_count, 0)::BIGINT AS mean_gain, max(views_gained) AS max_gain,
       round_even(total_gain / nullif(sum(total_gain) OVER (PARTITION BY channel), 0) * 100 * 10, 0) / 10 AS share_pct,
       list(coalesce(title, video_id) ORDER BY genre_rank)[:3] AS top_titles
FROM classified GROUP BY channel, genre"""

GENRE_TOP_FIVE = f"""
WITH {_CLASSIFIED_CTES}
SELECT channel, genre, genre_rank AS rank_no,
       (dense_rank() OVER (PARTITION BY channel ORDER BY genre_gain DESC, genre))::INT AS genre_no,
       genre_videos, video_id, title, views_gained
FROM classified WHERE genre_rank <= 5"""

UNCLASSIFIED_VIDEOS = f"""
WITH {_CLASSIFIED_CTES}
SELECT channel, genre_rank AS rank_no, video_id, title, playlists, views_gained, genre_videos AS unclassified_count,
       count(*) OVER (PARTITION BY channel) AS cohort_count
FROM classified QUALIFY genre = '未分類' AND genre_rank <= 20"""
