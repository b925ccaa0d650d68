"""DuckDB SQL equivalents of the comment jobs."""

from viewtide.plans.shared_sql import (
    NORMALIZE_WHITESPACE_EXPR,
    PAGES_CTE,
    TOKYO_DATE_EXPR,
)

_TOKENIZE_EXPR = (
    "regexp_extract_all(coalesce({}, ''), '[A-Za-z0-9]+|[ぁ-ゖ]+|[ァ-ー]+|[一-鿿]+')"
)

# Every compound term match is a candidate; the recursive CTE greedily selects non-overlapping ones from left to right.
_WORDS_CTE_TEMPLATE = f"""
entries AS ({{entries}}),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, *, {_TOKENIZE_EXPR.format("text")} AS tokens FROM video_comments),
places AS (SELECT n, video_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM numbered),
candidates AS (
    SELECT n, place, term, place + len(parts) AS next_place
    FROM places JOIN (SELECT *, {_TOKENIZE_EXPR.format("term")} AS parts FROM entries WHERE kind = 'compound')
      ON token = parts[1] JOIN numbered USING (n)
    WHERE tokens[place:place + len(parts) - 1] = parts
    QUALIFY row_number() OVER (PARTITION BY n, place ORDER BY len(parts) DESC, entry_no, term) = 1),
taken AS (
    SELECT n, 0::BIGINT AS place, '' AS term, 1::BIGINT AS next_place FROM numbered
    UNION ALL
    SELECT c.n, min(c.place), arg_min(c.term, c.place), arg_min(c.next_place, c.place)
    FROM taken JOIN candidates c ON c.n = taken.n AND c.place >= taken.next_place GROUP BY c.n),
synonyms AS (
    SELECT term AS unit, arg_max(replacement, entry_no) AS replacement FROM entries WHERE kind = 'synonym'
    GROUP BY term),
units AS (
    SELECT p.n, video_id, p.place, coalesce(term, token) AS unit
    FROM places p LEFT JOIN taken t ON t.n = p.n AND p.place >= t.place AND p.place < t.next_place
    WHERE t.place IS NULL OR t.place = p.place),
words AS (
    SELECT n, video_id, place, coalesce(replacement, unit) AS word FROM units LEFT JOIN synonyms USING (unit)
    WHERE word NOT IN (SELECT term FROM entries WHERE kind = 'stop')
      AND (length(word) > 1 OR word IN (SELECT term FROM entries WHERE kind = 'compound')))"""

DEFAULT_WORDS_CTE = _WORDS_CTE_TEMPLATE.format(
    entries="SELECT * FROM vocabulary WHERE preset = 'default'"
)
_EXTENDED_WORDS_CTE = _WORDS_CTE_TEMPLATE.format(
    entries="SELECT * FROM vocabulary WHERE preset IN ('default', 'extra')"
)
_CATALOG_NAMES_QUERY = """
    SELECT 0 AS entry_no, 'compound' AS kind, term, NULL::VARCHAR AS replacement
    FROM (SELECT title AS term FROM videos UNION SELECT unnest(tags) FROM videos
          UNION SELECT playlist_title FROM playlist_entries)
    WHERE term IS NOT NULL"""

COMMENT_HARVEST = f"""
WITH {PAGES_CTE},
threads AS (
    SELECT request_key AS video_id, run_at, (page_no, item_no) AS thread, item -> '$.snippet.topLevelComment' AS parent,
           item ->> '$.snippet.topLevelComment.id' AS parent_id,
           (item ->> '$.snippet.totalReplyCount')::BIGINT AS stated,
           json_extract(item, '$.replies.comments[*]') AS embedded
    FROM items SEMI JOIN (SELECT request_key, max(run_at) AS run_at FROM pages WHERE resource = 'threads' GROUP BY ALL)
         USING (request_key, run_at)
    WHERE resource = 'threads'),
flat AS (
    SELECT video_id, thread, NULL::BIGINT[] AS place, NULL AS parent_id, parent AS comment FROM threads
    UNION ALL
    SELECT video_id, thread, [generate_subscripts(embedded, 1)], parent_id, unnest(embedded) FROM threads
    WHERE stated BETWEEN 1 AND 5
    UNION ALL
    SELECT video_id, thread, [page_no, item_no], parent_id, item
    FROM threads JOIN items ON resource = 'replies' AND request_key = parent_id AND items.run_at = threads.run_at
    WHERE stated > 5)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY thread, place NULLS FIRST) AS seq_no,
       comment ->> 'id' AS comment_id, parent_id, comment ->> '$.snippet.authorDisplayName' AS author,
       {NORMALIZE_WHITESPACE_EXPR.format("coalesce(comment ->> '$.snippet.textOriginal', '')")} AS text,
       (comment ->> '$.snippet.likeCount')::BIGINT AS like_count,
       (comment ->> '$.snippet.publishedAt')::TIMESTAMPTZ AS published_at, place IS NOT NULL AS is_reply
FROM flat"""

COMMENT_COUNTS = """
SELECT video_id, count(*) AS total_count, count(*) FILTER (NOT is_reply) AS top_level_count,
       count(*) FILTER (is_reply) AS reply_count, count(DISTINCT comment_id) AS distinct_count
FROM video_comments GROUP BY ALL"""

COMMENT_TERMS = f"""
WITH RECURSIVE {_EXTENDED_WORDS_CTE}
SELECT video_id, comment_id, {NORMALIZE_WHITESPACE_EXPR.format("coalesce(text, '')")} AS clean_text, coalesce(terms, []) AS terms
FROM numbered LEFT JOIN (SELECT n, list(word ORDER BY place) AS terms FROM words GROUP BY n) USING (n)"""

COMMENT_WORD_REPORT = f"""
WITH RECURSIVE {DEFAULT_WORDS_CTE}
SELECT video_id, word, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, word))::INT AS rank_no
FROM words GROUP BY video_id, word"""

TOP_WORDS = f"{COMMENT_WORD_REPORT} QUALIFY rank_no <= 20"

CHANNEL_WORD_FREQUENCY = f"""
WITH RECURSIVE {DEFAULT_WORDS_CTE}
SELECT channel, word, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY channel))::BIGINT AS total_words,
       total_words < 200 AS few_words
FROM (SELECT unnest([channel, '(all)']) AS channel, word FROM words JOIN videos USING (video_id))
GROUP BY channel, word"""

CATALOG_MENTIONS = f"""
WITH RECURSIVE {_WORDS_CTE_TEMPLATE.format(entries=_CATALOG_NAMES_QUERY)}
SELECT channel, word AS name, count(*) AS mentions, count(DISTINCT video_id) AS videos
FROM words JOIN videos USING (video_id) WHERE word IN (SELECT term FROM entries) GROUP BY ALL"""

APPROX_FREQUENT_WORDS = f"""
SELECT word, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest({_TOKENIZE_EXPR.format("text")}) AS word FROM video_comments)
WHERE length(word) > 1 AND word NOT IN (SELECT term FROM vocabulary WHERE preset = 'default' AND kind = 'stop')
GROUP BY word QUALIFY occurrences >= 0.0015 * total_words"""

KEYWORD_DAILY_COUNTS = f"""
SELECT video_id, {TOKYO_DATE_EXPR.format("published_at")} AS comment_date, keyword,
       count(*) FILTER (regexp_matches({NORMALIZE_WHITESPACE_EXPR.format("text")}, keyword)) AS mentions
FROM (SELECT *, unnest((SELECT list(DISTINCT term) FROM vocabulary WHERE kind = 'keyword')) AS keyword
      FROM video_comments)
GROUP BY ALL"""

# The exact counts that approx_channel_reach estimates.
EXACT_CHANNEL_REACH = f"""
WITH scoped AS (
    SELECT unnest([channel, '(all)']) AS channel, author, {TOKYO_DATE_EXPR.format("c.published_at")} AS day
    FROM video_comments c JOIN videos USING (video_id) WHERE author IS NOT NULL)
SELECT channel, year_month, count(*) AS comment_count, count(DISTINCT author) AS authors
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), '(all)']) AS year_month FROM scoped) GROUP BY ALL"""
