"""Parse, validate and query ranking sheets: TSV files with one line per playlist and video.

A *pool* is the set of videos sharing a playlist name within a sheet. Each sheet is read as a single value, so a window
partitioned by sheet or pool is bounded by the size of one input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null, string_array
from viewtide.functions.dates import (
    ISO_DATE_PATTERN,
    format_compact_date,
    parse_compact_date,
    parse_spreadsheet_day,
)
from viewtide.functions.delimited import (
    BOM,
    get_cell_or_empty,
    first_line,
    first_column_index,
    lines,
)
from viewtide.functions.labels import (
    age_years,
    dated_title,
    format_date_label,
    views_label,
)
from viewtide.functions.numbers import is_plain_decimal, parse_truncated_decimal
from viewtide.functions.text import strip
from viewtide.functions.videos import thumbnail_url
from viewtide.operators.ranking import collect_ordered_list, top_n
from viewtide.schemas import REQUIRED_SHEET_COLUMNS, SHEET_COLUMNS

POOL_KEY = ("sheet_name", "playlist_name")
MIN_POOL_SIZE = 10


class Question(NamedTuple):
    """A query for the video at a given rank in a playlist."""

    playlist_name: str
    rank_no: int

    @classmethod
    def parse(cls, text: str) -> Question:
        """Parse a ``PLAYLIST:RANK`` string."""
        playlist_name, _, rank_no = text.rpartition(":")
        return cls(playlist_name, int(rank_no))


def _text() -> Column:
    """Return the sheet content without any leading BOM or line breaks."""
    return F.ltrim("content", F.lit(BOM + "\r\n"))


def _header() -> Column:
    return F.split(first_line(_text()), "\t")


def missing_columns() -> Column:
    """Return the required columns missing from a sheet's header."""
    return F.array_except(string_array(REQUIRED_SHEET_COLUMNS), _header())


def find_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that lack required columns, with the missing column names as a space-separated string."""
    validated = sheets.select(
        "sheet_name", F.array_join(missing_columns(), " ").alias("missing_columns")
    )
    return validated.filter(F.col("missing_columns") != "")


def scan_ranking_tsv(sheets: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse the sheets that have all required columns into one row per data line, numbered by ``row_no``.

    ``publish_date`` and ``view_diff`` are typed, with non-numeric gains defaulting to 0; ``publish_text`` and
    ``gain_text`` keep the source text. Other cells are unchanged, and missing cells become empty strings.
    """
    passthrough_cols = sheets.drop("content").columns
    indices = F.struct(
        *(first_column_index("header", name).alias(name) for name in SHEET_COLUMNS)
    )
    indexed = (
        sheets.filter(F.size(missing_columns()) == 0)
        .withColumn("header", _header())
        .withColumn("at", indices)
    )
    numbered = indexed.select(
        *passthrough_cols,
        "at",
        F.posexplode(F.array_remove(lines(_text()), "")).alias("row_no", "line"),
    )
    aliases = {
        "videoid": "video_id",
        "publish_date": "publish_text",
        "view_diff": "gain_text",
    }
    cells = (
        get_cell_or_empty("cells", F.col("at")[name]).alias(aliases.get(name, name))
        for name in SHEET_COLUMNS
    )
    return (
        numbered.filter(F.col("row_no") > 0)
        .withColumn("cells", F.split("line", "\t"))
        .select(*passthrough_cols, "row_no", *cells)
        .withColumn("publish_text", strip("publish_text"))
        .withColumn("publish_date", parse_spreadsheet_day("publish_text", day_first))
        .withColumn("view_diff", fill_null(parse_truncated_decimal("gain_text"), 0))
    )


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Report whether each sheet is ``accepted`` and, if so, its counts of rows, distinct videos and invalid gains."""
    metrics = {
        "row_count": F.count("*"),
        "video_count": F.count_distinct("video_id"),
        "bad_gains": F.count_if(~is_plain_decimal("gain_text")),
    }
    stats = (
        scan_ranking_tsv(sheets)
        .groupBy("sheet_name")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    is_accepted = F.size("missing_columns") == 0
    return (
        sheets.select("sheet_name", missing_columns().alias("missing_columns"))
        .join(stats, "sheet_name", "left")
        .select(
            "sheet_name",
            is_accepted.alias("accepted"),
            "missing_columns",
            *(F.when(is_accepted, F.zeroifnull(name)).alias(name) for name in metrics),
        )
    )


def rank_pools(rows: DataFrame, include_blank: bool = False) -> DataFrame:
    """Keep the first row per video in each pool and assign ``rank_no`` by gain, breaking ties by file order.

    Also adds the pool's ``pool_size`` (distinct videos), ``pool_lines`` (input rows) and ``pool_row`` (first
    ``row_no``). This takes one shuffle by pool, which downstream per-pool aggregations reuse. Rows with an empty
    playlist name form a pool only if ``include_blank`` is set.
    """
    pool_window = Window.partitionBy(*POOL_KEY)
    return (
        rows.filter((F.col("playlist_name") != "") | include_blank)
        .repartition(*POOL_KEY)
        .withColumns(
            {
                "pool_lines": F.count("*").over(pool_window),
                "pool_row": F.min("row_no").over(pool_window),
            }
        )
        .transform(dedup_keep_first)
        .withColumn(
            "rank_no",
            F.row_number().over(pool_window.orderBy(F.desc("view_diff"), "row_no")),
        )
        .withColumn("pool_size", F.count("*").over(pool_window))
    )


def dedup_keep_first(rows: DataFrame) -> DataFrame:
    """Deduplicate videos within each pool, keeping the first row in file order."""
    return top_n(rows, 1, ["row_no"], per=[*POOL_KEY, "video_id"], name="copy_no").drop(
        "copy_no"
    )


def ineligibility_reason(
    min_pool_size: int = MIN_POOL_SIZE, allowlist: Sequence[str] = ()
) -> Column:
    """Return why a pool is ineligible: ``not_listed`` in the allowlist (checked first) or ``too_small``; else null."""
    is_unlisted = (
        ~F.col("playlist_name").isin(list(allowlist)) if allowlist else F.lit(False)
    )
    return F.when(is_unlisted, "not_listed").when(
        F.col("pool_size") < min_pool_size, "too_small"
    )


def playlist_top(
    ranked: DataFrame,
    max_rank: int = 10,
    min_pool_size: int = MIN_POOL_SIZE,
    allowlist: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``max_rank`` videos of each eligible pool."""
    return ranked.filter(
        (F.col("rank_no") <= max_rank)
        & ineligibility_reason(min_pool_size, allowlist).isNull()
    )


def playlist_metadata(
    ranked: DataFrame, min_pool_size: int = MIN_POOL_SIZE, allowlist: Sequence[str] = ()
) -> DataFrame:
    """Summarize each pool: sheet position, size, duplicate count, eligibility, and publish and view date ranges."""
    view_period = F.struct("from_view_date", "to_view_date")
    pools = ranked.groupBy(*POOL_KEY, "pool_row", "pool_size", "pool_lines").agg(
        fill_null(F.date_format(F.min("publish_date"), "yyyy.MM"), "").alias(
            "pub_from"
        ),
        fill_null(F.date_format(F.max("publish_date"), "yyyy.MM"), "").alias("pub_to"),
        format_date_label(F.min_by("from_view_date", "row_no")).alias("from_date"),
        format_date_label(F.min_by("to_view_date", "row_no")).alias("to_date"),
        (F.min(view_period) != F.max(view_period)).alias("windows_differ"),
    )
    skip_reason = ineligibility_reason(min_pool_size, allowlist)
    return pools.select(
        *POOL_KEY,
        F.row_number()
        .over(Window.partitionBy("sheet_name").orderBy("pool_row"))
        .alias("playlist_no"),
        "pool_size",
        (F.col("pool_lines") - F.col("pool_size")).alias("duplicate_count"),
        skip_reason.isNull().alias("eligible"),
        "pub_from",
        "pub_to",
        "from_date",
        "to_date",
        "windows_differ",
        skip_reason.alias("skip_reason"),
    )


def featured_videos(top_videos: DataFrame) -> DataFrame:
    """Deduplicate each sheet's top videos, keeping and numbering first occurrences in order of pool, then rank."""
    order_by = ["pool_row", "rank_no"]
    by_sheet = top_videos.repartition("sheet_name")
    deduped = top_n(
        by_sheet, 1, order_by, per=["sheet_name", "video_id"], name="meeting_no"
    )
    seq_no = F.row_number().over(Window.partitionBy("sheet_name").orderBy(*order_by))
    return deduped.select(
        "sheet_name",
        "video_id",
        seq_no.alias("seq_no"),
        "playlist_name",
        "rank_no",
        "title",
    )


def select_ranks(
    ranked: DataFrame, ranks: Sequence[int], min_pool_size: int = MIN_POOL_SIZE
) -> DataFrame:
    """Return the video at each given rank in every pool; ``status`` is ``ok``, ``ineligible`` or ``no_such_rank``."""
    video = F.struct("video_id", "title", "view_diff")
    rank_entries = F.collect_list(
        F.when(F.col("rank_no").isin(list(ranks)), F.struct("rank_no", video))
    )
    pools = ranked.groupBy(*POOL_KEY, "pool_size").agg(
        F.map_from_entries(rank_entries).alias("picks")
    )
    requested = pools.withColumn(
        "rank_no", F.explode(F.lit(list(ranks)).cast("array<int>"))
    )
    status = (
        F.when(F.col("pick").isNull(), "no_such_rank")
        .when(F.col("pool_size") < min_pool_size, "ineligible")
        .otherwise("ok")
    )
    resolved = requested.withColumn("pick", F.try_element_at("picks", "rank_no"))
    return resolved.select(*POOL_KEY, "rank_no", status.alias("status"), "pick.*")


def expand_queries_per_sheet(
    sheets: DataFrame, queries: Sequence[Question]
) -> DataFrame:
    """Return one row per query, numbered from 1, for each sheet that has the required columns."""
    query_array = F.array(
        *(
            F.struct(F.lit(query_no), *map(F.lit, query))
            for query_no, query in enumerate(queries, 1)
        )
    )
    typed_queries = query_array.cast(
        "array<struct<question_no: int, playlist_name: string, rank_no: int>>"
    )
    return sheets.filter(F.size(missing_columns()) == 0).select(
        "sheet_name", F.inline(typed_queries)
    )


def resolve_rank_queries(
    ranked: DataFrame,
    queries: DataFrame,
    max_rank: int = 10,
    min_pool_size: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Join each query (``sheet_name``, ``playlist_name``, ``rank_no``) to its ``pool_size`` and matching video.

    ``status`` is the first match among ``unknown_playlist``, ``ineligible`` (pool smaller than ``min_pool_size``),
    ``no_such_rank`` (not in the top ``max_rank``) and ``ok``. Video, title and gain are populated only for ``ok``.
    """
    pools = ranked.filter(F.col("rank_no") == 1).select(*POOL_KEY, "pool_size")
    top_videos = playlist_top(ranked, max_rank, min_pool_size).select(
        *POOL_KEY, "rank_no", "video_id", "title", "view_diff"
    )
    status = (
        F.when(F.col("pool_size").isNull(), "unknown_playlist")
        .when(F.col("pool_size") < min_pool_size, "ineligible")
        .when(F.col("video_id").isNull(), "no_such_rank")
        .otherwise("ok")
    )
    resolved = queries.join(pools, list(POOL_KEY), "left").join(
        top_videos, [*POOL_KEY, "rank_no"], "left"
    )
    status_cols = [F.zeroifnull("pool_size").alias("pool_size"), status.alias("status")]
    return resolved.select(
        *queries.columns, *status_cols, "video_id", "title", "view_diff"
    )


def add_ranking_labels(rows: DataFrame) -> DataFrame:
    """Add ``dated_title``, ``views_label`` and the video's ``age_years`` as of ``to_view_date``."""
    return rows.withColumns(
        {
            "dated_title": dated_title("title", "publish_date"),
            "views_label": views_label("view_diff"),
            "age_years": age_years(
                "publish_date", parse_compact_date(strip("to_view_date"))
            ),
        }
    )


def audit_publish_dates(rows: DataFrame, max_examples: int = 3) -> DataFrame:
    """Count ``unparseable`` and ``nonstandard`` publish dates per sheet, with the first ``max_examples`` of each."""
    problem = F.when(F.col("publish_date").isNull(), "unparseable").when(
        ~F.col("publish_text").rlike(ISO_DATE_PATTERN), "nonstandard"
    )
    flagged = rows.select(
        "sheet_name", problem.alias("problem"), "row_no", "publish_text"
    ).dropna(subset=["problem"])
    keys = ["sheet_name", "problem"]
    with_counts = flagged.withColumn(
        "line_count", F.count("*").over(Window.partitionBy(*keys))
    )
    examples = top_n(with_counts, max_examples, ["row_no"], per=keys)
    return examples.groupBy(*keys, "line_count").agg(
        collect_ordered_list("publish_text", "row_no").alias("examples")
    )


def _sanitize_tsv_cell(column: str) -> Column:
    """Replace tabs and line breaks with spaces, and null with an empty string, for unquoted TSV output."""
    return F.translate(fill_null(column, ""), "\t\r\n", "   ")


def build_sheet_lines(gains: DataFrame, playlist_entries: DataFrame) -> DataFrame:
    """Build sheet rows, including ``channel``, from cohort gains: one per video and playlist (empty name if none)."""
    playlist_names = (
        playlist_entries.filter(F.col("playlist_title") != "")
        .select(
            "video_id",
            "channel",
            _sanitize_tsv_cell("playlist_title").alias("playlist_name"),
        )
        .distinct()
    )
    return gains.join(playlist_names, ["video_id", "channel"], "left").select(
        "channel",
        fill_null(thumbnail_url("video_id", "maxresdefault"), "").alias(
            "thumbnail_url"
        ),
        F.col("video_id").alias("videoid"),
        _sanitize_tsv_cell("title").alias("title"),
        F.col("published_date").cast("string").alias("publish_date"),
        format_compact_date("first_date").alias("from_view_date"),
        F.col("views_at_start").alias("from_view_count"),
        format_compact_date("last_date").alias("to_view_date"),
        F.col("views_at_end").alias("to_view_count"),
        F.col("views_gained").alias("view_diff"),
        fill_null("playlist_name", "").alias("playlist_name"),
    )
