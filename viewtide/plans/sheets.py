"""Jobs that read, validate, rank and generate ranking sheets.

``data_dir`` holds either the ``ranking_sheets`` table or the raw ``.tsv`` files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import Period
from viewtide.operators import cohorts, sheets
from viewtide.operators.sheets import MIN_POOL_SIZE, POOL_KEY, Question
from viewtide.plans.defaults import FIRST_YEAR, REPORT_WINDOW
from viewtide.schemas import SHEET_COLUMNS
from viewtide.sinks.delimited import TSV, UNQUOTED_TSV, export_report, report_findings
from viewtide.sources.delimited import read_csv
from viewtide.sources.tables import read_history, read_table
from viewtide.workspace import materialize, resolve_output_folder


def _read_sheet_lines(
    spark: SparkSession, data_dir: str, day_first: bool = False
) -> DataFrame:
    return sheets.scan_ranking_tsv(
        read_table(spark, data_dir, "ranking_sheets"), day_first
    )


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sheet for the required columns, and count its rows, videos and invalid view gains."""
    return sheets.validate_sheets(read_table(spark, data_dir, "ranking_sheets"))


def _select_warning(rows: DataFrame, warning: Column, detail: Column) -> DataFrame:
    return rows.select("sheet_name", warning.alias("warning"), detail.alias("detail"))


def _build_sheet_warnings(
    files_df: DataFrame, lines_df: DataFrame, pools_df: DataFrame
) -> DataFrame:
    """Union all data quality warnings for the sheet author to review into one DataFrame."""
    playlist_name = F.col("playlist_name")
    duplicate_detail = F.format_string("%s: %d lines", playlist_name, "duplicate_count")
    date_detail = F.format_string(
        "%d lines, such as %s", "line_count", F.array_join("examples", " | ")
    )
    warning_dfs = [
        _select_warning(
            sheets.find_rejected_sheets(files_df),
            F.lit("rejected_for_missing_columns"),
            F.col("missing_columns"),
        ),
        _select_warning(
            pools_df.filter(~F.col("eligible")),
            F.concat(F.lit("skipped_playlist_"), "skip_reason"),
            playlist_name,
        ),
        _select_warning(
            pools_df.filter(F.col("duplicate_count") > 0),
            F.lit("repeated_videos"),
            duplicate_detail,
        ),
        _select_warning(
            pools_df.filter("windows_differ"), F.lit("differing_windows"), playlist_name
        ),
        _select_warning(
            sheets.audit_publish_dates(lines_df),
            F.concat("problem", F.lit("_dates")),
            date_detail,
        ),
    ]
    return reduce(DataFrame.unionByName, warning_dfs)


def playlist_top_ten(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 10,
    min_pool: int = MIN_POOL_SIZE,
    only_playlists: Sequence[str] = (),
    day_first: bool = False,
    include_blank: bool = False,
) -> DataFrame:
    """Return the top videos by view gain per sheet and playlist, skipping playlists smaller than ``min_pool``.

    Rejected sheets and their missing columns, skipped playlists, duplicate videos, inconsistent windows and date issues
    are reported under ``sheet_warnings``. ``include_blank`` also ranks rows without a playlist name.
    """
    output_dir = resolve_output_folder(spark, output_dir, "playlist_top_ten")
    files_df = read_table(spark, data_dir, "ranking_sheets")
    lines_df = materialize(sheets.scan_ranking_tsv(files_df, day_first))
    ranked_df = sheets.rank_pools(lines_df, include_blank)
    pools_df = materialize(
        sheets.playlist_metadata(ranked_df, min_pool, only_playlists)
    )
    report_findings(
        _build_sheet_warnings(files_df, lines_df, pools_df),
        output_dir,
        "sheet_warnings",
    )
    top_videos_df = sheets.playlist_top(ranked_df, size, min_pool, only_playlists)
    return top_videos_df.select(
        *POOL_KEY,
        "rank_no",
        "video_id",
        "title",
        "thumbnail_url",
        "publish_date",
        "view_diff",
    )


def playlist_pools(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pool: int = MIN_POOL_SIZE,
    only_playlists: Sequence[str] = (),
) -> DataFrame:
    """Return the size, duplicate count, eligibility, publish range and view window per sheet and playlist."""
    pools_df = sheets.playlist_metadata(
        sheets.rank_pools(_read_sheet_lines(spark, data_dir)), min_pool, only_playlists
    )
    return pools_df.drop("skip_reason")


def featured_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 10,
    min_pool: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Return each sheet's distinct top-ranked videos, numbered by first appearance; export IDs and titles as TSV."""
    output_dir = resolve_output_folder(spark, output_dir, "featured_videos")
    top_videos_df = sheets.playlist_top(
        sheets.rank_pools(_read_sheet_lines(spark, data_dir)), size, min_pool
    )
    featured_df = materialize(sheets.featured_videos(top_videos_df))
    sorted_df = featured_df.orderBy("sheet_name", "seq_no").select(
        "sheet_name", "video_id", "title"
    )
    export_report(sorted_df, f"{output_dir}/featured_videos", TSV)
    return featured_df


def quiz_rank_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (2, 4, 9),
    min_pool: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Return the videos at the quiz ranks in each playlist, flagging undersized playlists and missing ranks."""
    return sheets.select_ranks(
        sheets.rank_pools(_read_sheet_lines(spark, data_dir)), ranks, min_pool
    )


def quiz_answer_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    questions: Sequence[Question] | DataFrame,
    include_blank: bool = False,
    size: int = 10,
    min_pool: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Look up quiz answers by playlist and rank, and export the answer key as TSV in question order.

    A list of questions applies to every sheet that has the required columns. A DataFrame (``sheet_name``,
    ``question_no``, ``playlist_name``, ``rank_no``) can specify questions per sheet. Unanswered questions are reported
    with the reason. An empty playlist name matches only when ``include_blank`` is set.
    """
    output_dir = resolve_output_folder(spark, output_dir, "quiz_answer_key")
    files_df = read_table(spark, data_dir, "ranking_sheets")
    if not isinstance(questions, DataFrame):
        questions = sheets.expand_queries_per_sheet(files_df, questions)
    ranked_df = sheets.rank_pools(sheets.scan_ranking_tsv(files_df), include_blank)
    answer_key_df = materialize(
        sheets.resolve_rank_queries(ranked_df, questions, size, min_pool)
    )
    unanswered_df = answer_key_df.filter(F.col("status") != "ok").select(
        *questions.columns, "status"
    )
    report_findings(unanswered_df, output_dir, "unanswered_questions")
    export_report(
        answer_key_df.orderBy("sheet_name", "question_no"),
        f"{output_dir}/answer_key",
        TSV,
    )
    return answer_key_df


def sheet_labels(
    spark: SparkSession, data_dir: str, *, day_first: bool = False
) -> DataFrame:
    """Return each sheet row with its normalized publish date and report labels: dated title, views and age."""
    labelled_df = sheets.add_ranking_labels(
        _read_sheet_lines(spark, data_dir, day_first)
    )
    return labelled_df.select(
        "sheet_name",
        "row_no",
        "publish_date",
        "dated_title",
        "view_diff",
        "views_label",
        "age_years",
    )


def publish_date_audit(
    spark: SparkSession, data_dir: str, *, day_first: bool = False
) -> DataFrame:
    """Summarize unparseable and spreadsheet-reformatted publish dates per sheet, with three examples of each."""
    return sheets.audit_publish_dates(_read_sheet_lines(spark, data_dir, day_first))


def ranking_sheet_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    published: Period = FIRST_YEAR,
    window: Period = REPORT_WINDOW,
) -> DataFrame:
    """Write each channel's ranking sheet (otherwise built manually) by descending view gain, and read it back."""
    output_dir = resolve_output_folder(spark, output_dir, "ranking_sheet_build")
    cohort_df = cohorts.select_cohort(read_table(spark, data_dir, "videos"), published)
    gains_df = cohorts.compute_cohort_gains(
        cohort_df, read_history(spark, data_dir), window
    )
    lines_df = materialize(
        sheets.build_sheet_lines(
            gains_df, read_table(spark, data_dir, "playlist_entries")
        )
    )
    sorted_df = lines_df.orderBy(
        "channel", F.desc("view_diff"), "videoid", "playlist_name"
    )
    export_dir = export_report(
        sorted_df, f"{output_dir}/ranking_sheets", UNQUOTED_TSV, per=["channel"]
    )

    schema = lines_df.select(*SHEET_COLUMNS, "channel").schema.toNullable().toDDL()
    exported_df = read_csv(
        spark,
        export_dir,
        schema,
        sep="\t",
        quote="",
        multiLine=False,
        enforceSchema=False,
    )
    return exported_df.fillna("").select(
        "channel",
        F.col("videoid").alias("video_id"),
        "playlist_name",
        "title",
        "publish_date",
        "from_view_date",
        "from_view_count",
        "to_view_date",
        "to_view_count",
        "view_diff",
    )
