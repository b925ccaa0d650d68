"""CSV and TSV writers. Every part file includes a header so it can be opened independently."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import null_if_empty, fill_null
from viewtide.functions.delimited import BOM
from viewtide.functions.paths import partition_folder
from viewtide.operators.ranking import collect_ordered_list
from viewtide.operators.skew import join_lookup
from viewtide.sinks.files import write_files
from viewtide.sinks.partitions import use_full_parallelism, replace_partitions
from viewtide.workspace import (
    to_arrow_uri,
    list_child_names,
    exists,
    resolve_hadoop_path,
    materialize,
    list_names_with_prefix,
    new_run_folder,
)

log = logging.getLogger(__name__)

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TSV = CSV | {"sep": "\t", "extension": "tsv"}
UNQUOTED_TSV = TSV | {"quote": "", "escape": "", "emptyValue": ""}

RECORDS_PER_FILE = 100_000

# On local disks Hadoop writes a hidden checksum file next to each file, which makes manually edited files unreadable.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def export_report(
    rows: DataFrame,
    folder: str,
    dialect: Mapping[str, object] = CSV,
    *,
    bom: bool = False,
    per: Sequence[str] = (),
) -> str:
    """Write ``rows`` in their current order to a new dated subfolder of ``folder`` and return its path.

    Previous exports are never overwritten. ``bom`` adds a UTF-8 byte order mark for spreadsheets, and ``per``
    lists the columns to partition the output by.
    """
    if bom:
        rows = rows.withColumnRenamed(rows.columns[0], BOM + rows.columns[0])
    path = new_run_folder(folder)
    with use_full_parallelism(rows.sparkSession) if per else nullcontext():
        rows.write.options(**dialect).partitionBy(*per).csv(path)
    log.info("wrote %s", path)
    return path


def report_findings(findings: DataFrame, output_dir: str, name: str) -> int:
    """Write ``findings`` as CSV under ``reports/NAME``, log a warning and return the row count.

    Nothing is written or logged if ``findings`` is empty.
    """
    findings = materialize(findings)
    count = findings.count()
    if count:
        path = export_report(findings, f"{output_dir}/reports/{name}")
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, path)
    return count


def write_quarantine(findings: DataFrame, output_dir: str) -> int:
    """Report the findings from ``suspicious_rows`` with the header ``file,line,column,value,reason``."""
    cells = findings.select(
        "file_path", "line_no", "column_name", "cell_value", "reason"
    )
    return report_findings(
        cells.toDF("file", "line", "column", "value", "reason"),
        output_dir,
        "suspicious_cells",
    )


def write_csv_partitions(
    rows: DataFrame, folder: str, partition_cols: Sequence[str], rebuilt: DataFrame
) -> None:
    """Write CSV partitioned by ``partition_cols``, overwriting only the partitions listed in ``rebuilt``.

    Dynamic partition overwrite only replaces partitions that receive rows, so a rebuilt partition that is now
    empty gets one placeholder record of empty fields. The readers filter that record out.
    """
    if exists(rows.sparkSession, folder):
        rows = materialize(rows)
        empty_partitions = rebuilt.select(*partition_cols).join(
            rows.select(*partition_cols).distinct(), list(partition_cols), "left_anti"
        )
        rows = rows.unionByName(empty_partitions, allowMissingColumns=True)
    if _can_write_directly(rebuilt, folder, partition_cols):
        _write_partitions_directly(rows, folder, partition_cols)
    else:
        replace_partitions(
            rows, folder, partition_cols, "csv", **CSV, **_NO_CHECKSUM_FILES
        )


def _can_write_directly(
    rebuilt: DataFrame, folder: str, partition_cols: Sequence[str]
) -> bool:
    """Return whether the partitions are nested, on a mounted file system and all under new top-level partitions.

    If the session sets ``maxRecordsPerFile``, defer to Spark's writer, which enforces that limit exactly.
    """
    spark = rebuilt.sparkSession
    has_record_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
    if (
        has_record_limit
        or len(partition_cols) < 2
        or not to_arrow_uri(spark, folder).startswith("file:")
    ):
        return False
    existing_partitions = list_names_with_prefix(spark, folder, f"{partition_cols[0]}=")
    return (
        not existing_partitions
        or rebuilt.filter(
            partition_folder(partition_cols[0]).isin(existing_partitions)
        ).isEmpty()
    )


def _write_partitions_directly(
    rows: DataFrame, folder: str, partition_cols: Sequence[str]
) -> None:
    """Stage the same folders and records as Spark's writer, then move each top-level partition into place.

    On a mounted file system, Spark's writer may spawn a process per file and folder to set permissions, and the driver
    then moves leaf partitions sequentially. With many small partitions, this overhead dominates the write time.
    """
    spark = rows.sparkSession
    staging_dir = f"{folder}/.staged-{uuid.uuid4().hex}"
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(staging_path)
    with use_full_parallelism(spark):
        write_files(_render_csv_files(rows, partition_cols), staging_dir)
    for name in list(list_child_names(spark, staging_dir)):
        (_, source), (_, target) = (
            resolve_hadoop_path(spark, f"{parent}/{name}")
            for parent in (staging_dir, folder)
        )
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not move {staging_dir}/{name} to {folder}/{name}")
    file_system.delete(staging_path, False)


def _render_csv_files(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` and ``content`` of each CSV file, splitting large partitions across several files."""
    header = rows.drop(*partition_cols).columns
    partition = F.struct(
        *(
            null_if_empty(F.col(name).cast("string")).alias(name)
            for name in partition_cols
        )
    ).alias("partition")
    line = F.to_csv(F.struct(*header), CSV).alias("line")
    lines = materialize(
        rows.select(partition, line, F.monotonically_increasing_id().alias("place"))
    )
    file_counts = lines.groupBy("partition").agg(
        F.ceil(F.count("*") / RECORDS_PER_FILE).alias("n_files")
    )
    with_file_counts = join_lookup(
        lines, file_counts.filter(F.col("n_files") > 1), ["partition"], "left"
    )
    by_file = with_file_counts.groupBy(
        "partition",
        F.pmod(F.xxhash64("place"), fill_null("n_files", 1)).alias("file_no"),
    )
    header_line = F.to_csv(F.struct(*map(F.lit, header)), CSV)
    content = F.concat_ws(
        "\n", header_line, collect_ordered_list("line", "place"), F.lit("")
    ).alias("content")
    path = F.concat_ws(
        "/",
        *map(partition_folder, partition_cols),
        F.format_string("part-%05d.csv", "file_no"),
    )
    return (
        by_file.agg(content)
        .select("partition.*", "file_no", "content")
        .select(path.alias("file_path"), "content")
    )
