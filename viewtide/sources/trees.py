"""Load directory trees of raw files as DataFrames with one row per file.

Executors list and read the files through Arrow file systems (local, HDFS, S3, GCS, Azure). Spark's built-in readers
would hold the entire listing on the driver and silently skip empty files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.functions.columns import total
from viewtide.functions.paths import is_collected_path, to_canonical_path
from viewtide.sources.records import Record
from viewtide.tasks import Columns, map_batches
from viewtide.workspace import to_arrow_uri, materialize

# A record's source file, position in that file, and error code (null if valid).
LINEAGE_COLUMNS = ("file_path", "record_no", "fault")

_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, modified_at timestamp, size_bytes bigint"
)
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_SUCCESS\z|_temporary(/|\z))"
# Number of directory levels to redistribute across tasks. Below this depth, each task lists its folders recursively.
_PARALLEL_LISTING_DEPTH = 2
_BYTES_PER_TASK = 64 * 1024**2
_RECORDS_PER_BATCH = 2000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``file_path``, ``modified_at`` and ``size_bytes`` of every file under ``root``.

    No files are opened. Dot-prefixed names and Spark's commit artifacts are excluded. A missing root returns no rows.
    """
    root_uri = to_arrow_uri(spark, root)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                selector = FileSelector(
                    f"{base_path}/{folder}".rstrip("/"),
                    allow_not_found=True,
                    recursive=recursive,
                )
                if entries := [
                    (
                        entry.path[len(base_path) + 1 :],
                        entry.type == FileType.Directory,
                        entry.mtime,
                        entry.size,
                    )
                    for entry in file_system.get_file_info(selector)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*entries))), schema=batch.schema
                    )

    root_entry = F.from_json(
        F.lit('{"file_path": "", "is_folder": true}'), _LISTING_SCHEMA
    )
    entries_df = (
        spark.range(0, 1, 1, 1).select(root_entry.alias("entry")).select("entry.*")
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(expand_folders, recursive=False), _LISTING_SCHEMA
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    entries_df = entries_df.mapInArrow(
        partial(expand_folders, recursive=True), _LISTING_SCHEMA
    )
    return materialize(
        entries_df.filter(
            ~F.col("is_folder") & ~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
        ).drop("is_folder")
    )


def with_contents(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with each file's full text, or null if the file is unreadable or not valid UTF-8.

    Files are opened only when a query uses the column.
    """
    root_uri = to_arrow_uri(files_df.sparkSession, root)

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        file_system, base_path = FileSystem.from_uri(root_uri)
        contents = []
        for path in paths.to_pylist():
            try:
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
            except OSError:
                contents.append(None)
        return pa.array(contents, pa.binary())

    return _repartition_by_size(files_df).withColumn(
        "content", F.try_validate_utf8(read_contents("file_path").cast("string"))
    )


def read_records(
    files_df: DataFrame,
    root: str,
    parser: Callable[[BinaryIO], Iterator[Record]],
    record_schema: str,
) -> DataFrame:
    """Parse the listed files into one row per record, with the ``record_schema`` columns plus ``LINEAGE_COLUMNS``.

    Records are numbered from 1 and streamed, so a file does not need to fit in memory. An I/O error produces a final
    record for that file with ``fault`` set to ``unreadable``.
    """
    root_uri = to_arrow_uri(files_df.sparkSession, root)
    schema = f"{record_schema}, file_path string, record_no bigint, fault string"
    column_names = StructType.fromDDL(schema).names

    def parse_file(file_system: FileSystem, path: str) -> Iterator[Record]:
        try:
            with file_system.open_input_stream(path, compression=None) as file:
                yield from parser(file)
        except OSError:
            yield {"fault": "unreadable"}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        records = (
            record | {"file_path": path, "record_no": record_no}
            for batch in batches
            for path in batch["file_path"].to_pylist()
            for record_no, record in enumerate(
                parse_file(file_system, f"{base_path}/{path}"), 1
            )
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield {
                name: [record.get(name) for record in chunk] for name in column_names
            }

    return map_batches(
        _repartition_by_size(files_df).select("file_path"), read_partition, schema
    )


def read_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Return the ``list_files`` metadata and contents of files whose names end with ``suffix``."""
    return with_contents(
        list_files(spark, root).filter(F.col("file_path").endswith(suffix)), root
    )


def exclude_superseded_files(files_df: DataFrame) -> DataFrame:
    """Remove standalone files that are superseded by a collected folder from a listing of the daily CSV store."""
    superseded_df = files_df.filter(is_collected_path()).select(
        to_canonical_path().alias("file_path")
    )
    return files_df.join(superseded_df, "file_path", "left_anti")


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Return the metadata and contents of the store's files, excluding superseded files."""
    return with_contents(exclude_superseded_files(list_files(spark, root)), root)


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    num_partitions = files_df.agg(total("size_bytes")).first()[0] // _BYTES_PER_TASK
    return files_df.repartition(
        max(files_df.sparkSession.sparkContext.defaultParallelism, num_partitions),
        "file_path",
    )
