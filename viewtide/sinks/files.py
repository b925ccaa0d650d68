"""Write files with explicit names, which Spark's built-in writers do not support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.workspace import to_arrow_uri, materialize


def fill_unreadable_content(files: DataFrame) -> DataFrame:
    """Fill null ``content`` with an invalid UTF-8 placeholder so copies of unreadable files remain unreadable."""
    placeholder = F.lit(b"\xff The original of this file could not be read.\n")
    return files.withColumn(
        "content", F.coalesce(F.col("content").cast("binary"), placeholder)
    )


def write_files(files: DataFrame, root: str, overwrite: bool = True) -> int:
    """Write each row's ``content`` verbatim to its ``file_path`` under ``root`` and return the number of files written.

    Tasks write through Arrow file systems (local, HDFS, S3, GCS, Azure). Each file is written to a temporary path and
    then renamed, so task retries and job restarts never leave a partial file at the target path. Existing files are
    skipped if ``overwrite`` is false.
    """
    writable_files = files.select(
        F.col("file_path").alias("destination"), "content"
    ).dropna(subset=["content"])
    return (
        _build_write_plan(writable_files, root, overwrite)
        .agg(F.count_if("written"))
        .first()[0]
    )


def write_files_with_status(
    files: DataFrame, root: str, overwrite: bool = True
) -> DataFrame:
    """Like ``write_files``, but write to ``destination`` and return the remaining columns with a ``written`` flag.

    Rows with null ``content`` are returned without being written, so jobs can report on their files in the same pass.
    """
    return materialize(_build_write_plan(files, root, overwrite))


def _build_write_plan(files: DataFrame, root: str, overwrite: bool) -> DataFrame:
    root_uri = to_arrow_uri(files.sparkSession, root)

    def write_batches(batches):
        import uuid

        import pyarrow as pa
        from pyarrow.fs import FileSystem, FileType

        file_system, base_path = FileSystem.from_uri(root_uri)

        def write_file(path, content):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(
                    f"{path!r} is not a plain path below the output folder"
                )
            target = f"{base_path}/{path}"
            if (
                not overwrite
                and file_system.get_file_info(target).type != FileType.NotFound
            ):
                return False
            folder = target.rpartition("/")[0]
            file_system.create_dir(folder)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, target)
            return True

        for batch in batches:
            pending = zip(batch["destination"].to_pylist(), batch["content"])
            written = pa.array(
                [
                    content.is_valid and write_file(path, content)
                    for path, content in pending
                ],
                pa.bool_(),
            )
            passthrough = {
                name: batch[name]
                for name in batch.schema.names
                if name not in ("destination", "content")
            }
            yield pa.record_batch(passthrough | {"written": written})

    output_template = files.drop("destination", "content").withColumn(
        "written", F.lit(False)
    )
    return files.mapInArrow(write_batches, output_template.schema.toNullable())
