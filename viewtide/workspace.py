"""The shared folder for checkpoints and scratch output, and path helpers for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import session_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="viewtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result is cheap to reuse and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and sort order to avoid redundant shuffles and sorts downstream.

    Checkpointing an adaptive plan loses both, so AQE is disabled here. As a result, skewed joins are not split.
    """
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(rows)


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch folder as Parquet and read them back. Use instead of ``materialize`` in loops.

    A checkpoint inherits its plan's size estimate, which every join multiplies until planning itself takes hours.
    Reading from Parquet resets the estimate to the actual data size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the folder for this application's intermediate tables. It can be deleted once the application ends."""
    return f"{get_shared_folder(spark).rstrip('/')}/scratch/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return new_run_folder(get_scratch_folder(spark))


def new_run_folder(parent: str) -> str:
    """Return a unique run path under ``parent``. Names sort by creation time."""
    return f"{parent.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, otherwise a new run path for ``job`` in the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else new_run_folder(f"{get_shared_folder(spark).rstrip('/')}/{job}")
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Resolve ``path`` to a Hadoop ``(FileSystem, Path)`` pair the same way Spark's readers do."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that Arrow file systems can resolve on executors."""
    _, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(r"^s3[an]:", "s3:", hadoop_path.toUri().toASCIIString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, or a file's own name. Yield nothing if the path is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        children = file_system.listStatusIterator(hadoop_path)
        while children.hasNext():
            yield children.next().getPath().getName()


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the child names that start with ``prefix``, which must not contain glob metacharacters.

    Filtering runs in the JVM to avoid Py4J calls for each non-matching entry.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    prefix_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
    return [
        child.getPath().getName()
        for child in file_system.listStatus(hadoop_path, prefix_filter)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)
