"""Helpers for loading folders of Parquet, CSV, JSON or text files as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName
from viewtide.functions.paths import unescape_path_segment
from viewtide.session import session_setting
from viewtide.workspace import list_child_names, resolve_hadoop_path


def _load_tree(
    spark: SparkSession, reader: DataFrameReader, paths: str | list[str]
) -> DataFrame:
    """Load many small folders, running partition discovery with one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return reader.load(paths)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def load_folder(
    spark: SparkSession, folder: str, file_format: str, schema: str, **options: object
) -> DataFrame:
    """Load a folder, including its partition columns. Return an empty DataFrame if it is missing or empty."""
    if all(name.startswith(("_", ".")) for name in list_child_names(spark, folder)):
        return create_empty_df(spark, schema)
    return _load_tree(
        spark, spark.read.format(file_format).schema(schema).options(**options), folder
    )


def load_partitions(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    column: str,
    values: Iterable,
    **options: object,
) -> DataFrame:
    """Load the requested partitions of a table without listing files in the other partitions."""
    partition_dirs = {f"{column}={value}" for value in values}.intersection(
        list_child_names(spark, folder)
    )
    if not partition_dirs:
        return create_empty_df(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(basePath=folder, **options)
    )
    return _load_tree(
        spark, reader, [f"{folder}/{name}" for name in sorted(partition_dirs)]
    )


def relative_path(spark: SparkSession, uri: ColumnOrName, root: str) -> Column:
    """Convert a percent-encoded file URI from Spark to a decoded path relative to ``root``."""
    _, root_path = resolve_hadoop_path(spark, root)
    path = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substr(
        unescape_path_segment(path),
        F.lit(len(root_path.toUri().getPath().rstrip("/")) + 2),
    )
