"""Read the CSV and TSV job outputs with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources.files import load_folder

CSV_ROUND_TRIP_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0",
}


def read_csv(
    spark: SparkSession, folder: str, schema: str, **options: object
) -> DataFrame:
    """Read a folder of CSV files with headers, matching columns to ``schema`` by position.

    Unquoted empty fields are read as null and quoted ones as empty strings, so data written by ``sinks.delimited``
    round-trips unchanged.
    """
    return load_folder(spark, folder, "csv", schema, **CSV_ROUND_TRIP_OPTIONS | options)
