"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources.tables import table_path

CORPUS_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "embeddings": ["vec_id", "embedding"],
    "labels": ["doc_id", "quality", "toxic"],
    "pages": ["page_id", "url", "html"],
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting the columns declared in ``CORPUS_COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(CORPUS_COLUMNS[name])
