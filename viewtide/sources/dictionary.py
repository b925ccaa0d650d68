"""Readers for Japanese dictionaries in MeCab source format, in which full-size dictionaries are distributed.

The folder contains UTF-8 files: any number of ``*.csv`` files of word forms, ``matrix.def`` with the connection cost
for each pair of context IDs, and ``unk.def`` with unknown-word entries. Tasks read the files in splits at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.morphology import EDGE, NOUN, RUN_COST, UNKNOWN
from viewtide.sources.files import load_folder

# Leading fields of a word form. The first context ID connects to the previous word, and the second to the next word.
_WORD_FORM_SCHEMA = (
    "surface string, link_class string, end_class string, cost int, pos string"
)
_CONNECTION_COST_SCHEMA = "left_class string, right_class string, cost int"
_BOUNDARY_CONTEXT_ID = "0"


def read_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the word forms as a replacement for ``word_forms``, with an ``end_class`` column. Drops incomplete rows."""
    return load_folder(
        spark, folder, "csv", _WORD_FORM_SCHEMA, pathGlobFilter="*.csv", escape='"'
    ).dropna()


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the connection cost matrix as a replacement for ``word_links``.

    Unknown words use the context IDs of the lowest-cost katakana noun in ``unk.def``. Their incoming connection costs
    are offset by that entry's cost minus ``RUN_COST``, so they are scored on the same scale as dictionary words.
    """
    katakana_entries = spark.read.csv(
        f"{folder}/unk.def", _WORD_FORM_SCHEMA, escape='"'
    ).filter(F.col("surface") == "KATAKANA")
    unknown_entry = (
        katakana_entries.filter(F.col("pos") == NOUN)
        .orderBy("cost", "link_class")
        .first()
    )
    if unknown_entry is None:
        raise ValueError(f"{folder}/unk.def has no entry for nouns in katakana")

    def explode_classes(id_col: str, unknown_id: str) -> Column:
        aliases = F.when(F.col(id_col) == _BOUNDARY_CONTEXT_ID, EDGE), F.when(
            F.col(id_col) == unknown_id, UNKNOWN
        )
        return F.explode(F.array_compact(F.array(id_col, *aliases)))

    cost_offset = F.when(
        F.col("right_class") == UNKNOWN, unknown_entry.cost - RUN_COST
    ).otherwise(0)
    return (
        spark.read.csv(f"{folder}/matrix.def", _CONNECTION_COST_SCHEMA, sep=" ")
        .dropna()  # Drop the first line, which contains only the matrix dimensions.
        .withColumn(
            "left_class", explode_classes("left_class", unknown_entry.end_class)
        )
        .withColumn(
            "right_class", explode_classes("right_class", unknown_entry.link_class)
        )
        .withColumn("cost", F.col("cost") + cost_offset)
    )
