"""Column expressions for documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, fill_null

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return fill_null(F.array_size(F.regexp_extract_all(text, F.lit(WORD), 0)), 0).cast(
        "bigint"
    )


def hash_128(*cols: ColumnOrName) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible across trillions of values."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text`` to identify documents with null or reused ids.

    The key is never null, so it is safe as a join key. Keys sort by id with nulls last, and duplicate rows share a key.
    Its fields are nullable to match the schema read back from a table; otherwise joining the two would add a cast and
    an extra shuffle.
    """
    is_null_id = F.when(F.isnull("doc_id"), True)
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(is_null_id.alias("unnamed"), "doc_id", text_hash.alias("text_hash"))
