"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def bind_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(col), func)[0]


def string_array(values: Iterable[str]) -> Column:
    """A literal ``array<string>``, typed even when it is empty."""
    return F.lit(list(values)).cast("array<string>")


def fill_null(col: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``col`` with the literal ``default``."""
    return F.coalesce(col, F.lit(default))


def null_if_empty(col: ColumnOrName) -> Column:
    """Replace empty strings in ``col`` with null."""
    return F.nullif(col, F.lit(""))


def total(col: ColumnOrName) -> Column:
    """Sum ``col``, returning 0 instead of null when there are no non-null values."""
    return fill_null(F.sum(col), 0)
