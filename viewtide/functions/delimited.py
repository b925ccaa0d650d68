"""Column expressions for splitting delimited text into lines and cells.

Spark's CSV reader applies one header to all files and does not expose line numbers or per-record field counts. The
audits need this information, so they parse each file's text with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column, string_array

BOM = "\N{BYTE ORDER MARK}"

# Matches the contents of a quoted cell. Possessive quantifiers keep long cells from growing the backtracking stack.
_QUOTED_BODY_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def lines(content: ColumnOrName) -> Column:
    """Split text on LF or CRLF, dropping trailing empty lines."""
    return F.split(F.rtrim(content, F.lit("\r\n")), r"\r?\n")


def first_line(content: ColumnOrName) -> Column:
    """Return the first line of the text without its line terminator."""
    return F.regexp_replace(F.substring_index(content, "\n", 1), r"\r\z", "")


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_BODY_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def csv_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted cells. An empty line yields an empty array."""
    line = as_column(line)
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(rf',((?:"{_QUOTED_BODY_PATTERN}"?)?[^,]*+)'),
        1,
    )
    return (
        F.when(line == "", string_array([]))
        .when(line.contains('"'), F.transform(raw_cells, _unquote))
        .otherwise(F.split(line, ","))
    )


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)


def csv_line(cells: ColumnOrName) -> Column:
    """Join an array of cells into a CSV line, quoting only where needed."""
    return F.array_join(F.transform(cells, _quote), ",", "")


def first_column_index(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is missing."""
    return (F.array_position(header, name) - 1).cast("int")


def last_column_index(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in the header, or -1 if it is missing."""
    position_from_end = F.array_position(F.reverse(header), name)
    return (
        F.when(position_from_end > 0, F.size(header) - position_from_end)
        .otherwise(-1)
        .cast("int")
    )


def get_cell_or_empty(cells: ColumnOrName, index: ColumnOrName | int) -> Column:
    """Return the cell at ``index``, or an empty string if the record is too short or the column is missing."""
    return F.coalesce(F.get(cells, index), F.lit(""))
