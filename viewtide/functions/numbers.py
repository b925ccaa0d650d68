"""Integer parsing and percentage calculations. Malformed input and 64-bit overflow parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column
from viewtide.functions.text import strip

DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_integer(text: ColumnOrName, pattern: str = SIGNED_DIGITS_PATTERN) -> Column:
    """Parse an integer from text that matches ``pattern`` exactly, with no surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(pattern), text).try_cast("bigint")


def parse_whole_decimal(text: ColumnOrName) -> Column:
    """Parse an integer, allowing surrounding whitespace and the ``123.0`` form found in spreadsheet exports."""
    return F.regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)(\.0*)?\s*\z", 1).try_cast(
        "bigint"
    )


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the trimmed text is a number without thousands separators or an exponent."""
    return strip(text).rlike(_PLAIN_DECIMAL_PATTERN)


def parse_truncated_decimal(text: ColumnOrName) -> Column:
    """Parse the integer part of a plain decimal number."""
    return F.regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*\z", 1).try_cast(
        "bigint"
    )


def round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place by scaling the floating-point value by 10, rounding half to even and scaling back."""
    return F.rint(value * 10) / 10


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, or null if ``denominator`` is zero."""
    return round_to_one_decimal(F.try_divide(numerator, denominator) * 100)


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute ``percent`` in integer arithmetic, rounding half away from zero to match SQL warehouses."""
    numerator, denominator = (
        as_column(value).cast("decimal(20,0)") for value in (numerator, denominator)
    )
    tenths = F.call_function(
        "div",
        F.abs(numerator) * 2000 + F.abs(denominator),
        F.nullifzero(F.abs(denominator) * 2),
    )
    return F.when((numerator < 0) != (denominator < 0), -tenths).otherwise(tenths) / 10
