"""Validation and parsing of JSON documents that may be truncated, malformed or contain values of the wrong type.

All parsing uses the same streaming parser in strict mode, so validity does not depend on document size or session
configuration. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from viewtide.functions.columns import ColumnOrName, bind_once, fill_null
from viewtide.functions.dates import parse_instant
from viewtide.functions.numbers import parse_whole_decimal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Spark stops parsing after the first value, so the input is wrapped in an array with a trailing sentinel that the
# parser must reach. An input could close the array itself and spoof one sentinel, but never both at the same index.
_END_SENTINELS = (7_041_592_653_589_793_238, 2_718_281_828_459_045_235)

# Spark coerces any JSON value to a string, so JSON strings are prefixed with a marker to distinguish them.
_STRING_MARKER = "'"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)"'


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value."""

    def reaches_sentinel(sentinel: int) -> Column:
        parsed = F.from_json(
            F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        return F.get(parsed, 1).eqNullSafe(str(sentinel))

    return reaches_sentinel(_END_SENTINELS[0]) & reaches_sentinel(_END_SENTINELS[1])


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object, validating its values without materializing them.

    An integer has only one JSON representation, so the slower two-sentinel check is needed only when the text contains
    the sentinel's digits.
    """
    trimmed = _trim_if_starts_with(text, "{")
    sentinel = _END_SENTINELS[0]
    wrapped = F.concat(F.lit("["), trimmed, F.lit(f',{{"{sentinel}":{sentinel}}}]'))
    parsed_sentinel = F.get(
        F.from_json(
            wrapped, f"array<struct<`{sentinel}`: bigint>>", _STRICT_JSON_OPTIONS
        ),
        1,
    )[str(sentinel)]
    return F.when(F.contains(text, F.lit(str(sentinel))), is_json(trimmed)).otherwise(
        parsed_sentinel.eqNullSafe(sentinel)
    )


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse text into a struct of the given ``name: type`` fields, or null if it is not one complete JSON object.

    A field that is missing or cannot be cast becomes null without affecting the others. Unknown keys are ignored.
    Any value can be read as a string, and integers may be quoted.
    """
    return F.when(is_object(text), parse_trusted_json_object(text, fields_ddl))


def parse_trusted_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse like ``parse_json_object``, but skip validation. The text must be one complete JSON object."""
    return _parse_as_type(text, DataType.fromDDL(f"struct<{fields_ddl}>"))


def parse_typed_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse a flat, already validated object like ``parse_json_object``, but require values to match their field types.

    Strings and timestamps must be JSON strings, booleans ``true`` or ``false``, and integers whole numbers.
    """
    schema = DataType.fromDDL(f"struct<{fields_ddl}>")
    string_schema = StructType(
        [StructField(_STRING_MARKER + field.name, StringType()) for field in schema]
    )
    return bind_once(
        F.from_json(
            _mark_strings(_trim_if_starts_with(text, "{")),
            string_schema,
            _STRICT_JSON_OPTIONS,
        ),
        lambda raw: F.struct(
            *(
                _cast_marked_value(
                    raw[_STRING_MARKER + field.name], field.dataType
                ).alias(field.name)
                for field in schema
            )
        ),
    )


def extract_json_elements(text: ColumnOrName, key: str) -> Column:
    """Return each element of the array at ``key`` as single-line JSON, or null unless the text is an object with that array."""

    def remove_markers(element: Column) -> Column:
        quoted = F.btrim(
            F.to_json(F.array(_extract_marked_string(element))), F.lit("[]")
        )
        nested = F.regexp_replace(
            element, f'"{_STRING_MARKER}{_STRING_BODY_PATTERN}', '"$1"'
        )
        return F.when(element.startswith(_STRING_MARKER), quoted).otherwise(
            fill_null(nested, "null")
        )

    elements = F.from_json(
        _mark_strings(text),
        f"`{_STRING_MARKER}{key}` array<string>",
        _STRICT_JSON_OPTIONS,
    )[_STRING_MARKER + key]
    return F.when(is_object(text), F.transform(elements, remove_markers))


def _trim_if_starts_with(text: ColumnOrName, bracket: str) -> Column:
    trimmed = F.ltrim(text, F.lit(" \t\r\n"))
    return F.when(trimmed.startswith(bracket), trimmed)


def _parse_json_array(text: Column) -> Column:
    return F.from_json(
        _trim_if_starts_with(text, "["), "array<string>", _STRICT_JSON_OPTIONS
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return StringType()
    return StructType(
        [
            StructField(field.name, _with_string_leaves(field.dataType))
            for field in data_type
        ]
    )


def _parse_as_type(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse JSON text as ``data_type``. Arrays are parsed per element because Spark nulls a whole array on one type mismatch."""
    if not isinstance(data_type, StructType):
        return _convert_value(text, data_type)
    parsed = F.from_json(
        _trim_if_starts_with(text, "{"),
        _with_string_leaves(data_type),
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(parsed, lambda value: _convert_value(value, data_type))


def _convert_value(value: Column, data_type: DataType) -> Column:
    if data_type == _with_string_leaves(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            _convert_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            _parse_json_array(value),
            lambda element: _parse_as_type(element, data_type.elementType),
        )
    return parse_whole_decimal(value).try_cast(data_type)


def _mark_strings(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, f'"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1"')


def _extract_marked_string(marked_value: Column) -> Column:
    return F.when(
        marked_value.startswith(_STRING_MARKER), F.substr(marked_value, F.lit(2))
    )


def _cast_marked_value(marked_value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return _extract_marked_string(marked_value)
        case TimestampType():
            return parse_instant(_extract_marked_string(marked_value))
        case BooleanType():
            return F.when(marked_value.isin("true", "false"), marked_value == "true")
        case ArrayType():
            return F.transform(
                _parse_json_array(marked_value),
                lambda element: _cast_marked_value(element, data_type.elementType),
            )
    return parse_whole_decimal(
        F.coalesce(_extract_marked_string(marked_value), marked_value)
    ).try_cast(data_type)
