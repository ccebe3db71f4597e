"""Strictly typed accessors for JSON values stored as ``VARIANT``.

Variant casts coerce types: ``"12"`` and ``true`` both cast to numbers, and ``5`` casts to a string.
These accessors return null on a JSON type mismatch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the prefix of a ``schema_of_variant`` result to its JSON type.
_TYPE_BY_PREFIX = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}
_PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL NULL for a missing value."""
    type_map = F.create_map(
        *[F.lit(text) for entry in _TYPE_BY_PREFIX.items() for text in entry]
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 3)]


def json_string(value: Column) -> Column:
    """Extract a JSON string. No other JSON type casts to binary, so the cast also serves as the type check."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(json_type(value) == "boolean", value.try_cast("boolean"))


def parse_quoted_number(value: Column) -> Column:
    """Parse a JSON string containing a plain decimal, such as ``"-12.5"``, as a double."""
    return F.regexp_substr(json_string(value), F.lit(_PLAIN_DECIMAL)).cast("double")


def parse_lenient_number(value: Column) -> Column:
    """Parse a JSON number, also accepting the quoted decimals sent by producers that skip validation."""
    return F.coalesce(json_number(value), parse_quoted_number(value))
