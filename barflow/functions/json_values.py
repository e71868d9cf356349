"""Strict parsing of JSON objects.

Plain ``from_json`` is too lenient for validation: it accepts single quotes and trailing text, and
coerces ``17`` to ``"17"`` for a string field. This module parses fields as variants, which preserve
their JSON type, and casts them only when that type is the expected one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` into a struct of variant ``fields``, or null unless it is exactly one JSON object.

    A missing field is SQL null, whereas a JSON ``null`` is a variant. The parser stops after the first
    value, so the text is wrapped in an array ending in a sentinel, which the parser reaches only if the
    object has no trailing content. The sentinel is the hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text)
    schema = ", ".join(f"`{name}`: variant" for name in fields)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(
        wrapped,
        f"array<struct<{schema}, {_SENTINEL_FIELD}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        (F.size(items) == 2) & (F.get(items, 1)[_SENTINEL_FIELD] == sentinel),
        F.get(items, 0),
    )


def is_missing(value: Column) -> Column:
    """Return true for a missing field or a JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Cast a JSON string to a string column, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double, returning null for any other value, including ``"1.5"`` and ``true``."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
