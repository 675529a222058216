"""JSON serialization, and typed accessors for variants whose schema is not known in advance."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvet.functions.arrays import let

# Starting at the end of the previous match, captures any strings and punctuation, then the next number.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Randomized so that producers cannot spoof the marker.
_NUMBER_MARKER = f"number{uuid.uuid4().hex[:16]}:"


def json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def text_at(value: Column, path: str = "$") -> Column:
    """Return the string at ``path``, or the JSON text of a non-string value; null if missing or JSON null."""
    return F.try_variant_get(value, path, "string")


def is_rewritten(value: Column) -> Column:
    """Check whether a variant may differ from its source text, as parsing sorts keys and drops trailing zeros."""
    return ~F.schema_of_variant(value).isin("STRING", "BIGINT", "BOOLEAN", "VOID")


def raw_json_at(raw_json: Column, *path: str | int) -> Column:
    """Extract the JSON text at a path of keys and array indices. For duplicate keys, the last value is used."""
    for step in path:
        is_index = isinstance(step, int)
        raw_json = (
            F.get(raw_json_elements(raw_json), step)
            if is_index
            else F.from_json(raw_json, f"`{step}` string")[step]
        )
    return raw_json


def raw_json_elements(raw_json: Column) -> Column:
    """Return the JSON text of each element of a JSON array."""
    return F.from_json(raw_json, "array<string>")


def original_text(value: Column, raw_json: Column) -> Column:
    """Like ``text_at``, but fall back to the value's ``raw_json`` in the rare case that ``is_rewritten`` is true."""
    return F.when(is_rewritten(value), raw_json).otherwise(text_at(value))


def value_at(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if a path segment is missing or has the wrong type."""
    return F.try_variant_get(value, path, "variant")


def array_elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def object_members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def first_value(value: Column) -> Column:
    """Return the first element of an array, or the value itself if it is not an array."""
    return F.when(array_elements(value).isNull(), value).otherwise(
        value_at(value, "$[0]")
    )


def first_text(value: Column, raw_json: Column) -> Column:
    """Return the ``original_text`` of the ``first_value``."""
    first_json = F.when(array_elements(value).isNull(), raw_json).otherwise(
        raw_json_at(raw_json, 0)
    )
    return let(first_value(value), lambda first: original_text(first, first_json))


def drop_members(raw_json: Column, keys: Sequence[str]) -> Column:
    """Remove the given top-level keys from a JSON object string.

    Numbers are parsed as marker-prefixed strings to preserve all their digits and any exponent.
    """
    marked_json = F.regexp_replace(raw_json, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    filtered_members = F.map_filter(
        object_members(F.try_parse_json(marked_json)), lambda key, _: ~key.isin(*keys)
    )
    return F.regexp_replace(
        F.to_json(filtered_members), f'"{_NUMBER_MARKER}([^"]*)"', "$1"
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", text_at(value))


def as_integer(value: Column) -> Column:
    """Return a JSON integer as a bigint, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double. Strings such as ``"1"`` yield null because the quotes fail the cast."""
    return F.to_json(value).try_cast("double")


def as_numbers(value: Column) -> Column:
    """Return a numeric array or a single number as an array of doubles, or null for anything else."""
    numbers = F.transform(F.coalesce(array_elements(value), F.array(value)), as_number)
    return let(numbers, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed))


def is_true(value: Column) -> Column:
    """Check whether the value is JSON ``true``. Never returns null."""
    return F.to_json(value).eqNullSafe("true")
