"""Strict JSON object parsing for batch and streaming DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.functions.arrays import pushdown_barrier

# The field name is random so that producers cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def with_json_object(
    df: DataFrame, json_col: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null unless it is exactly one UTF-8 JSON object.

    ``schema`` is DDL using only the ``string`` and ``variant`` types, which accept any JSON value:
    non-string values are read as compact JSON text. For duplicate keys, the last value is used.

    Spark's parser ignores anything after the first value. To detect trailing content, a sentinel field
    is inserted before the final brace, where it is parsed only if that brace closes the first value.
    """
    trimmed = r"if(endswith(_text, '}'), _text, trim(TRAILING ' \t\r\n' FROM _text))"
    json_prefix = "string(substr(binary(_text), 1, octet_length(_text) - 1))"
    sentinel_suffix = f"""if(contains(_text, '"'), ',', '') || '"{_SENTINEL}":1}}'"""
    with_sentinel = f"if(endswith(_text, '}}') AND is_valid_utf8(_text), {json_prefix} || {sentinel_suffix}, NULL)"
    parsed = F.from_json(
        "_text", f"{schema}, {_SENTINEL} int, _broken string", _STRICT_JSON_OPTIONS
    )
    validated = F.expr(
        f"if(_parsed._broken IS NULL AND _parsed.{_SENTINEL} = 1, _parsed, NULL)"
    )
    # The parser is interpreted; isolating it preserves whole-stage codegen for the surrounding steps.
    return (
        df.withColumn("_text", json_col)
        .withColumn("_text", F.expr(trimmed))
        .withColumn("_text", pushdown_barrier(F.expr(with_sentinel)))
        .withColumn("_parsed", pushdown_barrier(parsed))
        .select(*df.columns, validated.alias(output_col))
    )
