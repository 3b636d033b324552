"""Expressions for strict JSON Lines parsing, requiring exactly one complete object per line.

Spark's parsers stop after the first value, so they would accept ``{"a":1} junk`` or two
concatenated objects and silently drop the rest. Each line is therefore wrapped in an envelope that is
well-formed only if nothing follows the line's first value.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    flatten,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    schema_of_variant_agg,
    size,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lakesmelt.functions.text_types import LARGE_INTEGER_DIGITS

JSON_PARSING_CONF = {
    "spark.sql.variant.allowDuplicateKeys": True,
    "spark.sql.caseSensitive": True,
}
"""Spark settings that make variant parsing match struct parsing: keys are case-sensitive and may be duplicated."""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# The envelope key is randomized so that an input line cannot overwrite it.
_ENVELOPE_ITEMS_KEY = f"items_{uuid.uuid4().hex[:12]}"
# Matches every string, and captures keys whose value is a large integer or an array containing one.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LARGE_INTEGER_KEY_PATTERN = rf'({_JSON_STRING_PATTERN})\s*:[^"{{}}]*?(?<![\d.])\d{{{LARGE_INTEGER_DIGITS},}}+(?![.eE])|{_JSON_STRING_PATTERN}'


def _wrap_in_envelope(line_col: str) -> Column:
    return concat(
        lit(f'{{"{_ENVELOPE_ITEMS_KEY}":['), col(line_col), lit('],"closed":true}')
    )


def with_parsed_record(
    df: DataFrame, line_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each line parsed using ``schema``, or null if it isn't exactly one complete object."""
    envelope_schema = (
        StructType()
        .add(_ENVELOPE_ITEMS_KEY, ArrayType(schema))
        .add("closed", "boolean")
        .add("error", "string")
    )
    parsed = col(output_col)
    is_valid = (
        parsed["error"].isNull()
        & parsed["closed"]
        & (size(parsed[_ENVELOPE_ITEMS_KEY]) == 1)
    )
    envelope_df = df.withColumn(
        output_col,
        from_json(_wrap_in_envelope(line_col), envelope_schema, _STRICT_JSON_OPTIONS),
    )
    return envelope_df.withColumn(
        output_col, when(is_valid, get(parsed[_ENVELOPE_ITEMS_KEY], 0))
    )


def parse_json_objects(df: DataFrame, line_col: str) -> DataFrame:
    """Parse each line into the variant column ``object``, or null if it isn't exactly one complete object."""
    return _parse_envelopes(df, line_col).select(_get_envelope_item(0).alias("object"))


def describe_objects(df: DataFrame, line_col: str) -> tuple[StructType, frozenset[str]]:
    """Return the schema inferred from all valid lines, and the keys that hold large integers.

    Mixed-type fields are inferred as variant. Keys are lowercased and collected from every nesting level.
    """
    has_large_integer = col("parsed").isNotNull() & col(line_col).rlike(
        rf"\d{{{LARGE_INTEGER_DIGITS}}}"
    )
    keys = when(
        has_large_integer,
        array_distinct(regexp_extract_all(line_col, lit(_LARGE_INTEGER_KEY_PATTERN))),
    )
    # Infer the schema from the envelopes to avoid copying each object out of its envelope.
    summary_df = _parse_envelopes(df, line_col).agg(
        schema_of_variant_agg("parsed"), flatten(collect_set(keys))
    )
    schema_ddl, large_integer_keys = summary_df.first()
    envelope_type = DataType.fromDDL(
        re.sub(r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", schema_ddl)
    )
    schema = (
        envelope_type[_ENVELOPE_ITEMS_KEY].dataType.elementType
        if isinstance(envelope_type, StructType)
        else StructType()
    )
    return schema, frozenset(
        json.loads(key, strict=False).lower() for key in large_integer_keys if key
    )


def _parse_envelopes(df: DataFrame, line_col: str) -> DataFrame:
    starts_with_brace = ltrim(col(line_col), lit(" \t\r\n")).startswith("{")
    envelope_df = df.select(
        line_col,
        when(starts_with_brace, try_parse_json(_wrap_in_envelope(line_col))).alias(
            "parsed"
        ),
    )
    is_valid = (
        try_variant_get("parsed", "$.closed", "boolean")
        & _get_envelope_item(1).isNull()
    )
    return envelope_df.withColumn("parsed", when(is_valid, col("parsed")))


def _get_envelope_item(index: int) -> Column:
    return variant_get("parsed", f"$.{_ENVELOPE_ITEMS_KEY}[{index}]", "variant")
