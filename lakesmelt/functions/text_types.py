"""Type inference and parsing for string values.

The patterns are stricter than Spark's casts, which would accept ``1d`` as a number, ``2025`` as
a date and ``y`` as true.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.functions.columns import literal
from lakesmelt.functions.types import common_type, field_names, is_nested, type_sql

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT_PATTERN = r"[eE][+-]?\d+"
_NON_FINITE_PATTERN = r"NaN|[+-]?Inf(?:inity)?"
_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}(?:{_EXPONENT_PATTERN})?|{_NON_FINITE_PATTERN}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_BOOLEAN_PATTERN = r"(?i:true|false)"

# Candidate types for schema inference, narrowest first. Each has one bit in the type bitmask.
_CANDIDATE_TYPES = (
    IntegerType(),
    LongType(),
    DoubleType(),
    DateType(),
    TimestampType(),
    BooleanType(),
    StringType(),
)
_TYPE_BITS = {
    candidate.simpleString(): 1 << index
    for index, candidate in enumerate(_CANDIDATE_TYPES)
}
# Two extra bits flag integers that may lose precision as doubles, and the subset that exceeds 64 bits.
_LONG_WHOLE = 1 << len(_CANDIDATE_TYPES)
_WIDE_WHOLE = 2 << len(_CANDIDATE_TYPES)

_INTEGER_MAX_VALUES = {
    ByteType(): 2**7 - 1,
    ShortType(): 2**15 - 1,
    IntegerType(): 2**31 - 1,
    LongType(): 2**63 - 1,
}
_WIDEST_INTEGER_TYPE = DecimalType(38, 0)

LARGE_INTEGER_DIGITS = 16
"""Minimum digit count at which distinct integers can round to the same double."""


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"\A *(?:{pattern}) *\z")


def is_large_integer(text: str) -> str:
    """Return a SQL predicate for whether ``text`` is an integer that may lose precision as a double."""
    return _matches(text, rf"[+-]?0*+\d{{{LARGE_INTEGER_DIGITS},}}")


def _in_range(int_text: str, target: IntegralType | DecimalType) -> str:
    """Return a SQL predicate for whether the integer string ``int_text`` is within the range of ``target``.

    Digits are compared as strings because ``try_cast`` throws an exception internally on every overflow,
    which is many times slower than reading the record.
    """
    if isinstance(target, DecimalType):
        width = target.precision - target.scale
        limit = None
    else:
        max_value = _INTEGER_MAX_VALUES[target]
        width = len(str(max_value))
        limit = f"IF(contains({int_text}, '-'), '{max_value + 1}', '{max_value}')"
    digits = f"trim(LEADING '+-0' FROM trim({int_text}))"
    within_limit = f" AND lpad({digits}, {width}, '0') <= {limit}" if limit else ""
    return f"(octet_length({int_text}) < {width} OR (octet_length({digits}) <= {width}{within_limit}))"


def type_bitmask_sql(text: str) -> str:
    """Return a SQL aggregate that records each value's narrowest type in a bitmask; see ``infer_type_from_bitmask``.

    Regex matching dominates the cost, so cheap checks limit most values to one regex and skip
    matching entirely for words longer than ``Infinity``.
    """
    return f"""bit_or(CASE
        WHEN {text} IS NULL THEN 0
        WHEN {text} IN ('true', 'false') THEN {_TYPE_BITS["boolean"]}
        WHEN {text} > ':' THEN CASE
            WHEN octet_length({text}) > 8 AND NOT endswith({text}, ' ') THEN {_TYPE_BITS["string"]}
            WHEN NOT {_matches(text, f"{_BOOLEAN_PATTERN}|{_NON_FINITE_PATTERN}")} THEN {_TYPE_BITS["string"]}
            WHEN {_matches(text, _BOOLEAN_PATTERN)} THEN {_TYPE_BITS["boolean"]}
            ELSE {_TYPE_BITS["double"]} END
        WHEN contains({text}, '-') AND {_matches(text, _DATE_PATTERN)}
            THEN IF(try_cast({text} AS date) IS NULL, {_TYPE_BITS["string"]}, {_TYPE_BITS["date"]})
        WHEN NOT contains({text}, '.') AND {_matches(text, _INTEGER_PATTERN)} THEN CASE
            WHEN {_in_range(text, IntegerType())} THEN {_TYPE_BITS["int"]}
            WHEN octet_length({text}) < {LARGE_INTEGER_DIGITS} OR NOT {is_large_integer(text)} THEN {_TYPE_BITS["bigint"]}
            WHEN {_in_range(text, LongType())} THEN {_TYPE_BITS["bigint"] | _LONG_WHOLE}
            WHEN {_in_range(text, _WIDEST_INTEGER_TYPE)} THEN {_WIDE_WHOLE | _LONG_WHOLE}
            ELSE {_TYPE_BITS["double"] | _LONG_WHOLE} END
        WHEN {_matches(text, _NUMBER_PATTERN)} THEN {_TYPE_BITS["double"]}
        WHEN {_matches(text, _TIMESTAMP_PATTERN)} AND try_cast({text} AS timestamp) IS NOT NULL THEN {_TYPE_BITS["timestamp"]}
        WHEN {_matches(text, _BOOLEAN_PATTERN)} THEN {_TYPE_BITS["boolean"]}
        ELSE {_TYPE_BITS["string"]} END)"""


def infer_type_from_bitmask(bitmask: int) -> DataType:
    """Return the narrowest type that fits all observed values, or ``NullType`` if there were none."""
    observed_types = [
        candidate
        for candidate in _CANDIDATE_TYPES
        if bitmask & _TYPE_BITS[candidate.simpleString()]
    ]
    return reduce(
        common_type,
        observed_types,
        DoubleType() if bitmask & _WIDE_WHOLE else NullType(),
    )


def infer_lossless_type(bitmask: int) -> DataType:
    """Infer a type like ``infer_type_from_bitmask``, but avoid double where integers could lose precision.

    Fall back to decimal if all values are integers, and to string otherwise.
    """
    inferred_type = infer_type_from_bitmask(bitmask)
    if inferred_type != DoubleType() or not bitmask & _LONG_WHOLE:
        return inferred_type
    return StringType() if bitmask & _TYPE_BITS["double"] else _WIDEST_INTEGER_TYPE


def parse_text_sql(text: str, target: DataType) -> str:
    """Return SQL that parses ``text`` as ``target``, or gives null if it is invalid or would be truncated or rounded."""
    type_name = type_sql(target)
    cast = f"try_cast({text} AS {type_name})"
    if is_nested(target):
        return (
            f"from_json({_normalize_json_key_case(text, target)}, {literal(type_name)})"
        )
    match target:
        case IntegralType():
            return _parse_integer_sql(text, target)
        case DecimalType():
            is_lossless = f"{_matches(text, _NUMBER_PATTERN)} AND {cast} = try_cast({text} AS double)"
            is_valid = f"IF({_matches(text, _INTEGER_PATTERN)}, {_in_range(text, target)}, {is_lossless})"
        case FloatType() | DoubleType():
            is_lossless = f"try_cast({cast} AS decimal(38, 0)) = try_cast({text} AS decimal(38, 0))"
            is_exact = f"({_in_range(text, _WIDEST_INTEGER_TYPE)} AND {is_lossless})"
            is_valid = f"{_matches(text, _NUMBER_PATTERN)} AND (NOT {is_large_integer(text)} OR {is_exact})"
        case DateType():
            is_valid = _matches(text, _DATE_PATTERN)
        case TimestampType() | TimestampNTZType():
            is_valid = _matches(text, _TIMESTAMP_PATTERN)
        case BooleanType():
            is_valid = _matches(text, _BOOLEAN_PATTERN)
        case _:
            return cast
    return f"CASE WHEN {is_valid} THEN {cast} END"


def _normalize_json_key_case(json_text: str, target: DataType) -> str:
    """Match the key case of compact JSON to ``target``. Tables are case-insensitive, but the JSON parser is not."""
    for name in sorted(field_names(target)):
        key = json.dumps(name, ensure_ascii=False) + ":"
        replacement = re.sub(r"[\\$]", r"\\\g<0>", key)
        json_text = f"regexp_replace({json_text}, {literal('(?iu)' + re.escape(key))}, {literal(replacement)})"
    return json_text


def _parse_integer_sql(text: str, target: IntegralType) -> str:
    """Return SQL that parses an integer in any notation: ``417``, ``417.0`` or ``4.17e2``."""
    type_name = type_sql(target)
    int_part = f"substring_index({text}, '.', 1)"
    expanded = f"try_cast(try_cast({text} AS decimal(38, 0)) AS {type_name})"
    zero_fraction_pattern = _INTEGER_PATTERN + r"(?:\.0*)?"
    return f"""CASE
        WHEN {_matches(text, zero_fraction_pattern)} THEN IF({_in_range(int_part, target)}, try_cast({int_part} AS {type_name}), NULL)
        WHEN {_matches(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN)} AND {expanded} = try_cast({text} AS double) THEN {expanded}
        END"""
