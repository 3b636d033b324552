"""Expressions for parsing CSV text with one record per line and double quotes around values containing commas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    from_csv,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from lakesmelt.functions.columns import literal

# Skips an optional byte order mark and any blank lines, then captures the header.
_HEADER_LINE_PATTERN = r"\A\x{FEFF}?+(?:[ \t]*+(?:[\r\n]|\z))*+([^\r\n]*+)"

CSV_DIALECT_OPTIONS = {"escape": '"'}
"""Spark CSV parser options: a quote inside a quoted field is escaped by doubling it."""


def is_blank(line: Column) -> Column:
    """Return whether ``line`` is empty or contains only spaces and tabs. Blank lines are not records."""
    return ltrim(line, lit(" \t")) == ""


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing LF and CRLF line endings."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def extract_header_line(content: Column) -> Column:
    """Return the first nonblank line without a byte order mark, or null if there is none."""
    return nullif(regexp_extract(content, _HEADER_LINE_PATTERN, 1), lit(""))


def field_count(line: Column) -> Column:
    """Count the fields in ``line``, ignoring commas inside double quotes."""
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, r'"[^"]*+"?', "")
    ).otherwise(line)
    return (
        octet_length(unquoted_text) - octet_length(replace(unquoted_text, lit(","))) + 1
    )


def max_field_count(line: Column) -> Column:
    """Return an aggregate expression for an upper bound on the number of fields per line."""
    return coalesce(F.max(regexp_count(line, lit(","))), lit(0)) + 1


def positional_schema(num_fields: int) -> str:
    """Build a DDL schema of ``num_fields`` string columns named by position."""
    return ", ".join(f"_field{index} string" for index in range(num_fields))


def parse_header_fields(line: Column, max_fields: int) -> Column:
    """Parse a line of at most ``max_fields`` fields with Spark's CSV parser. Empty fields become ``''``."""

    def struct_to_array(record: Column) -> Column:
        return array(*(record[f"_field{index}"] for index in range(max_fields)))

    def remove_padding(fields: Column) -> Column:
        # The parser returns null for both empty and missing fields. Count trailing commas to distinguish them.
        last_non_null_index = array_max(
            transform(
                fields, lambda name, index: when(name.isNotNull(), index).otherwise(0)
            )
        )
        trailing_empty_count = regexp_count(
            regexp_extract(reverse(line), r'\A(?:(?:"")?,)*+', 0), lit(",")
        )
        return transform(
            F.slice(fields, 1, last_non_null_index + 1 + trailing_empty_count),
            lambda name: coalesce(name, lit("")),
        )

    parsed = array(from_csv(line, positional_schema(max_fields), CSV_DIALECT_OPTIONS))
    return transform(transform(parsed, struct_to_array), remove_padding)[0]


def disambiguate_header_sql(header: str) -> str:
    """Build SQL that appends the column index to each empty or duplicate name in the ``header`` array."""
    rename_expr = f"""transform({header}, (name, place) -> CASE
        WHEN name = '' THEN concat('_c', string(place))
        WHEN array_position(folded, lower(name)) <= place THEN concat(name, '_', string(place))
        ELSE name END)"""
    return _bind_lowercase_header(header, rename_expr)


def header_positions_sql(header: str, names: Iterable[str]) -> str:
    """Build SQL for each name's zero-based index in the ``header`` array (case-insensitive), or -1 if missing."""
    names_expr = f"array({', '.join(map(literal, names))})"
    return _bind_lowercase_header(
        header,
        f"transform({names_expr}, name -> int(array_position(folded, lower(name))) - 1)",
    )


def _bind_lowercase_header(header: str, expr: str) -> str:
    """Build SQL that evaluates ``expr`` with ``folded`` bound to the lowercased ``header``.

    A lambda parameter is used because Spark would inline a column and recompute it for each name.
    """
    return f"transform(array(transform({header}, name -> lower(name))), folded -> {expr})[0]"
