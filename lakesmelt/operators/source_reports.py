"""Profiling reports for raw CSV and JSON deliveries: discovered fields and malformed records."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    schema_of_variant,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from lakesmelt.functions import csv_text
from lakesmelt.functions.json_text import (
    JSON_PARSING_CONF,
    parse_json_objects,
    with_parsed_record,
)
from lakesmelt.session import checkpoint_dataframe, requiring

# Maps Spark variant types to JSON value kinds. All other variant types are numbers.
_VALUE_KINDS = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "OBJECT": "object",
    "ARRAY": "list",
}


def find_malformed_csv_lines(files_df: DataFrame) -> DataFrame:
    """Return the lines of each ``body`` whose field count differs from its header's.

    The result has the other columns of ``files_df``, plus ``problem`` and ``line_text``.
    """
    body, line = col("body"), col("line_text")
    with_expected_df = files_df.withColumn(
        "expected", csv_text.field_count(csv_text.extract_header_line(body))
    )
    lines_df = with_expected_df.withColumn(
        "line_text", explode(csv_text.split_lines(body))
    ).filter(~csv_text.is_blank(line))
    field_count_diff = csv_text.field_count(line) - col("expected")
    problem = when(field_count_diff < 0, "too_few_fields").otherwise("too_many_fields")
    return (
        lines_df.filter(field_count_diff != 0)
        .withColumn("problem", problem)
        .drop("body", "expected")
    )


def find_malformed_json_lines(lines_df: DataFrame) -> DataFrame:
    """Return rows whose ``line_text`` is neither blank nor one complete JSON object, with a ``problem`` column."""
    parsed_df = with_parsed_record(
        lines_df.filter(~csv_text.is_blank(col("line_text"))),
        "line_text",
        StructType(),
        "_record",
    )
    return (
        parsed_df.filter("_record IS NULL")
        .drop("_record")
        .withColumn("problem", lit("not_an_object"))
    )


def preview_json_fields(
    lines_df: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the line count per top-level field and value kind from a sample of ``line_text``.

    Lines are sampled first because parsing dominates the cost. If an object has a duplicate key,
    the last value is used, as it is during ingestion.
    """
    variant_type = substring_index(schema_of_variant("value"), "<", 1)
    value_kind = coalesce(
        *(when(variant_type == name, kind) for name, kind in _VALUE_KINDS.items()),
        lit("number"),
    )
    estimated_lines = (
        F.round(count("*") / fraction).cast("bigint").alias("estimated_lines")
    )
    with requiring(lines_df.sparkSession, JSON_PARSING_CONF):
        objects_df = parse_json_objects(
            lines_df.sample(fraction=fraction, seed=seed), "line_text"
        )
        fields_df = objects_df.selectExpr(
            "explode(CAST(object AS map<string, variant>)) AS (field_name, value)"
        )
        return checkpoint_dataframe(
            fields_df.groupBy("field_name", value_kind.alias("value_kind")).agg(
                estimated_lines
            )
        )


def iter_field_paths(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Flatten a discovered schema to dotted field paths and short type names."""
    for field in schema:
        yield prefix + field.name, _short_type_name(field.dataType)
        if isinstance(field.dataType, StructType):
            yield from iter_field_paths(field.dataType, f"{prefix}{field.name}.")


def build_column_history(files_df: DataFrame) -> DataFrame:
    """Return the columns known as of each CSV ``delivery``, and how many of its files contain each one.

    A column is known from the first delivery in which it appears in a ``body`` header. Names are
    lowercased, and files without a header are ignored. Files are aggregated to one row per delivery
    before the known columns are carried forward.
    """
    headers_df = files_df.groupBy(
        "delivery", lower(csv_text.extract_header_line(col("body"))).alias("header")
    ).count()
    headers_df = checkpoint_dataframe(
        headers_df.observe(
            observation := Observation(), csv_text.max_field_count(col("header"))
        )
    )
    fields = csv_text.parse_header_fields(col("header"), *observation.get.values())
    # Append a null sentinel to each header so that the same aggregation also counts the files.
    names = array_append(array_distinct(fields), lit(None).cast("string"))
    file_counts = headers_df.withColumn("name", explode_outer(names)).groupBy(
        "delivery", "name"
    )
    file_counts = file_counts.agg(expr("sum(IF(header IS NULL, 0, count)) AS files"))
    columns_df = file_counts.withColumn(
        "is_new", col("delivery") == F.min("delivery").over(Window.partitionBy("name"))
    )
    deliveries_df = columns_df.groupBy("delivery").agg(
        expr("max(files) AS files"),
        expr(
            "map_from_entries(collect_list(struct(name, files)) FILTER (WHERE name IS NOT NULL)) AS having"
        ),
        expr("collect_list(name) FILTER (WHERE is_new) AS added"),
    )
    cumulative_additions = collect_list(when(size("added") > 0, col("added"))).over(
        Window.orderBy("delivery")
    )
    history_df = deliveries_df.withColumn("known", flatten(cumulative_additions))
    return history_df.withColumn("column_name", explode("known")).selectExpr(
        "delivery",
        "column_name",
        "array_contains(added, column_name) AS is_new",
        "coalesce(having[column_name], 0) AS files_with",
        "files - files_with AS files_without",
    )


def _short_type_name(data_type: DataType) -> str:
    match data_type:
        case StructType():
            return "struct"
        case ArrayType():
            return f"array<{_short_type_name(data_type.elementType)}>"
        case NullType():
            return "string"
    return data_type.simpleString()
