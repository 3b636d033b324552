"""Read formats that provide their own schema: Parquet, ORC, text and any other that Spark supports."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StringType, StructField, StructType

from lakesmelt.errors import SourceError
from lakesmelt.functions.columns import SOURCE_FILE, quoted
from lakesmelt.functions.conversions import infer_common_schema, cast_sql
from lakesmelt.functions.types import fields_by_name, fold_case, to_parquet_compatible
from lakesmelt.sources.files import (
    FILE_PATH_SQL,
    Source,
    SourceRows,
    get_source_fields,
    raw_text_column_name,
)
from lakesmelt.sources.footers import group_files_by_schema

# Spark error conditions for type conflicts between files and for a missing footer, such as in an empty file.
_RECOVERABLE_READ_ERRORS = ("CANNOT_MERGE", "CANNOT_READ_FILE_FOOTER")


def read_typed(spark: SparkSession, source: Source) -> SourceRows:
    """Read all files with a merged schema, widening conflicting types to one that fits all values.

    Uses a single scan, or one scan per distinct schema if Spark cannot merge them.
    """
    try:
        return _read_with_merged_schema(spark, source)
    except (Py4JJavaError, PySparkException) as error:
        raise SourceError(
            f"cannot read {source.folder} as {source.format!r}"
        ) from error


def to_source_rows(df: DataFrame) -> SourceRows:
    """Wrap a file scan in ``SourceRows``, adding each row's source file."""
    schema = get_source_fields(fold_case(df.schema))
    return SourceRows(df.selectExpr(*map(quoted, schema.names), FILE_PATH_SQL), schema)


def _read_with_merged_schema(spark: SparkSession, source: Source) -> SourceRows:
    try:
        return to_source_rows(source.scan(spark, source.format, mergeSchema=True))
    except (Py4JJavaError, PySparkException) as error:
        if not any(condition in str(error) for condition in _RECOVERABLE_READ_ERRORS):
            raise
    groups = [
        to_source_rows(source.only(paths).scan(spark, source.format))
        for paths in group_files_by_schema(spark, source)
    ]
    if not groups:
        return SourceRows.empty(spark)
    schema = infer_common_schema([(group.rows, group.schema) for group in groups])
    target_fields = fields_by_name(schema)
    widened_columns = {
        name
        for group in groups
        for name, field in fields_by_name(group.schema).items()
        if target_fields[name].dataType not in (field.dataType, StringType())
    }
    return SourceRows(
        reduce(
            DataFrame.union,
            (
                _conform_to_schema(
                    group, to_parquet_compatible(schema), widened_columns
                )
                for group in groups
            ),
        ),
        schema,
    )


def _conform_to_schema(
    source_rows: SourceRows, schema: StructType, widened_columns: set[str]
) -> DataFrame:
    """Cast the rows to ``schema``. Widened columns also keep each value's text as formatted by its original type."""
    source_fields = fields_by_name(source_rows.rows.schema)
    select_exprs = []
    for name, field in fields_by_name(schema).items():
        source_field = source_fields.get(name, StructField(name, NullType()))
        select_exprs.append(
            f"{cast_sql(quoted(source_field.name), source_field.dataType, field.dataType)} AS {quoted(field.name)}"
        )
        if name in widened_columns:
            select_exprs.append(
                f"{cast_sql(quoted(source_field.name), source_field.dataType, StringType())} AS {quoted(raw_text_column_name(name))}"
            )
    return source_rows.rows.selectExpr(*select_exprs, SOURCE_FILE)
