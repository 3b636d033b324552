"""Read JSON Lines files as one record per nonblank line, preserving nested objects and arrays."""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakesmelt.functions.columns import CORRUPT_RECORD, SOURCE_FILE, literal, quoted
from lakesmelt.functions.conversions import cast_sql
from lakesmelt.functions.csv_text import is_blank
from lakesmelt.functions.json_text import (
    JSON_PARSING_CONF,
    describe_objects,
    with_parsed_record,
)
from lakesmelt.functions.types import (
    common_type,
    fold_case,
    is_nested,
    map_children,
    to_parquet_compatible,
    type_sql,
)
from lakesmelt.session import requiring
from lakesmelt.sources.files import (
    FILE_PATH_SQL,
    FILE_SIZE_SQL,
    Source,
    SourceRows,
    get_source_fields,
    raw_text_column_name,
    repartition_oversized_files,
)


def read_json(
    spark: SparkSession, source: Source, known_schema: StructType
) -> SourceRows:
    """Read JSON Lines files using a schema inferred from all lines.

    Scalar values are returned as strings, and nested values alongside their raw text. A line that isn't
    one complete JSON object yields a record of nulls, with its raw text in ``_corrupt_record``.
    """
    lines_df = source.scan(spark, "text", "_line string").selectExpr(
        "_line", FILE_PATH_SQL, FILE_SIZE_SQL
    )
    lines_df = repartition_oversized_files(lines_df, source.sizes).filter(
        ~is_blank(col("_line"))
    )

    inferred_schema, large_int_fields = _infer_schema_details(lines_df, "_line")
    lossless_schema = get_source_fields(
        _to_lossless_type(inferred_schema, large_int_fields)
    )
    # Parse with the widened type so that nested 7 and 7.0 stay distinct when their field is a string.
    parse_schema = common_type(
        lossless_schema, common_type(fold_case(lossless_schema), known_schema)
    )[: len(lossless_schema)]
    schema = fold_case(parse_schema)

    string_schema = StructType(
        [StructField(name, StringType()) for name in parse_schema.names]
    )
    # Names that differ only in case are ambiguous to Spark, so rename the fields by position.
    positional_schema = StructType(
        [StructField(f"f{index}", StringType()) for index in range(len(parse_schema))]
    )
    parsed_df = with_parsed_record(
        lines_df, "_line", string_schema, "_record"
    ).withColumn("_record", col("_record").cast(positional_schema))
    result_df = parsed_df.selectExpr(
        *(
            expr
            for field in to_parquet_compatible(schema)
            for expr in _build_field_expressions(
                field, to_parquet_compatible(parse_schema)
            )
        ),
        f"IF(_record IS NULL, _line, NULL) AS {CORRUPT_RECORD}",
        SOURCE_FILE,
    )
    double_fields = {
        field.name.lower()
        for field in fold_case(inferred_schema)
        if field.dataType == DoubleType()
    }
    result_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    return SourceRows(
        result_df,
        result_schema,
        beyond_double=frozenset(double_fields & large_int_fields),
    )


def infer_json_schema(lines_df: DataFrame, json_column: str) -> StructType:
    """Infer the schema of all lines that hold one complete JSON object, in a single distributed pass.

    Field names are case-sensitive. Integers are inferred as bigint, other numbers as double, and
    mixed-type fields as string. A field that is always null is ``NullType``.
    """
    return _infer_schema_details(lines_df, json_column)[0]


def _infer_schema_details(
    lines_df: DataFrame, json_column: str
) -> tuple[StructType, Set[str]]:
    with requiring(lines_df.sparkSession, JSON_PARSING_CONF):
        raw_schema, large_int_fields = describe_objects(lines_df, json_column)
    return _resolve_column_type(raw_schema), large_int_fields


def _resolve_column_type(described: DataType) -> DataType:
    match described:
        case DecimalType():
            return DoubleType()
        case VariantType():
            return StringType()
    return map_children(described, _resolve_column_type)


def _to_lossless_type(
    data_type: DataType, large_int_fields: Set[str], field_name: str = ""
) -> DataType:
    """Recursively replace double with string wherever an integer would lose precision."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name,
                    _to_lossless_type(field.dataType, large_int_fields, field.name),
                )
                for field in data_type
            ]
        )
    if data_type == DoubleType() and field_name.lower() in large_int_fields:
        return StringType()
    return map_children(
        data_type, lambda child: _to_lossless_type(child, large_int_fields, field_name)
    )


def _build_field_expressions(field: StructField, parse_schema: StructType) -> list[str]:
    """Build the SQL expressions for ``field``, coalescing all case variants of its name."""
    types_by_ref = {
        f"_record.f{index}": candidate.dataType
        for index, candidate in enumerate(parse_schema)
        if candidate.name.lower() == field.name.lower()
    }
    raw_text_sql = f"coalesce({', '.join(types_by_ref)})"
    if not is_nested(field.dataType):
        return [f"{raw_text_sql} AS {quoted(field.name)}"]
    parsed_exprs = [
        cast_sql(
            f"from_json({field_ref}, {literal(type_sql(source_type))})",
            source_type,
            field.dataType,
        )
        for field_ref, source_type in types_by_ref.items()
    ]
    return [
        f"coalesce({', '.join(parsed_exprs)}) AS {quoted(field.name)}",
        f"{raw_text_sql} AS {quoted(raw_text_column_name(field.name))}",
    ]
