"""Safe casts for primitive and nested types that avoid runtime errors and silent data loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakesmelt.functions.columns import literal, quoted
from lakesmelt.functions.text_types import is_large_integer, parse_text_sql
from lakesmelt.functions.types import (
    common_type,
    contains,
    fields_by_name,
    in_name_order,
    is_nested,
    map_children,
    type_sql,
)

# Path to a nested value, as a tuple of field names.
_FieldPath = tuple[str, ...]

# JSON options that preserve microsecond precision and are independent of the session config.
_LOSSLESS_JSON_OPTIONS = (
    "map('timestampFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\", 'timeZone', 'UTC',"
    " 'timestampNTZFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\", 'ignoreNullFields', 'true')"
)


def cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL to cast ``expr`` to ``target_type``. Struct fields match by name; incompatible values become null."""
    if source_type == target_type:
        return expr
    null_expr = f"CAST(NULL AS {type_sql(target_type)})"
    match source_type, target_type:
        case NullType(), _:
            return null_expr
        case _, StringType():
            return to_text_sql(expr, source_type)
        case StringType(), _:
            return parse_text_sql(expr, target_type)
        case StructType(), StructType():
            return _cast_struct_sql(expr, source_type, target_type)
        case ArrayType(), ArrayType():
            return f"transform({expr}, item -> {cast_sql('item', source_type.elementType, target_type.elementType)})"
        case MapType(), MapType() if (
            common_type(source_type.keyType, target_type.keyType) == target_type.keyType
        ):
            map_expr = f"transform_keys({expr}, (key, item) -> {cast_sql('key', source_type.keyType, target_type.keyType)})"
            return f"transform_values({map_expr}, (key, item) -> {cast_sql('item', source_type.valueType, target_type.valueType)})"
    widened_type = common_type(source_type, target_type)
    cast_expr = f"try_cast({expr} AS {type_sql(target_type)})"
    if widened_type == target_type:
        return cast_expr
    if isinstance(widened_type, StringType | MapType):
        return null_expr
    return f"CASE WHEN try_cast({cast_expr} AS {type_sql(source_type)}) = {expr} THEN {cast_expr} END"


def is_lossy_cast(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL predicate that is true when ``cast_sql`` would lose all or part of the value of ``expr``."""
    if is_nested(target_type):
        return changes_on_round_trip(expr, source_type, target_type)
    return (
        f"({expr} IS NOT NULL AND {cast_sql(expr, source_type, target_type)} IS NULL)"
    )


def changes_on_round_trip(
    expr: str, source_type: DataType, target_type: DataType
) -> str:
    """Build a SQL predicate that is true when casting ``expr`` to ``target_type`` and back changes its string form."""
    round_trip_expr = cast_sql(
        f"({cast_sql(expr, source_type, target_type)})", target_type, source_type
    )
    return f"NOT ({to_text_sql(expr, source_type)} <=> {to_text_sql(round_trip_expr, source_type)})"


def to_text_sql(expr: str, source_type: DataType) -> str:
    """Build SQL to serialize ``expr`` as a string (JSON for nested types) that ``cast_sql`` can parse back."""
    return (
        f"to_json({expr}, {_LOSSLESS_JSON_OPTIONS})"
        if is_nested(source_type)
        else f"CAST({expr} AS string)"
    )


def canonicalize_sql(expr: str, data_type: DataType, sort_fields: bool = False) -> str:
    """Build SQL for a sortable, canonical form of ``expr``, with one representation per distinct value.

    If ``sort_fields`` is set, struct fields are compared in name order.
    """
    needs_reorder = sort_fields and not in_name_order(data_type)
    if not needs_reorder and not contains(
        data_type, FloatType, DoubleType, MapType, VariantType
    ):
        return expr
    match data_type:
        case StructType():
            fields = (
                sorted(data_type, key=lambda field: field.name.lower())
                if sort_fields
                else data_type
            )
            return _nullable_struct_sql(
                expr,
                {
                    f.name: canonicalize_sql(
                        f"{expr}.{quoted(f.name)}", f.dataType, sort_fields
                    )
                    for f in fields
                },
            )
        case ArrayType():
            return f"transform({expr}, item -> {canonicalize_sql('item', data_type.elementType, sort_fields)})"
        case MapType():
            entry_type = StructType(
                [
                    StructField("key", data_type.keyType),
                    StructField("value", data_type.valueType),
                ]
            )
            return f"sort_array({canonicalize_sql(f'map_entries({expr})', ArrayType(entry_type), sort_fields)})"
        case VariantType():
            return f"to_json({expr})"
    return f"IF({expr} = 0, abs({expr}), {expr})"


def infer_common_schema(
    inputs: Sequence[tuple[DataFrame | None, StructType]],
) -> StructType:
    """Merge the input schemas, widening types to fit all values. Each input is a (DataFrame or None, schema) pair.

    Mixed integer and fractional columns widen to double, or to string if precision loss could make distinct
    integers equal. Data is scanned only when such a mix occurs, and only for the affected columns.
    """
    schema = reduce(common_type, (input_schema for _, input_schema in inputs))
    lossy_paths = set()
    for df, input_schema in inputs:
        if df is not None and (
            checks := dict(_precision_loss_checks("", input_schema, schema, ()))
        ):
            check_results = df.selectExpr(
                *(f"bool_or({predicate})" for predicate in checks.values())
            ).first()
            lossy_paths |= {
                path
                for path, has_large_integer in zip(checks, check_results, strict=True)
                if has_large_integer
            }
    return _set_string_type_at_paths(schema, lossy_paths, ()) if lossy_paths else schema


def _precision_loss_checks(
    expr: str, source_type: DataType, target_type: DataType, path: _FieldPath
) -> Iterator[tuple[_FieldPath, str]]:
    """Yield the path and a large-integer SQL predicate for each long or decimal in ``expr`` that widens to double."""
    match source_type, target_type:
        case LongType() | DecimalType(), DoubleType():
            yield path, is_large_integer(f"string({expr})")
        case StructType(), StructType():
            target_fields = fields_by_name(target_type)
            for name, field in fields_by_name(source_type).items():
                field_expr = (
                    f"{expr}.{quoted(field.name)}" if path else quoted(field.name)
                )
                yield from _precision_loss_checks(
                    field_expr,
                    field.dataType,
                    target_fields[name].dataType,
                    (*path, name),
                )
        case ArrayType(), ArrayType():
            for element_path, predicate in _precision_loss_checks(
                "item", source_type.elementType, target_type.elementType, path
            ):
                yield element_path, f"exists({expr}, item -> {predicate})"


def _set_string_type_at_paths(
    data_type: DataType, paths: set[_FieldPath], current_path: _FieldPath
) -> DataType:
    if isinstance(data_type, StructType):
        field_types = {
            field.name: _set_string_type_at_paths(
                field.dataType, paths, (*current_path, field.name.lower())
            )
            for field in data_type
        }
        return StructType([StructField(*field) for field in field_types.items()])
    if current_path in paths and data_type == DoubleType():
        return StringType()
    return map_children(
        data_type, lambda child: _set_string_type_at_paths(child, paths, current_path)
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``. Missing columns and incompatible values become null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_fields = fields_by_name(df.schema)
    select_exprs = []
    for field in target_schema:
        source_field = source_fields.get(
            field.name.lower(), StructField(field.name, NullType())
        )
        select_exprs.append(
            f"{cast_sql(quoted(source_field.name), source_field.dataType, field.dataType)} AS {quoted(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, preserving column order."""
    if not replacements:
        return df
    return df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _cast_struct_sql(
    expr: str, source_type: StructType, target_type: StructType
) -> str:
    source_exprs = [f"{expr}.{quoted(name)}" for name in source_type.names]
    if len(fields_by_name(source_type)) < len(source_type):
        # Names that differ only in case are ambiguous to Spark, so rename the fields by position first.
        positional_type = StructType(
            [
                StructField(f"f{index}", field.dataType)
                for index, field in enumerate(source_type)
            ]
        )
        source_exprs = [
            f"CAST({expr} AS {type_sql(positional_type)}).{name}"
            for name in positional_type.names
        ]
    field_exprs = {}
    for target_field in target_type:
        matching_exprs = [
            cast_sql(source_expr, field.dataType, target_field.dataType)
            for source_expr, field in zip(source_exprs, source_type, strict=True)
            if field.name.lower() == target_field.name.lower()
        ]
        field_exprs[target_field.name] = (
            f"coalesce({', '.join([*matching_exprs, cast_sql('NULL', NullType(), target_field.dataType)])})"
        )
    return _nullable_struct_sql(expr, field_exprs)


def _nullable_struct_sql(source_expr: str, field_exprs: dict[str, str]) -> str:
    """Build SQL for a struct of ``field_exprs`` that is null when ``source_expr`` is null."""
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    return f"IF({source_expr} IS NULL, NULL, named_struct({struct_args}))"
