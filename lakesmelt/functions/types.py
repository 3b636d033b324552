"""Type widening and schema merging across files and loads.

``NullType`` means "no value seen yet" and widens to any type; every type widens to string.
Field names are matched case-insensitively, as they are in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.functions.columns import quoted

# Decimal precision required by each integer type, and the maximum precision of a decimal.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
# Ordered from narrowest to widest.
_TIME_TYPES = (DateType(), TimestampNTZType(), TimestampType())

_TypeCombiner = Callable[[DataType, DataType], DataType]


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return the fields of ``schema`` keyed by lowercase name."""
    return {field.name.lower(): field for field in schema}


def common_type(first: DataType, second: DataType) -> DataType:
    """Return the narrowest common type. Structs are merged, starting with the fields of ``first``."""
    if first == second or isinstance(second, NullType):
        return first
    if isinstance(first, NullType):
        return second
    if isinstance(first, NumericType) and isinstance(second, NumericType):
        return _common_numeric_type(first, second)
    if first in _TIME_TYPES and second in _TIME_TYPES:
        return max(first, second, key=_TIME_TYPES.index)
    merged_type = _combine_children(first, second, common_type)
    return StringType() if merged_type is None else merged_type


def with_new_fields(stored: DataType, incoming: DataType) -> DataType:
    """Recursively add the new fields of ``incoming`` to ``stored``, leaving existing types unchanged."""
    merged_type = _combine_children(stored, incoming, with_new_fields)
    return stored if merged_type is None else merged_type


def holds(target_type: DataType, source_type: DataType) -> bool:
    """Return whether ``source_type`` equals or can be widened to ``target_type``."""
    return common_type(target_type, source_type) == target_type


def fold_case(data_type: DataType) -> DataType:
    """Merge struct fields whose names differ only in case, and make everything nullable."""
    data_type = map_children(data_type, fold_case)
    if not isinstance(data_type, StructType):
        return data_type
    merged: dict[str, StructField] = {}
    for field in data_type:
        existing = merged.get(field.name.lower(), field)
        merged[field.name.lower()] = StructField(
            existing.name, common_type(existing.dataType, field.dataType)
        )
    return StructType(list(merged.values()))


def to_parquet_compatible(schema: StructType) -> StructType:
    """Replace types that Parquet does not support (``NullType`` and empty structs) with string."""

    def replace_unsupported(data_type: DataType) -> DataType:
        return (
            StringType()
            if data_type in (NullType(), StructType())
            else map_children(data_type, replace_unsupported)
        )

    return map_children(schema, replace_unsupported)


def map_children(
    data_type: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    """Apply ``transform`` to the direct child types of a struct, array or map."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, transform(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(transform(data_type.elementType))
        case MapType():
            return MapType(transform(data_type.keyType), transform(data_type.valueType))
    return data_type


def contains(data_type: DataType, *type_classes: type[DataType]) -> bool:
    """Return whether ``data_type`` or any nested type is an instance of one of ``type_classes``."""
    return isinstance(data_type, type_classes) or any(
        contains(child, *type_classes) for child in _child_types(data_type)
    )


def field_names(data_type: DataType) -> set[str]:
    """Return all struct field names, including nested ones."""
    names = data_type.names if isinstance(data_type, StructType) else ()
    return set(names).union(*map(field_names, _child_types(data_type)))


def in_name_order(data_type: DataType) -> bool:
    """Return whether the fields of every struct, including nested ones, are sorted by name, ignoring case."""
    names = data_type.names if isinstance(data_type, StructType) else []
    return names == sorted(names, key=str.lower) and all(
        map(in_name_order, _child_types(data_type))
    )


def is_nested(data_type: DataType) -> bool:
    """Return whether ``data_type`` is a struct, array or map."""
    return isinstance(data_type, StructType | ArrayType | MapType)


def type_sql(data_type: DataType) -> str:
    """Render ``data_type`` as SQL, with field names quoted."""
    match data_type:
        case StructType():
            return f"struct<{schema_to_ddl(data_type)}>"
        case ArrayType() | MapType():
            return f"{data_type.typeName()}<{', '.join(map(type_sql, _child_types(data_type)))}>"
    return data_type.simpleString()


def schema_to_ddl(schema: StructType) -> str:
    """Render ``schema`` as the column list of a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"{quoted(field.name)} {type_sql(field.dataType)}" for field in schema
    )


def _child_types(data_type: DataType) -> Iterator[DataType]:
    match data_type:
        case StructType():
            yield from (field.dataType for field in data_type)
        case ArrayType():
            yield data_type.elementType
        case MapType():
            yield from (data_type.keyType, data_type.valueType)


def _combine_children(
    first: DataType, second: DataType, combine: _TypeCombiner
) -> DataType | None:
    """Merge the child types of two structs, two arrays or two maps; return ``None`` for any other pair."""
    match first, second:
        case StructType(), StructType():
            first_fields = fields_by_name(first)
            second_fields = fields_by_name(second)
            merged_fields = [
                StructField(
                    field.name,
                    combine(
                        field.dataType,
                        second_fields.get(field.name.lower(), field).dataType,
                    ),
                )
                for field in first
            ]
            return StructType(
                merged_fields
                + [
                    field
                    for name, field in second_fields.items()
                    if name not in first_fields
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(combine(first.elementType, second.elementType))
        case MapType(), MapType():
            return MapType(
                combine(first.keyType, second.keyType),
                combine(first.valueType, second.valueType),
            )
    return None


def _common_numeric_type(first: NumericType, second: NumericType) -> NumericType:
    if first in _INTEGER_PRECISION and second in _INTEGER_PRECISION:
        return max(first, second, key=_INTEGER_PRECISION.get)
    promoted = [
        (
            DecimalType(_INTEGER_PRECISION[dtype], 0)
            if dtype in _INTEGER_PRECISION
            else dtype
        )
        for dtype in (first, second)
    ]
    if all(isinstance(dtype, DecimalType) for dtype in promoted):
        scale = max(dtype.scale for dtype in promoted)
        precision = scale + max(dtype.precision - dtype.scale for dtype in promoted)
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    return DoubleType()
