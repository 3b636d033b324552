"""Tests for type widening, type inference from strings, and detection of lossy conversions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.functions.columns import literal
from lakesmelt.functions.conversions import (
    to_text_sql,
    cast_sql,
    is_lossy_cast,
    conform_to_schema,
)
from lakesmelt.functions.text_types import (
    infer_lossless_type,
    parse_text_sql,
    type_bitmask_sql,
    infer_type_from_bitmask,
)
from lakesmelt.functions.types import common_type, holds, with_new_fields
from lakesmelt.session import requiring

SCALAR_TYPES = [
    *(
        NullType(),
        BooleanType(),
        StringType(),
        ByteType(),
        IntegerType(),
        LongType(),
        FloatType(),
    ),
    *(
        DoubleType(),
        DecimalType(12, 4),
        DateType(),
        TimestampNTZType(),
        TimestampType(),
    ),
]


def _build_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType([StructField(*field) for field in fields.items()])


ANY_TYPE = st.recursive(
    st.sampled_from(SCALAR_TYPES),
    lambda inner: inner.map(ArrayType)
    | st.dictionaries(st.sampled_from("abc"), inner).map(_build_struct_type),
    max_leaves=6,
)


@given(ANY_TYPE, ANY_TYPE)
def test_common_type_is_supertype_of_both_inputs(first, second):
    common = common_type(first, second)
    assert holds(common, first)
    assert holds(common, second)


@given(
    st.sampled_from(SCALAR_TYPES),
    st.sampled_from(SCALAR_TYPES),
    st.sampled_from(SCALAR_TYPES),
)
def test_common_type_is_order_independent(first, second, third):
    assert common_type(common_type(first, second), third) == common_type(
        common_type(third, first), second
    )


@given(ANY_TYPE, ANY_TYPE)
def test_with_new_fields_is_idempotent(existing, incoming):
    merged = with_new_fields(existing, incoming)
    assert (
        with_new_fields(merged, incoming) == with_new_fields(merged, existing) == merged
    )


@pytest.mark.parametrize(
    ("first", "second", "common"),
    [
        ("int", "bigint", "bigint"),
        ("int", "float", "double"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(38,0)", "decimal(5,2)", "double"),
        ("date", "timestamp", "timestamp"),
        ("boolean", "int", "string"),
        ("array<int>", "struct<a:int>", "string"),
        ("struct<a:int>", "struct<b:date,A:double>", "struct<a:double,b:date>"),
        ("map<string,int>", "map<string,bigint>", "map<string,bigint>"),
    ],
)
def test_common_type(spark, first, second, common):
    assert (
        common_type(DataType.fromDDL(first), DataType.fromDDL(second)).simpleString()
        == common
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([None], "void"),
        (["-2147483648", "+7", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["9223372036854775808"], "double"),
        (["1", "1.0"], "double"),
        (["1e3", ".5", "NaN", "-Infinity"], "double"),
        (["2024-02-29"], "date"),
        (["2025-01-31", "2025-01-31T10:00:00Z", "2025-01-31 10:00"], "timestamp"),
        (["true", "FALSE"], "boolean"),
        (["2025-02-30"], "string"),
        (["1d"], "string"),
        (["yes"], "string"),
        (["1", "true"], "string"),
        (["1", " "], "string"),
        (["1", "1\t"], "string"),
    ],
)
def test_infers_narrowest_type_for_string_column(spark, texts, expected):
    values_sql = ", ".join(
        "string(NULL)" if text is None else literal(text) for text in texts
    )
    (bitmask,) = spark.sql(
        f"SELECT {type_bitmask_sql('cell')} FROM explode(array({values_sql})) AS cells(cell)"
    ).first()
    assert infer_type_from_bitmask(bitmask).simpleString() == expected


@pytest.mark.parametrize(
    ("target", "values"),
    [
        (
            "int",
            {
                "417": 417,
                "417.0": 417,
                "4.17e2": 417,
                "417.5": None,
                "T-417": None,
                "3000000000": None,
            },
        ),
        ("bigint", {"9007199254740993": 9007199254740993, "1e19": None, "": None}),
        ("double", {"1.5": 1.5, "1f": None, "0x10": None}),
        ("decimal(4,2)", {"1.5": Decimal("1.50"), "1.555": None, "100": None}),
        (
            "date",
            {"2025-01-31": date(2025, 1, 31), "2025": None, "2025-01-31 10:00": None},
        ),
        ("boolean", {"True": True, "y": None, "1": None}),
    ],
)
def test_parse_text_does_not_truncate_or_round(spark, target, values):
    columns = [
        parse_text_sql(literal(text), DataType.fromDDL(target)) for text in values
    ]
    assert list(spark.range(1).selectExpr(*columns).first()) == list(values.values())


def _format_number_variants(number: int) -> list[str]:
    return [str(number), f"{number:+}", f"  {number} ", f"{number:+060}"]


def _evaluate_with_strict_casts(spark, sql: str, texts: list[str]) -> list:
    """Evaluate ``sql`` for each ``cell``, using ANSI casts to raise the costly exceptions ``try_cast`` suppresses."""
    source_sql = (
        f"posexplode(array({', '.join(map(literal, texts))})) AS cells(place, cell)"
    )
    with requiring(spark, {"spark.sql.ansi.enabled": True}):
        rows = spark.sql(
            f"SELECT place, {sql.replace('try_cast', 'cast')} FROM {source_sql} GROUP BY place, cell"
        ).collect()
    return [value for _, value in sorted(rows)]


def test_infers_lossless_type_for_integers_without_cast_errors(spark):
    numbers = {
        "int": [0, 2**31 - 1, -(2**31)],
        "bigint": [2**31, -(2**31) - 1, 10**18 - 1, 2**63 - 1, -(2**63)],
        "decimal(38,0)": [2**63, -(2**63) - 1, 10**19, 10**38 - 1, 1 - 10**38],
        "string": [10**38, -(10**38), 2**256],
    }
    expected = {
        text: dtype
        for dtype in numbers
        for number in numbers[dtype]
        for text in _format_number_variants(number)
    }
    bitmasks = _evaluate_with_strict_casts(
        spark, type_bitmask_sql("cell"), list(expected)
    )
    assert [
        infer_lossless_type(bitmask).simpleString() for bitmask in bitmasks
    ] == list(expected.values())


@pytest.mark.parametrize(
    ("target", "fitting", "unfit"),
    [
        ("tinyint", [0, 99, 127, -128], [128, -129, 1000]),
        ("smallint", [2**15 - 1, -(2**15)], [2**15, -(2**15) - 1]),
        ("int", [2**31 - 1, -(2**31)], [2**31, -(2**31) - 1, 10**10]),
        (
            "bigint",
            [10**18 - 1, 2**63 - 1, -(2**63)],
            [2**63, -(2**63) - 1, 10**19, 2**256],
        ),
        ("decimal(2,2)", [0], [1, -1]),
        ("decimal(4,2)", [99, -99], [100, -100]),
        ("decimal(38,0)", [2**63, 10**38 - 1, 1 - 10**38], [10**38, -(10**38)]),
        ("double", [2**53, -(10**20)], [2**53 + 1, 2**70 + 1, 2**256 + 1]),
    ],
)
def test_unrepresentable_integers_parse_to_null_without_cast_errors(
    spark, target, fitting, unfit
):
    numbers = {number: number for number in fitting} | dict.fromkeys(unfit)
    expected = {
        text: value
        for number, value in numbers.items()
        for text in _format_number_variants(number)
    }
    values = _evaluate_with_strict_casts(
        spark, parse_text_sql("cell", DataType.fromDDL(target)), list(expected)
    )
    assert values == list(expected.values())


@pytest.mark.parametrize(
    ("value", "target", "unfit"),
    [
        ("8.0D", "int", False),
        ("1.7D", "int", True),
        ("double('NaN')", "bigint", True),
        ("3000000000L", "int", True),
        ("true", "int", True),
        ("TIMESTAMP_NTZ '2025-01-31 00:00:00'", "date", False),
        ("TIMESTAMP_NTZ '2025-01-31 00:00:00.000001'", "date", True),
        ("array(1.0D, NULL)", "array<int>", False),
        ("array(1.0D, 1.5D)", "array<int>", True),
        ("named_struct('a', 'x')", "struct<a: int>", True),
        ("named_struct('a', 1)", "array<int>", True),
        ("map('k', 0.5D)", "map<string, int>", True),
        ("double(NULL)", "int", False),
    ],
)
def test_detects_lossy_casts_and_round_trips_through_text(spark, value, target, unfit):
    df = spark.sql(f"SELECT {value} AS value")
    source = df.schema["value"].dataType
    round_trip_sql = cast_sql(to_text_sql("value", source), StringType(), source)
    result = df.selectExpr(
        is_lossy_cast("value", source, DataType.fromDDL(target)),
        round_trip_sql,
        "value",
    ).first()
    assert result[0] == unfit
    assert repr(result[1]) == repr(result[2])


def test_conform_to_schema_casts_adds_and_drops_fields(spark):
    source_df = spark.sql(
        "SELECT '7' AS `A.b`, named_struct('y', 1, 'x', 'left') AS place, 'dropped' AS surplus"
    )
    result_df = conform_to_schema(
        source_df, "`a.b` int, place struct<x: string, z: int>, absent date"
    )
    assert result_df.first().asDict(recursive=True) == {
        "a.b": 7,
        "place": {"x": "left", "z": None},
        "absent": None,
    }
