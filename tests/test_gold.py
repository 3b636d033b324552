"""Tests for the generic Gold summaries."""

from __future__ import annotations

import math
from decimal import Decimal

from lakesmelt import numeric_summary
from lakesmelt.operators.gold import (
    merge_summaries,
    quantile_summary,
    get_summarised_columns,
    unpivot_summary,
)
from tests.comparing import assert_rows, create_df

MIXED_TYPES_SCHEMA = "i int, l bigint, f float, `d.d` double, t tinyint, s smallint, m decimal(5,2), _n int, b boolean"


def test_selects_columns_by_type_and_name(spark):
    silver_df = create_df(spark, MIXED_TYPES_SCHEMA)
    assert get_summarised_columns(numeric_summary(silver_df)) == ["i", "l", "f", "d.d"]
    assert get_summarised_columns(
        numeric_summary(silver_df, all_numeric_types=True)
    ) == ["i", "l", "f", "d.d", "t", "s", "m"]


def test_ignores_nulls_and_treats_nan_as_maximum(spark):
    summary_df = numeric_summary(
        create_df(spark, "n int, x double", (1, 1.5), (None, math.nan), (4, None))
    )
    assert summary_df.columns[:4] == ["n__count", "n__avg", "n__min", "n__max"]
    assert_rows(summary_df, [(2, 2.5, 1, 4, 2, math.nan, 1.5, math.nan)])


def test_averages_avoid_overflow_and_preserve_decimal_precision(spark):
    silver_df = create_df(
        spark,
        "l bigint, m decimal(5,2)",
        *((2**63 - 1, Decimal(cents) / 100) for cents in (1, 1, 0)),
    )
    summary = numeric_summary(silver_df, all_numeric_types=True).first()
    assert (summary["l__avg"], summary["m__avg"]) == (2.0**63, Decimal("0.006667"))


def test_empty_table_produces_one_summary_row(spark):
    assert_rows(numeric_summary(create_df(spark, "n int")), [(0, None, None, None)])


def test_falls_back_to_row_count_without_numeric_columns(spark):
    silver_df = create_df(spark, "name string, _n int", ("a", 1), (None, 2))
    assert numeric_summary(silver_df).first().asDict() == {"row_count": 2}
    assert (
        unpivot_summary(numeric_summary(silver_df)).count()
        == quantile_summary(silver_df).count()
        == 0
    )


def test_merged_partial_summaries_match_full_summary(spark):
    silver_df = create_df(
        spark,
        "_part int, n int, x float",
        (1, 1, None),
        (1, 2, None),
        (2, 9, 0.5),
        (2, None, 2.0),
    )
    first_df, second_df, empty_df = (
        numeric_summary(silver_df.filter(f"_part = {part}")) for part in (1, 2, 3)
    )
    merged_df = merge_summaries(first_df.union(second_df).union(empty_df))
    expected_df = numeric_summary(silver_df)
    assert merged_df.dtypes == expected_df.dtypes
    assert_rows(merged_df, expected_df.collect())
