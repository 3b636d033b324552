"""Tests for Silver string cleaning, deduplication and incomplete key flagging."""

from __future__ import annotations

import math
from random import Random

import pytest

from lakesmelt import SchemaError, to_silver
from lakesmelt.operators.silver import (
    clean_strings,
    prune_columns_for_ranking,
    with_digest,
)
from tests.comparing import assert_rows, create_df


def test_clean_strings_trims_only_spaces_in_top_level_business_columns(spark):
    cases = {
        " a  b ": "a  b",
        "  ": None,
        "": None,
        "\t": "\t",
        " \N{NO-BREAK SPACE}": "\N{NO-BREAK SPACE}",
    }
    df = create_df(
        spark,
        "`a.b` string, _note string, tags array<string>",
        *((raw, raw, [raw]) for raw in cases),
    )
    assert_rows(
        clean_strings(df), [(cleaned, raw, [raw]) for raw, cleaned in cases.items()]
    )


def test_keys_are_cleaned_before_deduplication(spark):
    df = create_df(
        spark, "code string, n int", (" a ", 1), ("a", 2), ("A", 3), (" ", 4), (None, 5)
    )
    assert_rows(
        to_silver(df, "CODE"), [("a", 2, True), ("A", 3, True), (None, 5, False)]
    )


def test_partially_null_keys_remain_distinct_and_are_flagged(spark):
    df = create_df(
        spark, "a int, b int", (None, 1), (None, 1), (None, 2), (1, None), (1, 1)
    )
    assert_rows(
        to_silver(df, "a,b,A"),
        [(None, 1, False), (None, 2, False), (1, None, False), (1, 1, True)],
    )


def test_keep_incomplete_keys_preserves_all_null_key_rows(spark):
    df = create_df(
        spark, "id int, name string", (1, "a"), (1, "b"), (None, "c "), (None, "c ")
    )
    assert_rows(
        to_silver(df, "id", keep_incomplete_keys=True),
        [(1, "b", True), *[(None, "c", False)] * 2],
    )


def test_deduplication_ranks_rows_by_ingest_time_then_file_then_values(spark):
    superseded = [
        (1, 9.0, 1, "z"),
        (2, 9.0, 1, "a"),
        (3, math.inf, 1, "a"),
        (4, None, 1, "a"),
    ]
    expected = [
        (1, None, 2, "a"),
        (2, 1.0, 1, "b"),
        (3, math.nan, 1, "a"),
        (4, -1.0, 1, "a"),
    ]
    df = create_df(
        spark,
        "id int, amount double, _ingest_ts int, _source_file string",
        *superseded,
        *expected,
    )
    assert_rows(to_silver(df, "id").drop("_dq_pk_complete"), expected)


def test_duplicate_detection_without_keys_ignores_metadata_columns(spark):
    df = create_df(
        spark,
        "n double, _batch int",
        (math.nan, 1),
        (math.nan, 2),
        (0.0, 1),
        (-0.0, 3),
        (None, 1),
        (None, 4),
    )
    assert_rows(to_silver(df), [(math.nan, 2), (0.0, 3), (None, 4)])


def test_maps_and_variants_are_compared_by_content(spark):
    df = spark.sql("""
        SELECT m, parse_json(v) AS v FROM VALUES
            (map('a', 1, 'b', 2), '{"x": 1, "y": 2}'), (map('b', 2, 'a', 1), '{"y":2,"x":1}'), (map('a', 1), '1')
        AS rows(m, v)
    """)
    assert sorted(len(row.m) for row in to_silver(df).collect()) == [1, 2]


def test_drop_null_columns_preserves_key_columns(spark):
    df = create_df(
        spark,
        "id int, `no.value` int, blank string, _technical int",
        (None, None, " ", None),
    )
    assert to_silver(df, "id", drop_null_columns=True).columns == [
        "id",
        "blank",
        "_technical",
        "_dq_pk_complete",
    ]


def test_unknown_key_raises_error_with_column_name(spark):
    with pytest.raises(SchemaError, match="unknown key column idd; the columns are id"):
        to_silver(spark.range(1), "id,idd")


def test_table_with_only_metadata_columns_requires_keys(spark):
    with pytest.raises(SchemaError, match="declare keys"):
        to_silver(spark.range(2).toDF("_id"))


def test_digests_match_iff_business_values_match(spark):
    distinct_rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", None, []),
        ("a", None, [None]),
    ]
    duplicates = [("z", "z", [0.0], 1), ("z", "z", [-0.0], 2)]
    df = create_df(
        spark,
        "a string, b string, c array<double>, _n int",
        *((*row, 0) for row in distinct_rows),
        *duplicates,
    )
    assert (
        with_digest(df).select("_digest").distinct().count() == len(distinct_rows) + 1
    )


def test_column_pruning_preserves_deduplicated_values(spark):
    rng = Random(3)
    rows = (
        (*(rng.choice([None, 0, 1]) for _ in range(5)), rng.randrange(30))
        for _ in range(600)
    )
    df = create_df(
        spark,
        "before int, wanted int, after int, _ingest_ts int, _source_file int, id int",
        *rows,
    )
    pruned_df = prune_columns_for_ranking(df, "id", "wanted")
    assert "after" not in pruned_df.columns
    assert_rows(
        to_silver(pruned_df, "id").select("id", "wanted"),
        to_silver(df, "id").select("id", "wanted").collect(),
    )
