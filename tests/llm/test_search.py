"""Tests for exact top-k search."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import col

from lakesmelt.llm.search import quantize_vector, top_k
from tests.comparing import assert_rows, create_df, get_physical_plan
from tests.llm import brute_force
from tests.llm.odd_corpus import with_clashing_columns

SPARSE_VECTOR_SCHEMA = "id long, vector array<struct<term: long, weight: long>>"


def test_matches_brute_force_across_blocks_and_shards(spark):
    random = Random(4)
    dense_vectors = {
        i - 9: [random.choice([-0.25, 0.0, 0.0, 0.5]) for _ in range(5)]
        for i in range(90)
    }
    dense_df = create_df(spark, "id long, dense array<double>", *dense_vectors.items())
    vectors_df = with_clashing_columns(
        dense_df.withColumn("vector", quantize_vector(col("dense"), 256))
    )
    result_df = top_k(vectors_df, vectors_df.union(vectors_df), 7, block_rows=20)
    assert_rows(
        result_df,
        brute_force.find_nearest_neighbors(dense_vectors, list(dense_vectors), 7),
    )
    assert "Broadcast" not in get_physical_plan(result_df)


def test_disjoint_sparse_vectors_score_zero_and_nulls_are_ignored(spark):
    queries_df = create_df(
        spark,
        SPARSE_VECTOR_SCHEMA,
        (1, [(2**60, 2), (5, None)]),
        (None, [(5, 1)]),
        (7, None),
    )
    candidates = [
        (1, [(2**60, 3)]),
        (2, [(2**60, -1)]),
        (3, [(5, 9)]),
        (4, []),
        (5, None),
        (None, []),
    ]
    result_df = top_k(
        queries_df,
        create_df(spark, SPARSE_VECTOR_SCHEMA, *candidates),
        9,
        exclude_self=False,
    )
    assert_rows(result_df, [(1, 1, 1, 6), (1, 2, 3, 0), (1, 3, 4, 0), (1, 4, 2, -2)])


def test_scores_are_clamped_on_int64_overflow(spark):
    large_weight = 2**40
    candidates = [
        (1, [(0, large_weight)]),
        (2, [(0, -large_weight)]),
        (3, [(0, large_weight + 1), (1, -large_weight)]),
        (4, [(1, 2)]),
    ]
    result_df = top_k(
        create_df(
            spark, SPARSE_VECTOR_SCHEMA, (0, [(0, large_weight), (1, large_weight)])
        ),
        create_df(spark, SPARSE_VECTOR_SCHEMA, *candidates),
        4,
    )
    assert_rows(
        result_df,
        [
            (0, 1, 1, 2**63 - 1),
            (0, 2, 4, 2 * large_weight),
            (0, 3, 3, large_weight),
            (0, 4, 2, -(2**63)),
        ],
    )
