"""Tests for SimHash near-duplicate grouping and the underlying Hamming search and connected components."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from lakesmelt.llm import components, hamming_join
from lakesmelt.llm.pigeonhole import (
    allocate_thresholds,
    bit_matrix,
    count_parts,
    group_bits,
)
from lakesmelt.llm.simhash import drop_near_duplicates, group_near_duplicates
from lakesmelt.operators import skew
from lakesmelt.session import requiring
from tests.comparing import assert_rows, create_df
from tests.llm import brute_force
from tests.llm.odd_corpus import generate_text, with_clashing_columns

MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


def to_signed_int64(code: int) -> int:
    return (code + 2**63) % 2**64 - 2**63


def flip_random_bits(random: Random, code: int, n_bits: int, among: int = 64) -> int:
    return to_signed_int64(
        code ^ sum(1 << bit for bit in random.sample(range(among), n_bits))
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(1).random((3, 6, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    for code in range(50):
        total_costs = [
            costs[[0, 1, 2], allocation, code].sum()
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert costs[[0, 1, 2], thresholds[:, code] + 1, code].sum() == pytest.approx(
            min(total_costs)
        )


def test_groups_correlated_bits_into_same_part():
    bits = bit_matrix(
        np.random.default_rng(2).integers(-(2**63), 2**63, 3000)
    ).astype(np.int64)
    bits[:, 3::8] = bits[:, [3]]
    parts = group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(bit for part in parts for bit in part) == list(range(64))
    assert any(set(range(3, 64, 8)) <= set(part) for part in parts)


def test_part_count_decreases_as_code_count_grows():
    assert [count_parts(n_codes, 4) for n_codes in (10**3, 10**8, 10**11)] == [4, 3, 2]


def test_search_plan_skips_skewed_part(spark):
    random = Random(3)
    skewed_codes = [to_signed_int64(random.getrandbits(48) << 16) for _ in range(3000)]
    plan = hamming_join.plan_search(
        create_df(spark, "code long", *zip(skewed_codes)), 4
    )
    thresholds = plan.thresholds(np.array(skewed_codes[:20]))
    assert (
        thresholds[[sorted(part) for part in plan.parts].index(list(range(16)))] == -1
    ).all()


@pytest.mark.parametrize("n_parts", [4, 3])
def test_components_match_brute_force_with_skewed_cells(spark, monkeypatch, n_parts):
    monkeypatch.setattr(hamming_join, "CELL_ROWS", 40)
    monkeypatch.setattr(hamming_join, "count_parts", lambda *_: n_parts)
    random = Random(n_parts)
    base_codes = [to_signed_int64(random.getrandbits(64)) for _ in range(150)]
    perturbed_codes = [
        flip_random_bits(random, base_code, n_bits)
        for base_code in base_codes
        for n_bits in (0, 4, 5)
    ]
    codes = {
        code: code
        for code in [
            *perturbed_codes,
            *(flip_random_bits(random, base_codes[0], 3, among=14) for _ in range(300)),
        ]
    }
    with requiring(spark, MULTI_TASK_SETTINGS):
        edges = hamming_join.link_similar_codes(
            create_df(spark, "code long", *zip(codes)), 4
        ).collect()
    components_df = components.connected_components(
        create_df(spark, components.EDGE_SCHEMA, *edges)
    )
    assert_rows(
        components_df,
        [
            pair
            for pair in brute_force.find_connected_components(codes, 4).items()
            if pair[0] != pair[1]
        ],
    )
    assert len(edges) < 8 * len(codes)


def test_long_chain_across_partitions_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 20)
    nodes = Random(4).sample(range(120), 120)
    edges_df = create_df(
        spark,
        components.EDGE_SCHEMA,
        *((max(pair), min(pair)) for pair in pairwise(nodes)),
    )
    with requiring(spark, MULTI_TASK_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        assert_rows(
            components.connected_components(edges_df),
            [(node, 0) for node in range(1, 120)],
        )


@pytest.fixture
def odd_documents(spark):
    random = Random(5)
    text_a, text_b, text_c = (generate_text(random, 900) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (8, f"{text_a} more"),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", *rows, (2, None), (1, " "))
    )


def test_groups_rows_with_duplicate_or_null_ids_by_text(odd_documents):
    groups_df = group_near_duplicates(odd_documents).select("doc_id", "component_id")
    assert_rows(
        groups_df,
        [
            (5, 5),
            (5, 5),
            (None, 5),
            (8, 5),
            (None, None),
            (None, None),
            (5, 5),
            (2, 1),
            (1, 1),
        ],
    )


def test_keeps_one_row_per_group_with_broadcast_disabled(odd_documents, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
    rows = odd_documents.collect()
    assert_rows(
        drop_near_duplicates(odd_documents), [rows[0], rows[4], rows[6], rows[8]]
    )
