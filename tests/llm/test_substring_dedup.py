"""Tests for substring deduplication, which removes repeated passages."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from lakesmelt.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    _DifferenceCoverMatcher,
    remove_repeated_passages,
)
from lakesmelt.session import requiring
from tests.comparing import assert_rows, create_df
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

MULTI_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize(("period", "residues"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, residues):
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_detects_single_window_passage_at_every_offset_pair(spark):
    random, texts = Random(1), []
    for offset_a in range(31):
        for offset_b in range(31):
            passage = generate_text(random, 50 if offset_a + offset_b else 49)
            texts += [
                f"{generate_text(random, offset_a, 'bc')} {passage}",
                f"{generate_text(random, offset_b, 'df')} {passage}",
            ]
    with requiring(spark, MULTI_TASK_SETTINGS):
        removed_df = (
            remove_repeated_passages(create_documents_df(spark, *texts))
            .filter("n_removed > 0")
            .select("doc_id", "removed")
        )
        assert_rows(
            removed_df,
            [
                (2 * pair + 1, [(pair % 31, pair % 31 + 50)])
                for pair in range(1, 31 * 31)
            ],
        )


@pytest.mark.parametrize(
    ("window", "rows_per_batch"), [(1, 1000), (5, 1000), (11, 1000), (5, 2), (11, 3)]
)
def test_overlapping_repeats_match_brute_force(spark, window, rows_per_batch):
    random = Random(window)
    texts = [
        " ".join(random.choices(["a", "a", "é"], k=random.randrange(60)))
        for _ in range(80)
    ]
    with requiring(
        spark,
        {
            **MULTI_TASK_SETTINGS,
            "spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch,
        },
    ):
        deduplicated_df = remove_repeated_passages(
            create_documents_df(spark, *texts, *texts[:9]), window=window
        ).drop("removed")
        assert_rows(
            deduplicated_df,
            brute_force.deduplicate_passages(
                dict(enumerate(texts + texts[:9])), window
            ),
        )


def test_task_emits_unresolved_anchors_only_for_earliest_documents_seen():
    passage = generate_text(Random(2), 50)
    doc_id_batches = [[5, 6], [7], [8, 9], [2], [3, 4]]
    batches = (
        pa.record_batch({"doc": doc_ids, "text": [passage] * len(doc_ids)})
        for doc_ids in doc_id_batches
    )
    anchors = pa.Table.from_batches(
        _DifferenceCoverMatcher(50, 31).anchors(batches)
    ).to_pylist()
    assert all(row["shared_nearby"] for row in anchors)
    assert {row["doc"] for row in anchors if not row["earlier_nearby"]} == {5, 2}


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, None),
        (2, "x a b"),
        (None, "a b y z"),
        (None, "y z"),
        (3, "y z"),
    ]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(create_df(spark, "doc_id long, text string", *rows)),
        window=2,
    )
    assert_rows(
        deduplicated_df.select("doc_id", "kept_text"), [(1, "a b"), (2, "x"), *rows[4:]]
    )
