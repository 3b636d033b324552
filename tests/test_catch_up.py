"""Tests that incremental Silver merges match a full rebuild and read only the required loads."""

from __future__ import annotations

import pytest

from lakesmelt import read_bronze, to_silver
from lakesmelt.functions.columns import business_columns
from lakesmelt.plans.run import get_audit_trail
from tests.comparing import assert_rows
from tests.dataset import Dataset


def run_merge_and_count_loads(dataset: Dataset, keys: str = "id", **overrides) -> int:
    """Run with ``merge_silver``, assert Silver matches a full rebuild, and return the number of loads read."""
    summary = dataset.run(merge_silver=True, primary_keys=keys, **overrides)
    rebuilt_df = to_silver(read_bronze(dataset.spark, dataset.tables.bronze), keys)
    columns = rebuilt_df.columns if keys else business_columns(rebuilt_df.schema)
    expected = rebuilt_df.select(columns).collect()
    assert_rows(dataset.silver.select(columns), expected)
    assert summary.silver_rows == len(expected)
    audit = get_audit_trail(dataset.spark, dataset.tables)
    return (
        len(audit.load(summary.run_id, "merge")["read"])
        if audit.has(summary.run_id, "merge")
        else 0
    )


@pytest.mark.parametrize("keys", ["id", ""])
def test_each_load_is_read_once(dataset, keys):
    dataset.land("a.json", '{"id": 1, "to": {"city": "x"}}\n{"to": {"city": "y"}}\n')
    assert run_merge_and_count_loads(dataset, keys) == 1
    dataset.land(
        "b.json", '{"id": 1, "to": {"city": "x"}}\n{"id": 2, "note": " new"}\n'
    )
    dataset.ingest()
    dataset.land("c.json", '{"id": 1, "to": {"dock": 7}}\n')
    assert run_merge_and_count_loads(dataset, keys) == 2
    assert run_merge_and_count_loads(dataset, keys) == 0


def test_key_or_type_change_rebuilds_silver(dataset):
    dataset.land("a.csv", "id,n\n1,1\n1,2\n")
    assert run_merge_and_count_loads(dataset) == 1
    dataset.land("b.csv", "id,n\n2,x\n")
    assert run_merge_and_count_loads(dataset) == 2
    assert run_merge_and_count_loads(dataset, "id,n") == 2


def test_full_refresh_or_rebuild_resets_merge_state(dataset):
    deleted_file = dataset.land("a.csv", "id,n\n1,1\n")
    dataset.land("b.csv", "id,n\n2,1\n3,1\n")
    run_merge_and_count_loads(dataset)
    deleted_file.unlink()
    assert run_merge_and_count_loads(dataset, write_mode="full_refresh") == 1
    dataset.run(primary_keys="n")
    assert run_merge_and_count_loads(dataset) == 1
