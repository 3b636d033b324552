"""Tests for reading the latest snapshot of a Delta table without the Delta connector."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from lakesmelt import SourceError
from tests.comparing import assert_rows
from tests.dataset import Dataset


def write_delta_commit(dataset: Dataset, version: int, *actions: dict) -> None:
    dataset.land(
        f"_delta_log/{version:020d}.json",
        "".join(json.dumps(action) + "\n" for action in actions),
    )


def metadata(columns: str = "n long", **extra_fields) -> dict:
    schema = StructType()
    for column in columns.split(", "):
        schema.add(*column.split())
    return {"metaData": {"schemaString": schema.json(), **extra_fields}}


def add(path: str, **extra_fields) -> dict:
    return {"add": {"path": path, **extra_fields}}


def remove(path: str) -> dict:
    return {"remove": {"path": path}}


@pytest.fixture
def table(dataset: Dataset) -> Dataset:
    """Write 1.parquet to 4.parquet, each containing its file number, without a Delta log."""
    for i in range(1, 5):
        dataset.land(f"{i}.parquet", pa.table({"n": [i]}))
    return dataset


def test_reads_only_active_files_and_counts_missing_files(table):
    # Simulate a file that was corrupted after being removed from the table.
    table.land("2.parquet", b"these bytes have no footer")
    write_delta_commit(
        table,
        0,
        metadata(),
        add("1.parquet"),
        add("2.parquet"),
        add("3.parquet"),
        add("purged.parquet"),
    )
    write_delta_commit(table, 9, remove("2.parquet"), remove("3.parquet"))
    write_delta_commit(table, 10, add("3.parquet"))
    assert table.run().files_missing == 1
    assert_rows(table.values(), [(1,), (3,)])


def test_table_without_active_files_has_columns_but_no_rows(table):
    write_delta_commit(table, 0, metadata())
    df = table.load_once()
    assert (df.columns, df.count()) == (["n"], 0)


def test_reads_latest_schema_and_partition_values_from_log(dataset):
    dataset.land("day=2025-01-31/a b.parquet", pa.table({"n": [1]}))
    dataset.land("other/b.parquet", pa.table({"n": [2], "note": ["x"]}))
    first_add = add(
        "day=2025-01-31/a%20b.parquet", partitionValues={"day": "2025-01-31"}
    )
    second_add = add("other/b.parquet", partitionValues={"day": None})
    write_delta_commit(
        dataset, 0, metadata("n long, day date", partitionColumns=["day"]), first_add
    )
    write_delta_commit(
        dataset,
        1,
        metadata("n long, day date, note string", partitionColumns=["day"]),
        second_add,
    )
    assert_rows(dataset.load_once(), [(1, date(2025, 1, 31), None), (2, None, "x")])


def test_log_checkpoint_supersedes_earlier_commits(table):
    actions = [{"add": None, **metadata()}, add("1.parquet"), add("2.parquet")]
    table.land(
        f"_delta_log/{10:020d}.checkpoint.parquet", pa.Table.from_pylist(actions)
    )
    table.land("_delta_log/_last_checkpoint", '{"version": 10}')
    write_delta_commit(table, 9, add("4.parquet"))
    write_delta_commit(table, 11, remove("1.parquet"), add("3.parquet"))
    assert_rows(table.load_once(), [(2,), (3,)])


def test_streaming_engine_falls_back_to_batch(table):
    write_delta_commit(table, 0, metadata(), add("1.parquet"))
    summary = table.run()
    assert (summary.resolved_format, summary.discovery_engine, summary.silver_rows) == (
        "delta",
        "plain_read",
        1,
    )


@pytest.mark.parametrize(
    ("actions", "reason"),
    [
        (
            [metadata(configuration={"delta.columnMapping.mode": "name"})],
            "column mapping",
        ),
        (
            [metadata(), add("1.parquet", deletionVector={"storageType": "u"})],
            "deletion vectors",
        ),
        ([metadata(), add("file:/elsewhere/1.parquet")], "outside its folder"),
        (
            [metadata(), {"protocol": {"readerFeatures": ["v2Checkpoint"]}}],
            "v2Checkpoint",
        ),
        ([add("1.parquet")], "incomplete"),
    ],
)
def test_rejects_unsupported_features_and_incomplete_log(table, actions, reason):
    write_delta_commit(table, 0, *actions)
    with pytest.raises(SourceError, match=reason):
        table.load_once()


def test_rejects_delta_format_for_folder_without_log(table):
    with pytest.raises(SourceError, match="not a Delta table"):
        table.load_once(source_format="delta")
