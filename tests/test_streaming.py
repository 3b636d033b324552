"""Tests for streaming updates to Silver and Gold, including restarts and batch replays."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from lakesmelt.runs import Run
from lakesmelt.streaming.layers import (
    stream_to_silver,
    maintain_mart,
    maintain_summary,
    stream_bronze,
)
from lakesmelt.streaming.queries import read_file_stream
from lakesmelt.streaming.totals import maintain_folder_totals
from tests.comparing import assert_rows, create_df


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


def remove_last_batch_commit(checkpoint: str) -> None:
    """Delete the last commit from the checkpoint to simulate a crash between a batch's writes and its commit."""
    last_commit = max(Path(checkpoint, "commits").glob("[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_stream_to_silver_deduplicates_across_batches_and_replays(
    spark, dataset, checkpoint
):
    for name, content in {
        "a.csv": "id,name\n1, x\n1,x\n",
        "b.csv": "id,name,note\n1,x ,\n1,x,new\n",
    }.items():
        dataset.land(name, content)
        tables = dataset.ingest().tables
        stream_to_silver(stream_bronze(spark, tables.bronze), tables.silver, checkpoint)
    remove_last_batch_commit(checkpoint)
    stream_to_silver(stream_bronze(spark, tables.bronze), tables.silver, checkpoint)
    assert_rows(
        dataset.silver.select("id", "name", "note"), [(1, "x", None), (1, "x", "new")]
    )


def test_summary_is_idempotent_on_batch_replay(spark, dataset, checkpoint):
    def refresh_summary() -> tuple:
        bronze, silver, gold = dataset.tables
        maintain_summary(
            stream_bronze(spark, bronze), silver, gold, checkpoint, Run.starting()
        )
        return dataset.gold.first()[:4]

    for name, content, expected in [
        ("a.csv", "n\n1\n1\n3\n", (2, 2.0, 1, 3)),
        ("b.csv", "n\n3\n8\n", (3, 4.0, 1, 8)),
        ("c.csv", "n\n8.0\n0.5\n", (4, 3.125, 0.5, 8.0)),
    ]:
        dataset.land(name, content)
        dataset.ingest()
        assert refresh_summary() == expected
        remove_last_batch_commit(checkpoint)
        assert refresh_summary() == expected


@pytest.mark.parametrize("groups", ["account", ""])
def test_updating_group_key_leaves_no_stale_aggregates(
    spark, dataset, checkpoint, groups
):
    def compute_max_amount(silver_df):
        return silver_df.groupBy("account").max("amount")

    expected_by_batch = {
        "1,a,90,long text\n2,a,5,\n3,,1,\n4,d,4,\n": [("a", 90), (None, 1), ("d", 4)],
        "1,b,7,\n3,b,2,\n": [("a", 5), ("b", 7), ("d", 4)],
    }
    for batch_id, (records, expected) in enumerate(expected_by_batch.items()):
        dataset.land(f"{batch_id}.csv", f"id,account,amount,memo\n{records}")
        bronze, silver, gold = dataset.ingest().tables
        options = {
            "keys": "id",
            "mart": compute_max_amount,
            "mart_groups": groups,
            "mart_columns": "account,amount",
        }
        maintain_mart(
            stream_bronze(spark, bronze),
            silver,
            gold,
            checkpoint,
            Run.starting(),
            **options,
        )
        assert_rows(dataset.gold.drop("_run_id"), expected)
    remove_last_batch_commit(checkpoint)
    maintain_mart(
        stream_bronze(spark, bronze),
        silver,
        gold,
        checkpoint,
        Run.starting(),
        **options,
    )
    assert_rows(dataset.gold.drop("_run_id"), expected)
    assert "memo" not in dataset.silver.columns


def test_mart_recomputes_only_affected_groups(spark, dataset, checkpoint):
    def make_tagged_mart(batch_id: int):
        return (
            lambda df: df.select("account")
            .distinct()
            .selectExpr("account", f"{batch_id} AS computed_in")
        )

    for batch_id, records in enumerate(["1,a\n2,b\n3,c\n4,a\n", "1,b\n"]):
        dataset.land(f"{batch_id}.csv", f"id,account\n{records}")
        bronze, silver, gold = dataset.ingest().tables
        options = {
            "keys": "id",
            "mart": make_tagged_mart(batch_id),
            "mart_groups": "account",
        }
        maintain_mart(
            stream_bronze(spark, bronze),
            silver,
            gold,
            checkpoint,
            Run.starting(),
            **options,
        )
    assert_rows(dataset.gold.drop("_run_id"), [("a", 1), ("b", 1), ("c", 0)])


def test_folder_totals_resume_from_checkpoint(spark, dataset, checkpoint):
    schema = "file_url string, size_bytes bigint, modified_at timestamp_ntz"
    early = datetime(2001, 1, 1)
    late = datetime(2025, 1, 1)
    table = dataset.empty_layers().gold
    stream_df = read_file_stream(spark, dataset.path, "parquet", schema)
    for batch in (
        [("/a/1.csv", 5, late), ("plain", 0, late)],
        [("/a/2.CSV", 6, early)],
    ):
        create_df(spark, schema, *batch).write.parquet(dataset.path, mode="append")
        maintain_folder_totals(stream_df, table, checkpoint)
    remove_last_batch_commit(checkpoint)
    maintain_folder_totals(stream_df, table, checkpoint)
    assert_rows(
        dataset.gold.drop("_merge", "_slice"),
        [("/a", "csv", 2, 11, early, late), ("", "", 1, 0, late, late)],
    )
