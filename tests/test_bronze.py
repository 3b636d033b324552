"""Tests for Bronze ingestion: engine guarantees, schema evolution, full refreshes and crash recovery."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from lakesmelt import SchemaError, ingest
from lakesmelt.operators.quality import build_rescue_report
from tests.comparing import assert_rows
from tests.dataset import Dataset, SimulatedCrash, crash_after

parametrize_engines = pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])


def get_bronze_ids(dataset: Dataset) -> list[int]:
    return sorted(row.id for row in dataset.bronze.collect())


@parametrize_engines
def test_adds_lineage_columns_to_every_row(spark, dataset, engine):
    file = dataset.land("a.csv", "id\n1\n1\n")
    start = datetime(2025, 4, 1, 6, tzinfo=UTC)
    result = ingest(spark, dataset.config(discovery_engine=engine), started_at=start)
    assert result.schema.names == ["id", "_ingest_ts", "_ingest_run_id", "_source_file"]
    lineage_df = dataset.bronze.selectExpr(
        "unix_seconds(_ingest_ts)", "_ingest_run_id", "_source_file"
    )
    assert_rows(
        lineage_df, [(int(start.timestamp()), "20250401T060000Z", f"file:{file}")] * 2
    )


def test_streaming_engine_loads_each_file_once_regardless_of_age(dataset):
    dataset.land("a.csv", "id\n1\n")
    dataset.ingest()
    os.utime(dataset.land("late.csv", "id\n2\n"), (86_400, 86_400))
    dataset.ingest()
    dataset.ingest()
    assert get_bronze_ids(dataset) == [1, 2]


def test_streaming_checkpoint_is_stored_under_source_and_not_ingested(dataset):
    dataset.land("a.json", '{"id": 1}\n')
    dataset.ingest()
    dataset.ingest()
    (schema_file,) = dataset.folder.glob("_checkpoints/bronze_schema/*/*.json")
    assert json.loads(schema_file.read_text())["fields"][0]["name"] == "id"
    assert list(dataset.folder.glob("_checkpoints/bronze_write/*/commits/0"))
    assert get_bronze_ids(dataset) == [1]


def test_batch_engine_appends_all_files_on_every_run(dataset):
    dataset.land("a.csv", "id\n1\n")
    dataset.ingest()
    dataset.land("b.csv", "id\n2\n")
    dataset.ingest(discovery_engine="plain_read")
    dataset.ingest(discovery_engine="plain_read")
    assert get_bronze_ids(dataset) == [1, 1, 1, 2, 2]


def test_datasets_sharing_checkpoint_root_track_files_independently(spark, dataset):
    dataset.land("a.csv", "id\n1\n")
    tables = [
        dataset.ingest(table_name=name).tables.bronze for name in ("first", "second")
    ]
    assert [spark.table(table.sql).count() for table in tables] == [1, 1]


def test_two_folders_can_be_streamed_into_one_table(dataset):
    dataset.land("north/a.csv", "id\n1\n")
    dataset.land("south/a.csv", "id\n2\n")
    for folder in ("north", "south", "north"):
        dataset.ingest(source_path=f"{dataset.path}/{folder}")
    assert get_bronze_ids(dataset) == [1, 2]


def test_new_checkpoint_does_not_overwrite_earlier_loads(dataset):
    archived_file = dataset.land("a.csv", "id\n1\n")
    dataset.ingest()
    archived_file.unlink()
    dataset.land("b.csv", "id\n2\n")
    dataset.ingest(checkpoint_root=str(dataset.root / "moved"))
    assert get_bronze_ids(dataset) == [1, 2]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, dataset):
    dataset.land("a.csv", "id\n0\n")
    dataset.ingest()
    archived_file = dataset.land("a.csv", "id\n01\n")
    dataset.ingest(write_mode="full_refresh")
    archived_file.unlink()
    spark.sql(f"DROP TABLE {dataset.tables.bronze.sql}")
    dataset.land("b.csv", "id\nx\n")
    dataset.ingest()
    assert_rows(dataset.values(), [("01",), ("x",)])


def test_partition_missing_from_catalog_is_recovered(spark, dataset):
    dataset.land("a.csv", "id\n1\n")
    dataset.ingest()
    (load_id,) = dataset.bronze.select("_load_id").first()
    spark.sql(
        f"ALTER TABLE {dataset.tables.bronze.sql} DROP PARTITION (_load_id = '{load_id}')"
    )
    dataset.ingest()
    assert get_bronze_ids(dataset) == [1]


@pytest.mark.parametrize("extension", ["csv", "txt"])
def test_stream_skips_files_of_another_format(dataset, extension):
    dataset.land(f"a.{extension}", "id\n1\n")
    dataset.ingest()
    dataset.land("deep/manifest.json", '{"files": 2}')
    dataset.land(f"b.{extension}", "id\n2\n")
    source = dataset.ingest().source
    assert (source.format, source.files_left_out) == ("csv", 1)
    assert_rows(dataset.values(), [(1,), (2,)])


def test_run_without_new_files_adds_no_checkpoint_files(dataset):
    dataset.land("a.csv", "id\n1\n")
    dataset.ingest()
    paths_before = set(dataset.folder.rglob("*"))
    dataset.ingest()
    assert set(dataset.folder.rglob("*")) == paths_before


def test_schema_evolution_does_not_rewrite_existing_files(dataset):
    dataset.land("a.json", '{"id": 1, "to": {"city": "x"}}\n')
    dataset.ingest()
    files_before = set(dataset.bronze.inputFiles())
    for name, line in {
        "b": '{"id": 2, "paid": true}',
        "c": '{"id": 3, "to": {"dock": 7}}',
        "d": '{"id": 4}',
    }.items():
        dataset.land(f"{name}.json", line)
        dataset.ingest()
    assert_rows(
        dataset.values(),
        [
            (1, ("x", None), None),
            (2, None, True),
            (3, (None, 7), None),
            (4, None, None),
        ],
    )
    assert files_before < set(dataset.bronze.inputFiles())


def test_type_mismatches_are_rescued_and_restored_with_widened_type(dataset):
    dataset.land("a.csv", "id,terminal\n1,417\n")
    dataset.ingest()
    dataset.land("b.csv", "id,terminal\n2,T-417\n3,417.5\n4,007\n5,\n")
    run = dataset.ingest().run
    stored_df = dataset.bronze.selectExpr("id", "terminal", "_rescued.terminal")
    assert_rows(
        stored_df,
        [
            (1, 417, None),
            (2, None, "T-417"),
            (3, None, "417.5"),
            (4, 7, None),
            (5, None, None),
        ],
    )
    assert_rows(dataset.bronze.select("id", "_spelled.terminal").dropna(), [(4, "007")])
    assert_rows(
        dataset.values(),
        [(1, "417"), (2, "T-417"), (3, "417.5"), (4, "007"), (5, None)],
    )
    assert_rows(
        build_rescue_report(dataset.bronze), [(run.id, "terminal", 2, 1, "417.5")]
    )


def test_declared_type_accepts_any_representation_of_compatible_value(dataset):
    dataset.land("a.csv", "terminal\n418.0\nT-417\n")
    dataset.ingest(column_types={"terminal": "int"})
    assert_rows(
        dataset.bronze.selectExpr("terminal", "_rescued.terminal"),
        [(418, None), (None, "T-417")],
    )


def test_rescues_parquet_values_that_overflow_stored_type(dataset):
    dataset.land("a.parquet", pa.table({"id": pa.array([1], pa.int32())}))
    dataset.ingest()
    dataset.land("b.parquet", pa.table({"id": [2, 2**60 + 1]}))
    dataset.ingest()
    assert_rows(dataset.values(), [(1,), (2,), (2**60 + 1,)])


def test_declared_type_overrides_inferred_type(dataset):
    dataset.land("a.csv", "zip,n\n00417,1\n00418,x\n")
    assert_rows(
        dataset.load_once(column_types={"ZIP": "string", "n": "int"}),
        [("00417", 1), ("00418", None)],
    )


def test_strict_run_fails_on_type_mismatch_and_resumes_in_permissive_mode(dataset):
    dataset.land("a.csv", "id,n\n1,1\n")
    dataset.ingest(fail_on_unfit_values=True)
    dataset.land("b.csv", "id,n\n2,x\n")
    with pytest.raises(
        SchemaError, match=r"b\.csv has values that don't fit the type of n"
    ):
        dataset.ingest(fail_on_unfit_values=True)
    assert get_bronze_ids(dataset) == [1]
    dataset.ingest()
    assert get_bronze_ids(dataset) == [1, 2]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_uncommitted_load_is_overwritten_on_restart(spark, dataset, writes):
    for i in range(3):
        dataset.land(f"{i}.csv", f"id,c{i}\n{i},x\n")
    with pytest.raises(SimulatedCrash):
        ingest(
            spark,
            dataset.config(max_files_per_batch=1),
            on_progress=crash_after("bronze", writes),
        )
    restarted_run = dataset.ingest(max_files_per_batch=1).run
    assert get_bronze_ids(dataset) == [0, 1, 2]
    assert (
        dataset.bronze.filter(f"_ingest_run_id = '{restarted_run.id}'").count()
        == 4 - writes
    )


def test_file_deleted_before_batch_replay_does_not_block_stream(spark, dataset):
    deleted_file = dataset.land("a.csv", "id\n1\n")
    with pytest.raises(SimulatedCrash):
        ingest(spark, dataset.config(), on_progress=crash_after("bronze"))
    deleted_file.unlink()
    dataset.land("b.csv", "id\n2\n")
    assert dataset.ingest().files_missing == 1
    assert get_bronze_ids(dataset) == [2]


@parametrize_engines
def test_full_refresh_resets_rows_schema_and_checkpoint(dataset, engine):
    deleted_file = dataset.land("a.csv", "id,old\n1,x\n")
    dataset.land("b.csv", "id\n2\n")
    dataset.ingest(discovery_engine=engine)
    deleted_file.unlink()
    dataset.ingest(discovery_engine=engine, write_mode="full_refresh")
    assert_rows(dataset.values(), [(2,)])


def test_streaming_continues_after_full_refresh(dataset):
    dataset.land("a.csv", "id\n1\n")
    dataset.ingest(write_mode="full_refresh")
    dataset.land("b.csv", "id\n2\n")
    dataset.ingest()
    assert get_bronze_ids(dataset) == [1, 2]


def test_interrupted_full_refresh_preserves_existing_table(spark, dataset):
    dataset.land("a.csv", "id\n1\n")
    first_run = dataset.ingest().run
    with pytest.raises(SimulatedCrash):
        ingest(
            spark,
            dataset.config(write_mode="full_refresh"),
            on_progress=crash_after("bronze"),
        )
    dataset.ingest()
    assert_rows(dataset.bronze.select("id", "_ingest_run_id"), [(1, first_run.id)])
    assert [
        table.name for table in spark.catalog.listTables(dataset.tables.bronze.schema)
    ] == ["dataset"]


def test_unknown_primary_key_fails_batch_run_before_append(dataset):
    dataset.land("a.csv", "id\n1\n")
    with pytest.raises(SchemaError, match="unknown key column idd"):
        dataset.run(discovery_engine="plain_read", primary_keys="idd")
    dataset.run(discovery_engine="plain_read", primary_keys="id")
    assert get_bronze_ids(dataset) == [1]


def test_rejects_append_to_non_bronze_table(spark, dataset):
    spark.range(1).write.saveAsTable(dataset.empty_layers().bronze.sql)
    dataset.land("a.csv", "id\n1\n")
    with pytest.raises(SchemaError, match="not a Bronze table"):
        dataset.ingest()
