"""End-to-end pipeline tests, from a source folder to the Bronze, Silver and Gold tables and the audit trail."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from pathlib import Path

import pytest

from lakesmelt import (
    ConfigError,
    LaunchRefused,
    SourceError,
    launch,
    launch_from_record,
    run_layers,
    run_many,
    trial_run,
)
from lakesmelt.plans import trial
from lakesmelt.plans.run import get_audit_trail
from tests.comparing import assert_rows
from tests.dataset import SimulatedCrash, crash_after

# Covers padded and blank strings, a duplicate record, a null numeric value and a null key.
HARVEST_CSV = "lot,crop,farm,tons\n11, rye ,  north,4.5\n12,oats,south,8\n12,oats,south,8\n13,  ,north,\n,flax,east,1\n"


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_run_writes_all_layers_and_summary(spark, dataset, engine):
    dataset.land("harvest.csv", HARVEST_CSV)
    dataset.land("notes.txt", "not data")
    summary = dataset.run(primary_keys="lot", discovery_engine=engine)

    assert dataset.bronze.count() == 5
    assert_rows(
        dataset.silver.select("lot", "crop", "farm", "tons", "_dq_pk_complete"),
        [
            (11, "rye", "north", 4.5, True),
            (12, "oats", "south", 8.0, True),
            (13, None, "north", None, True),
            (None, "flax", "east", 1.0, False),
        ],
    )
    assert_rows(dataset.gold, [(3, 12.0, 11, 13, 3, 4.5, 1.0, 8.0, summary.run_id)])
    assert (
        summary.resolved_format,
        summary.discovery_engine,
        summary.files_left_out,
    ) == ("csv", engine, 1)
    assert (summary.silver_rows, summary.flagged_rows) == (4, 1)
    assert summary.source_columns == ["lot", "crop", "farm", "tons"]
    assert [summary.bronze_table, summary.silver_table, summary.gold_table] == list(
        map(str, dataset.tables)
    )
    assert get_audit_trail(spark, dataset.tables).load(
        summary.run_id, "summary"
    ) == asdict(summary)


def test_custom_mart_replaces_default_summary(spark, dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    run_layers(
        spark,
        dataset.config(),
        mart=lambda silver_df: silver_df.groupBy("farm").count(),
    )
    assert_rows(dataset.gold.drop("_run_id"), [("north", 2), ("south", 1), ("east", 1)])


def test_runs_in_same_second_get_unique_ordered_ids(spark, dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    run_ids = [
        run_layers(spark, dataset.config(), started_at=datetime(2025, 4, 1)).run_id
        for _ in range(2)
    ]
    assert run_ids == ["20250401T000000Z", "20250401T000000Z-002"]


@pytest.mark.parametrize("merge_silver", [False, True])
def test_run_succeeds_before_first_file_arrives(dataset, merge_silver):
    assert dataset.run(primary_keys="lot", merge_silver=merge_silver).silver_rows == 0
    dataset.land("harvest.json", '{"lot": 1}')
    assert dataset.run(primary_keys="lot", merge_silver=merge_silver).silver_rows == 1


@pytest.mark.parametrize(("keys", "flagged"), [("lot", 1), ("", None)])
def test_initial_run_succeeds_with_only_malformed_lines(dataset, keys, flagged):
    # Synthetic test data: two lines that are not valid JSON objects.
    dataset.land("harvest.json", '{"lot": \nupload failed\n')
    summary = dataset.run(primary_keys=keys)
    assert (dataset.bronze.count(), summary.silver_rows, summary.flagged_rows) == (
        2,
        1,
        flagged,
    )


def test_interrupted_run_writes_no_summary_and_next_run_recovers(spark, dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    with pytest.raises(SimulatedCrash):
        run_layers(
            spark,
            dataset.config(),
            started_at=datetime(2025, 4, 1),
            on_progress=crash_after("silver"),
        )
    assert not get_audit_trail(spark, dataset.tables).has("20250401T000000Z", "summary")
    assert not spark.catalog.tableExists(dataset.tables.gold.sql)
    dataset.run()
    assert (dataset.bronze.count(), dataset.gold.first()["lot__count"]) == (5, 3)


@pytest.mark.parametrize("path", ["{}", "{}/absent", ""])
def test_launch_without_files_is_rejected_before_writing(spark, dataset, path):
    with pytest.raises(LaunchRefused) as exc_info:
        launch(spark, path.format(dataset.path), **dataset.target)
    assert exc_info.value.record.files_found == 0
    assert not spark.catalog.databaseExists(dataset.tables.bronze.schema)


@pytest.mark.parametrize("hidden", [[], ["_SUCCESS", "day=1/.a.csv.crc"]])
def test_full_refresh_without_visible_files_is_rejected_and_preserves_data(
    spark, dataset, hidden
):
    source_file = dataset.land("harvest.csv", HARVEST_CSV)
    launch(spark, dataset.path, **dataset.target)
    source_file.unlink()
    for name in hidden:
        dataset.land(name, "x")
    with pytest.raises(LaunchRefused):
        launch(spark, dataset.path, write_mode="full_refresh", **dataset.target)
    assert dataset.bronze.count() == 5


def test_accepted_launch_saves_discovery_record(spark, dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    result = launch(spark, dataset.path, primary_keys="farm", **dataset.target)
    record = get_audit_trail(spark, dataset.tables).load(
        result.summary.run_id, "discovery"
    )
    assert (
        record["files_found"],
        record["detected_formats"],
        result.summary.silver_rows,
    ) == (1, ["csv"], 3)


@pytest.mark.parametrize(
    "content",
    [
        '{"files_found": 1}',
        '{"abfss_path": "https://files.example/a", "files_found": 1}',
        "[]",
        "cut off {",
        None,
    ],
)
def test_invalid_discovery_record_is_rejected_before_writing(spark, dataset, content):
    if content:
        (dataset.root / "record.json").write_text(content)
    with pytest.raises(LaunchRefused):
        launch_from_record(spark, str(dataset.root / "record.json"), **dataset.target)
    assert not spark.catalog.databaseExists(dataset.tables.bronze.schema)


def test_run_preserves_unrelated_files_in_table_location(dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    unrelated_file = Path(
        dataset.target["storage_root"],
        dataset.tables.silver.schema,
        "dataset",
        "notes.txt",
    )
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    dataset.run()
    dataset.run()
    assert (dataset.silver.count(), unrelated_file.read_text()) == (4, "not ours")


def test_run_many_continues_after_dataset_failure(spark, dataset):
    dataset.land("harvest.csv", HARVEST_CSV)
    failing_config = dataset.config(
        source_path=f"{dataset.path}/absent", table_name="broken"
    )
    with pytest.raises(ExceptionGroup, match="broken") as exc_info:
        run_many(spark, [failing_config, dataset.config()], at_once=1)
    assert [type(error) for error in exc_info.value.exceptions] == [SourceError]
    assert dataset.silver.count() == 4


def test_run_many_rejects_duplicate_target_tables(spark, dataset):
    with pytest.raises(ConfigError, match="several datasets"):
        run_many(
            spark, [dataset.config(table_name="a"), dataset.config(table_name="A")]
        )


@pytest.mark.parametrize(("keys", "flagged"), [("lot", 1), ("", 0)])
def test_trial_run_validates_layers_without_publishing(spark, dataset, keys, flagged):
    dataset.land("harvest.csv", HARVEST_CSV)
    report = trial_run(spark, dataset.config(primary_keys=keys))
    assert (
        report.bronze_rows,
        report.bronze_unclean,
        report.silver_rows,
        report.silver_unclean,
    ) == (5, 2, 4, 0)
    assert (report.flagged_rows, report.failed_checks) == (flagged, [])
    assert not spark.catalog.databaseExists(dataset.tables.bronze.schema)
    assert [file.name for file in dataset.folder.iterdir()] == ["harvest.csv"]


def test_trial_run_reports_failed_checks(spark, dataset, monkeypatch):
    monkeypatch.setattr(
        trial,
        "silver_rows",
        lambda df, _config: df.selectExpr("*", "true AS _dq_pk_complete"),
    )
    dataset.land("harvest.csv", HARVEST_CSV)
    report = trial_run(
        spark, dataset.config(primary_keys="lot"), expected_columns=["CROP", "price"]
    )
    assert report.missing_columns == ["price"]
    assert report.failed_checks == [
        "expected_columns_discovered",
        "strings_cleaned",
        "no_duplicates",
        "incomplete_keys_flagged",
    ]
