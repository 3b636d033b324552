"""Tests for source folder discovery: file listing, format detection and layout."""

from __future__ import annotations

import pytest

from lakesmelt import ConfigError, DiscoveryRecord, SourceError, discover
from lakesmelt.operators.lineage import reconcile_source
from lakesmelt.sources.folder import open_source, build_inventory


@pytest.mark.parametrize(
    ("names", "expected", "left_out"),
    [
        (["a.csv"], "csv", 0),
        (["a.csv", "b.csv", "c.JSON"], "json", 2),
        (["a.json", "b.parquet", "notes.txt"], "parquet", 2),
        (["a.parquet", "_delta_log/0.json"], "delta", 0),
        (["2025/01/a.json.gz", "b.csv"], "json", 1),
        (["a.ndjson", "b.jsonl.bz2"], "json", 0),
        (["table.parquet/part-0.snappy.parquet"], "parquet", 0),
        (["a.csv", "_checkpoints/b.json", ".c.parquet"], "csv", 0),
        (["export", "export.txt"], "csv", 0),
        ([], "csv", 0),
    ],
)
def test_selects_highest_precedence_format(spark, dataset, names, expected, left_out):
    for name in names:
        dataset.land(name, "x")
    source = open_source(spark, dataset.path)
    assert (source.format, source.files_left_out) == (expected, left_out)


@pytest.mark.parametrize(
    ("declared", "expected"), [("orc", "orc"), ("auto", "json"), ("", "json")]
)
def test_declared_format_overrides_file_extensions(spark, dataset, declared, expected):
    dataset.land("a.json", "{}")
    assert open_source(spark, dataset.path, declared).format == expected


def test_open_source_rejects_missing_folder(spark, dataset):
    with pytest.raises(SourceError, match="does not exist"):
        open_source(spark, f"{dataset.path}/absent", "csv")


def test_discovery_counts_all_files_and_lists_extensions_of_visible_files(
    spark, dataset
):
    for name, content in {
        "a.CSV": "x",
        "deep/b.json.gz": "x",
        "c.csv": "",
        "plain": "x",
        "_state/d.log": "x",
    }.items():
        dataset.land(name, content)
    assert discover(spark, dataset.path) == DiscoveryRecord(
        dataset.path, "", "", "", 5, ("csv", "gz")
    )


def test_discovery_lists_extensions_of_zero_byte_files(spark, dataset):
    dataset.land("a.csv", "")
    assert discover(spark, dataset.path).detected_formats == ("csv",)


@pytest.mark.parametrize("path", ["{}", "{}/absent", ""])
def test_discovery_finds_no_files_for_empty_folder_or_missing_or_blank_path(
    spark, dataset, path
):
    assert discover(spark, path.format(dataset.path)).files_found == 0


def test_discovery_record_parses_abfss_uri():
    uri = "abfss://landing@tern.dfs.example/orders/eu"
    record = DiscoveryRecord.from_document(
        {"abfss_path": uri, "files_found": 3, "detected_formats": ["csv"]}
    )
    assert record == DiscoveryRecord(uri, "tern", "landing", "orders/eu/", 3, ("csv",))


def test_discovery_record_requires_file_count():
    with pytest.raises(ConfigError, match="files_found"):
        DiscoveryRecord.from_document({"source_path": "/lake"})


def test_reconciles_source_inventory_with_bronze(spark, dataset):
    dataset.land("loaded é 100%.csv", "id\n1\n")
    deleted_file = dataset.land("gone.csv", "id\n2\n")
    folder = dataset.ingest().source.folder
    deleted_file.unlink()
    dataset.land("waiting.csv", "id\n3\n")
    reconciled_df = reconcile_source(
        build_inventory(spark, folder), dataset.bronze, folder
    )
    assert [row.status for row in reconciled_df.orderBy("file_url").collect()] == [
        "gone",
        "loaded",
        "not_loaded",
    ]
