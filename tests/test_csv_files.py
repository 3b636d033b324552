"""Tests for reading folders of CSV files with inconsistent headers."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from datetime import date
from random import Random

import pytest
import zstandard

from lakesmelt.session import use_default_settings
from lakesmelt.sources import files
from tests.comparing import assert_rows


def test_maps_fields_using_per_file_header(dataset):
    dataset.land("a.csv", "id,name\n1,fir\n")
    dataset.land("b.csv", "NAME,height,id\r\noak,2.5,2")
    df = dataset.load_once().select("id", "name", "height")
    assert df.dtypes == [("id", "int"), ("name", "string"), ("height", "double")]
    assert_rows(df, [(1, "fir", None), (2, "oak", 2.5)])


def test_handles_short_long_and_blank_lines(dataset):
    dataset.land("a.csv", "\n \na,b\n1\n\n2,x,surplus\n\t\n,\n")
    dataset.land("wider.csv", "a,b,c\n3,y,z\n")
    assert_rows(
        dataset.load_once(),
        [(1, None, None), (2, "x", None), (None, None, None), (3, "y", "z")],
    )


def test_strings_are_unquoted_but_otherwise_preserved(dataset):
    values = {
        '"a, b"': "a, b",
        '"say ""hi"""': 'say "hi"',
        "  ": "  ",
        " é\t": " é\t",
        "c:\\": "c:\\",
        '""': None,
    }
    dataset.land(
        "a.csv",
        "text,n\n"
        + "".join(f"{field},1\n" for field in values)
        + "#1,1\nnull,1\ntext,n\n",
    )
    assert_rows(
        dataset.load_once().select("text"),
        [(text,) for text in (*values.values(), "#1", "null", "text")],
    )


def test_quoted_field_requires_leading_quote_and_does_not_span_lines(dataset):
    dataset.land("a.csv", 'a,b\r"open,x\r5" pipe,3" pipe\r')
    assert_rows(dataset.load_once(), [("open,x", None), ('5" pipe', '3" pipe')])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(dataset, quoting):
    rng, buffer = Random(11), io.StringIO()
    values = [
        "".join(rng.choices('",, \\é\t#', k=rng.randrange(5))) or None
        for _ in range(900)
    ]
    records = [(i, *values[3 * i : 3 * i + 3]) for i in range(300)]
    csv.writer(buffer, quoting=quoting).writerows([("n", "a", "b", "c"), *records])
    dataset.land("a.csv", buffer.getvalue())
    assert_rows(dataset.load_once(), records)


def test_files_without_records_add_columns_but_no_rows(dataset):
    dataset.land("zero.csv", "")
    dataset.land("header.csv", "id,unused\n")
    dataset.land("full.csv", "id\n1\n")
    df = dataset.load_once()
    assert df.dtypes == [("id", "int"), ("unused", "string")]
    assert_rows(df, [(1, None)])


def test_handles_special_character_empty_and_duplicate_header_names(dataset):
    header = '\N{ZERO WIDTH NO-BREAK SPACE}fee.net,"a, b",it\'s {x},,x,X,back`tick,${user.name}'
    dataset.land("a.csv", f"{header}\n1,2,3,4,5,6,7,8\n")
    dataset.run(discovery_engine="plain_read", primary_keys="fee.net")
    expected_columns = [
        "fee.net",
        "a, b",
        "it's {x}",
        "_c3",
        "x",
        "X_5",
        "back`tick",
        "${user.name}",
    ]
    assert dataset.values().first().asDict() == dict(
        zip(expected_columns, range(1, 9), strict=True)
    )
    assert dataset.gold.first()["back`tick__max"] == 7


def test_preserves_values_of_trailing_unnamed_columns(dataset):
    dataset.land("a.csv", 'id,,""\n1,2,3\n')
    dataset.land("b.csv", '"x,y,z,w",id\n4,5,surplus\n')
    df = dataset.load_once().select("id", "_c1", "_c2", "`x,y,z,w`")
    assert_rows(df, [(1, 2, 3, None), (5, None, None, 4)])


def test_source_columns_cannot_override_lineage(dataset):
    dataset.land("a.csv", "id,_source_file,_INGEST_RUN_ID\n1,forged,forged\n")
    run = dataset.ingest().run
    (row,) = dataset.bronze.collect()
    assert row["_source_file"].endswith("/a.csv")
    assert row["_ingest_run_id"] == run.id


def test_reads_compressed_and_uncompressed_files(dataset):
    compressors = {
        "csv.gz": gzip.compress,
        "csv.bz2": bz2.compress,
        "csv.zst": zstandard.compress,
        "csv": bytes,
    }
    for i, (extension, compress) in enumerate(compressors.items()):
        dataset.land(f"a.{extension}", compress(f"id,kind\n{i},{extension}\n".encode()))
    assert_rows(dataset.load_once(), enumerate(compressors))


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_partition_directories_become_columns(dataset, engine):
    dataset.land("day=2025-01-31/a.csv", "id\n1\n")
    dataset.land("day=2025-02-01/a.csv", "name,id\nx,2\n")
    dataset.ingest(discovery_engine=engine)
    assert_rows(
        dataset.values().select("id", "day"),
        [(1, date(2025, 1, 31)), (2, date(2025, 2, 1))],
    )


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_loads_files_with_special_character_names_and_mixed_directory_depths(
    dataset, engine
):
    names = ["top.csv", "day=1/a.csv", "x/y/[1] é+%20{a,b}.csv", "x/*.csv"]
    for i, name in enumerate(names):
        dataset.land(name, f"id\n{i}\n")
    dataset.ingest(discovery_engine=engine)
    assert_rows(dataset.values(), [(0, None), (1, 1), (2, None), (3, None)])


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_unpartitioned_file_does_not_cause_deduplication_across_partitions(
    dataset, engine
):
    for name in (
        "day=2025-01-30/a.csv",
        "DAY=2025-01-31/note=a%3Ab é+/a.csv",
        "day=__HIVE_DEFAULT_PARTITION__/a.csv",
    ):
        dataset.land(name, "id\n1\n")
    dataset.land("stray.csv", "id,day\n1,2024-12-24\n")
    dataset.run(discovery_engine=engine)
    expected = [
        (date(2025, 1, 30), None),
        (date(2025, 1, 31), "a:b é+"),
        (None, None),
        (date(2024, 12, 24), None),
    ]
    assert_rows(dataset.silver.select("day", "note"), expected)


def test_parsed_values_do_not_depend_on_file_size(dataset):
    # Synthetic edge cases: malformed quoting and a line containing only a form feed.
    lines = 'id,text\n1,"Big" Joe\n2,"a, b" \n\f\n'
    padding = f"0,{'x' * 1000}\n" * 5000
    dataset.land("tiny.csv", lines)
    dataset.land("large.csv", lines + padding)
    dataset.land("packed.csv.gz", gzip.compress((lines + padding).encode()))
    assert_rows(
        dataset.load_once().filter("id > 0"), [(1, '"Big" Joe'), (2, "a, b")] * 3
    )


@pytest.mark.parametrize("broadcast_bytes", [files.MAX_BROADCAST_BYTES, 0])
def test_header_applies_to_every_split_of_large_file(
    spark, dataset, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(files, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(files, "SLICE_BYTES", 5000)
    dataset.land(
        "large.csv", "\nname,id\n" + "".join(f"n{i},{i}\n" for i in range(3000))
    )
    dataset.land("small.csv", "id,name\n-1,n-1\n")
    with use_default_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = dataset.load_once().select("id", "name")
    assert_rows(df, [(i, f"n{i}") for i in range(-1, 3000)])
