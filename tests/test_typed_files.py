"""Tests for reading file formats with embedded schemas."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest

from lakesmelt import SourceError
from lakesmelt.session import requiring
from lakesmelt.sources import open_source, read_source
from tests.comparing import assert_rows, count_jobs, get_physical_plan


def test_merges_file_schemas_and_preserves_types(dataset):
    dataset.land("a.parquet", pa.table({"phase": pa.array([1], pa.int8())}))
    dataset.land(
        "b.parquet", pa.table({"price": [Decimal("1.50")], "tags": [[" a", None]]})
    )
    df = dataset.load_once()
    assert df.dtypes == [
        ("phase", "tinyint"),
        ("price", "decimal(3,2)"),
        ("tags", "array<string>"),
    ]
    assert_rows(df, [(1, None, None), (None, Decimal("1.50"), [" a", None])])


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_widens_conflicting_parquet_types(dataset, engine):
    dataset.land("a.parquet", pa.table({"n": pa.array([1], pa.int32()), "code": [7]}))
    dataset.land("b.parquet", pa.table({"n": [2**40], "code": [8]}))
    dataset.land("c.parquet", pa.table({"n": [3], "code": ["x"]}))
    dataset.ingest(discovery_engine=engine)
    assert_rows(dataset.values(), [(1, "7"), (2**40, "8"), (3, "x")])


def test_jobs_and_scans_scale_with_schema_count_not_file_count(spark, dataset):
    def count_jobs_and_scans(n_files: int) -> tuple[int, int]:
        for i in range(n_files):
            dataset.land(
                f"{i} é%.parquet",
                pa.table({"n": pa.array([i], ["int32", "int64"][i % 2])}),
            )
        source = open_source(spark, dataset.path)
        job_count, result = count_jobs(spark, lambda: read_source(spark, source))
        assert_rows(result.rows.select("n"), [(i,) for i in range(n_files)])
        return job_count, get_physical_plan(result.rows).count("FileScan")

    baseline = count_jobs_and_scans(4)
    assert count_jobs_and_scans(30) == baseline
    assert baseline[1] == 2


def test_resolves_type_conflicts_on_spark_only_filesystem(spark, dataset):
    dataset.land("a.parquet", pa.table({"code": [7]}))
    dataset.land("b.parquet", pa.table({"code": ["007"]}))
    with requiring(
        spark, {"fs.viewfs.mounttable.store.link./in": dataset.root.as_uri()}
    ):
        result = read_source(spark, open_source(spark, "viewfs://store/in/source"))
        assert_rows(result.rows.select("code"), [("7",), ("007",)])


def test_widens_conflicting_orc_types(spark, dataset):
    for value in ("7", "'007'"):
        spark.sql(f"SELECT {value} AS code").write.orc(dataset.path, mode="append")
    assert_rows(dataset.load_once(source_format="orc"), [("7",), ("007",)])


def test_skips_zero_byte_files(dataset):
    dataset.land("a.parquet", pa.table({"n": [1]}))
    dataset.land("b.parquet", b"")
    assert_rows(dataset.load_once(), [(1,)])


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_corrupt_file_fails_ingestion(dataset, engine):
    dataset.land("a.parquet", pa.table({"n": [1]}))
    # Synthetic test data: bytes that are not a valid Parquet file.
    dataset.land("b.parquet", b"these bytes have no footer")
    with pytest.raises(SourceError, match="as 'parquet'"):
        dataset.ingest(discovery_engine=engine)


@pytest.mark.parametrize("engine", ["auto_loader", "plain_read"])
def test_reads_explicitly_configured_spark_format(spark, dataset, engine):
    spark.sql("SELECT ' two\nlines ' AS text").write.orc(f"{dataset.path}/export")
    dataset.ingest(source_format="orc", discovery_engine=engine)
    assert_rows(dataset.values(), [(" two\nlines ",)])


def test_text_format_preserves_raw_lines(dataset):
    dataset.land("a.json", '{"id": 1}\n\n x \n')
    assert_rows(
        dataset.load_once(source_format="text"), [('{"id": 1}',), ("",), (" x ",)]
    )


def test_unknown_format_raises_error_with_format_name(dataset):
    dataset.land("a.csv", "id\n1\n")
    with pytest.raises(SourceError, match="as 'spreadsheet'"):
        dataset.load_once(source_format="spreadsheet")
