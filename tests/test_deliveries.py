"""Tests that Silver has the same values and keeps keys distinct regardless of how files are batched."""

from __future__ import annotations

import json
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lakesmelt import read_bronze, to_silver, trial_run
from lakesmelt.functions.columns import business_columns, quoted
from tests.comparing import assert_rows
from tests.dataset import Dataset

CSV_FIELDS = [
    "",
    "7",
    " 007 ",
    "+7",
    "7.0",
    "7.50",
    "7e0",
    "TRUE",
    "true",
    "2025-01-31",
    "2025-01-31T10:00Z",
    "R",
]
JSON_VALUES = [
    "null",
    "7",
    "7.0",
    "7.50",
    '"7"',
    "true",
    '"R"',
    "[]",
    "[7]",
    "[7.5]",
    '["R"]',
]
LONG_NUMBERS = [
    str(2**53),
    str(2**53 + 1),
    "89014103211118510720",
    "89014103211118510721",
]
NESTED_VALUES = [
    "{}",
    '{"b": 7, "a": null}',
    '{"b": 7.5}',
    '{"b": "R"}',
    '{"a": {"c": 7}}',
    '{"a": [7]}',
]


def build_silver_in_each_mode(
    dataset: Dataset, files: dict[str, str | pa.Table], keys: str = ""
) -> list[DataFrame]:
    """Return Silver's business columns for each mode: a run per file, a micro-batch per file, and one batch run."""
    for name, content in files.items():
        dataset.land(name, content)
        run_per_file = dataset.ingest(table_name="by_delivery")
    batch_per_file = dataset.ingest(table_name="by_file", max_files_per_batch=1)
    single_batch = dataset.ingest(table_name="at_once", discovery_engine="plain_read")
    bronze_dfs = [
        read_bronze(dataset.spark, run.tables.bronze)
        for run in (run_per_file, batch_per_file, single_batch)
    ]
    silver_dfs = [to_silver(df, keys) for df in bronze_dfs]
    return [
        df.select(*map(quoted, sorted(business_columns(df.schema))))
        for df in silver_dfs
    ]


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        (
            {
                "a.json": '{"id":1,"ref":7}\n{"id":2,"ref":7.5}\n',
                "b.json": '{"id":1,"ref":7}\n{"id":3,"ref":"R"}\n',
            },
            [(1, "7"), (2, "7.5"), (3, "R")],
        ),
        (
            {"a.csv": "id,ref\n1, 007 \n", "b.csv": "id,ref\n1,007\n2,R\n"},
            [(1, "007"), (2, "R")],
        ),
        (
            {
                "a.json": '{"to":{"Zone":7}}\n{"to":{"zone":7.5}}\n',
                "b.json": '{"to":{"zone":"R"}}\n',
            },
            [(("7",),), (("7.5",),), (("R",),)],
        ),
        (
            {
                f"{i}.parquet": pa.table({"ref": [value]})
                for i, value in enumerate([7.5, 7, "7"])
            },
            [("7",), ("7.5",)],
        ),
    ],
)
def test_preserves_original_text_when_column_widens_to_string(dataset, files, expected):
    for silver_df in build_silver_in_each_mode(dataset, files):
        assert_rows(silver_df, expected)


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        (
            {
                "a.csv": f"id\n{2**63 - 1}\n",
                "b.csv": "id\n89014103211118510720\n89014103211118510721\n",
            },
            [
                Decimal(2**63 - 1),
                Decimal(89014103211118510720),
                Decimal(89014103211118510721),
            ],
        ),
        (
            {"a.csv": f"id\n{2**53}\n{2**53 + 1}\n", "b.csv": "id\n1.5\n"},
            [str(2**53), str(2**53 + 1), "1.5"],
        ),
        (
            {
                "a.json": '{"id":1.5}',
                "b.json": f'{{"id":{2**53}}}\n{{"id":{2**53 + 1}}}\n{{"id":{2**70}}}',
            },
            [str(2**53), str(2**53 + 1), str(2**70), "1.5"],
        ),
        (
            {
                "a.parquet": pa.table({"id": [2**53, 2**53 + 1]}),
                "b.parquet": pa.table({"id": [1.5]}),
            },
            [str(2**53), str(2**53 + 1), "1.5"],
        ),
        (
            {
                "a.json": f'{{"id":[{{"n":{2**53}}}]}}\n{{"id":[{{"n":{2**53 + 1}}}]}}',
                "b.json": '{"id":[{"n":1.5}]}',
            },
            [[(str(2**53),)], [(str(2**53 + 1),)], [("1.5",)]],
        ),
    ],
)
def test_keys_beyond_double_precision_remain_distinct(dataset, files, expected):
    for silver_df in build_silver_in_each_mode(dataset, files, "id"):
        assert_rows(silver_df, [(key,) for key in expected])


def test_integers_beyond_64_bits_are_inferred_as_double_and_rescued_losslessly(
    spark, dataset
):
    dataset.land("a.csv", "id\n89014103211118510720\n89014103211118510721\n")
    assert dataset.ingest().schema["id"].dataType.simpleString() == "double"
    assert_rows(
        dataset.bronze.select("_rescued.id"),
        [("89014103211118510720",), ("89014103211118510721",)],
    )
    assert trial_run(spark, dataset.config(primary_keys="id")).silver_rows == 2


@pytest.mark.parametrize(
    "route",
    [
        {"discovery_engine": "plain_read"},
        {"max_files_per_batch": 1},
        {"max_files_per_batch": 1, "merge_silver": True},
    ],
)
def test_deduplication_is_independent_of_column_discovery_order(dataset, route):
    dataset.land("a.json", '{"id":0,"b":0,"to":{"y":0}}')
    if "max_files_per_batch" in route:
        dataset.run(primary_keys="id", **route)
    versions = [{"id": 1, "a": a, "b": -a} for a in (1, 2)] + [
        {"id": 2, "to": {"x": x, "y": -x}} for x in (1, 2)
    ]
    dataset.land("b.json", "\n".join(map(json.dumps, versions)))
    dataset.run(primary_keys="id", **route)
    assert_rows(
        dataset.silver.select("id", "a", "to.x"),
        [(0, None, None), (1, 2, None), (2, None, 2)],
    )


def _to_csv(records: list[tuple[str, ...]]) -> str:
    return "".join(
        ",".join(fields) + "\n"
        for fields in [[f"c{n}" for n in range(len(records[0]))], *records]
    )


def _to_json_lines(records: list[tuple[str, ...]]) -> str:
    return "".join(
        "{" + ",".join(f'"c{n}":{value}' for n, value in enumerate(values)) + "}\n"
        for values in records
    )


@pytest.mark.parametrize(
    ("extension", "write", "values"),
    [
        ("csv", _to_csv, CSV_FIELDS + LONG_NUMBERS),
        ("json", _to_json_lines, JSON_VALUES + NESTED_VALUES + LONG_NUMBERS),
    ],
)
def test_random_values_produce_same_silver_in_every_mode(
    dataset, extension, write, values
):
    rng = Random(3)
    # Loads are slow but extra columns are cheap, so each column is a test case with its own three values.
    columns = [rng.choices(rng.sample(values, 3), k=6) for _ in range(40)]
    records = list(zip(*columns, strict=True))
    files = {f"{i}.{extension}": write(records[2 * i : 2 * i + 2]) for i in range(3)}
    *streamed_dfs, batch_df = build_silver_in_each_mode(dataset, files)
    for silver_df in streamed_dfs:
        assert _normalize_column_values(silver_df) == _normalize_column_values(batch_df)


def _normalize_column_values(df: DataFrame) -> dict[str, list[str]]:
    """Return each column's values as sorted JSON strings, so comparisons ignore row and nested field order."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return {
        name: sorted(json.dumps(row[name], sort_keys=True, default=str) for row in rows)
        for name in df.columns
    }
