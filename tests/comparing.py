"""Helpers for comparing Spark results with expected rows and with DuckDB results over the same tables."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from lakesmelt.session import create_report_df, generate_unique_name

# Spark-to-DuckDB type mapping, for names that differ by more than case.
_DUCKDB_TYPES = {
    "int": "integer",
    "string": "varchar",
    "timestamp_ntz": "timestamp",
    "array<string>": "varchar[]",
}


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return create_report_df(spark, rows, schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of ``df``."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_jobs[T](spark: SparkSession, action: Callable[[], T]) -> tuple[int, T]:
    """Run ``action`` and return the number of Spark jobs it triggered, along with its result."""
    sc = spark.sparkContext
    job_group = generate_unique_name("counted")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group)), result


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    columns = [
        (name, sql_type.lower())
        for name, sql_type, *_ in fetch_duckdb_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert result_df.columns == [name for name, _ in columns]
    for (name, spark_type), (_, duckdb_type) in zip(
        result_df.dtypes, columns, strict=True
    ):
        if not spark_type.startswith("struct"):
            assert _DUCKDB_TYPES.get(spark_type, spark_type) == duckdb_type, name
    assert_rows(result_df, fetch_duckdb_rows(data_dir, sql))


def assert_rows(
    result: DataFrame | Iterable[tuple], expected_rows: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    result_rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (result_rows, expected_rows)
    )
    for left, right in zip(actual, expected, strict=False):
        assert _values_match(left, right), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"surplus: {actual[len(expected) :][:3]}, missing: {expected[len(actual) :][:3]}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
