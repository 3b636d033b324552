"""Manage table partitions in the catalog. A partition is represented as a tuple of string values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

from pyspark.sql import SparkSession

from lakesmelt.functions.columns import literal
from lakesmelt.tables.names import TableName

Partition = tuple[str, ...]

_PARTITIONS_PER_STATEMENT = 500


def list_partitions(spark: SparkSession, table: TableName) -> list[Partition]:
    """List the table's partitions registered in the catalog."""
    partition_rows = spark.sql(f"SHOW PARTITIONS {table.sql}").collect()
    return [
        tuple(segment.partition("=")[2] for segment in path.split("/"))
        for (path,) in partition_rows
    ]


def add_partitions(
    spark: SparkSession,
    table: TableName,
    columns: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Register partitions whose files are already in the table's folder."""
    for clauses in _batch_partition_clauses(columns, partitions):
        spark.sql(f"ALTER TABLE {table.sql} ADD IF NOT EXISTS {' '.join(clauses)}")


def drop_partitions(
    spark: SparkSession,
    table: TableName,
    columns: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Drop the given partitions from the table if they exist."""
    for clauses in _batch_partition_clauses(columns, partitions):
        spark.sql(f"ALTER TABLE {table.sql} DROP IF EXISTS {', '.join(clauses)}")


def relocate_partition(
    spark: SparkSession,
    table: TableName,
    columns: Sequence[str],
    partition: Partition,
    folder: str,
) -> None:
    """Update a partition's location in the catalog."""
    ((clause,),) = _batch_partition_clauses(columns, [partition])
    spark.sql(f"ALTER TABLE {table.sql} {clause} SET LOCATION {literal(folder)}")


def _batch_partition_clauses(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> Iterator[tuple[str, ...]]:
    def build_clause(partition: Partition) -> str:
        partition_spec = ", ".join(
            f"{column} = {literal(value)}"
            for column, value in zip(columns, partition, strict=True)
        )
        return f"PARTITION ({partition_spec})"

    return batched(map(build_clause, partitions), _PARTITIONS_PER_STATEMENT)
