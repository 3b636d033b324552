"""Replace a table via a staging table so that readers never see a partial write."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakesmelt import storage
from lakesmelt.functions.columns import literal, quoted
from lakesmelt.tables.names import TableName, get_schema_location

_STAGED_INFIX = "__staged_"
_VERSION_INFIX = "__version_"


def replace_table(df: DataFrame, table: TableName) -> None:
    """Replace the data and schema of ``table`` with ``df``, which may itself read from ``table``.

    The new version is first written in full to a staging table. Readers see the old version in the
    meantime, and a failed write leaves it intact.

    The catalog deletes the old version if it is a managed table. Unmanaged files, such as those from an
    earlier process, are never modified; each later version is written to its own sibling folder instead.
    """
    promote_table(df.sparkSession, stage_table(df, table), table)


def stage_table(
    df: DataFrame, table: TableName, partition_by: Sequence[str] = ()
) -> TableName:
    """Write the next version of ``table`` to a staging table and return the staging name for promotion."""
    spark = df.sparkSession
    staging_table = generate_staging_name(table)
    writer = df.write.format("parquet").partitionBy(list(partition_by))
    is_managed = (
        spark.catalog.tableExists(table.sql)
        and spark.catalog.getTable(table.sql).tableType == "MANAGED"
    )
    if not is_managed and storage.exists(
        spark, get_latest_version_folder(spark, table)
    ):
        writer = writer.option(
            "path",
            f"{get_schema_location(spark, table)}/{table.name.lower()}{_VERSION_INFIX}{time.time_ns()}",
        )
    writer.saveAsTable(staging_table.sql)
    return staging_table


def get_latest_version_folder(spark: SparkSession, table: TableName) -> str:
    """Return the table's latest complete version folder, or its default folder, regardless of its catalog entry."""
    schema_location = get_schema_location(spark, table)
    name = table.name.lower()
    version_folders = (
        f"{schema_location}/{version}"
        for version in reversed(
            storage.list_names(spark, schema_location, name + _VERSION_INFIX)
        )
    )
    return next(
        (
            folder
            for folder in version_folders
            if storage.exists(spark, f"{folder}/_SUCCESS")
        ),
        f"{schema_location}/{name}",
    )


def generate_staging_name(table: TableName) -> TableName:
    """Generate a staging name for a fully written next version of ``table``. Names sort chronologically."""
    return table.with_suffix(f"{_STAGED_INFIX}{time.time_ns()}")


def promote_table(
    spark: SparkSession, staging_table: TableName, table: TableName
) -> None:
    """Replace ``table`` with the fully written ``staging_table``."""
    spark.sql(f"DROP TABLE IF EXISTS {table.sql}")
    rename_table(spark, staging_table, table)


def rename_table(spark: SparkSession, table: TableName, new_name: TableName) -> None:
    """Rename a table within its schema."""
    spark.sql(
        f"ALTER TABLE {table.sql} RENAME TO {quoted(new_name.schema)}.{quoted(new_name.name)}"
    )


def recover_table(spark: SparkSession, table: TableName) -> bool:
    """Complete any interrupted promotion and return whether ``table`` exists.

    Incremental jobs that depend on a table's existing data call this so that they never mistake an
    interrupted replacement for a first run.
    """
    if spark.catalog.tableExists(table.sql):
        return True
    staging_tables_df = spark.sql(
        f"SHOW TABLES IN {table.schema_sql} LIKE {literal(f'{table.name}{_STAGED_INFIX}*')}"
    )
    latest_staging_name = max(
        (row.tableName for row in staging_tables_df.collect()), default=None
    )
    if latest_staging_name:
        promote_table(spark, replace(table, name=latest_staging_name), table)
    return latest_staging_name is not None


def refresh_tables(spark: SparkSession, *tables: TableName) -> None:
    """Refresh cached table metadata so that ``spark`` sees writes from other sessions, such as a streaming query's."""
    for table in tables:
        if spark.catalog.tableExists(table.sql):
            spark.catalog.refreshTable(table.sql)
