"""Read and write table properties: catalog metadata that is dropped along with its table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakesmelt.functions.columns import literal
from lakesmelt.tables.names import TableName


def read_properties(spark: SparkSession, table: TableName) -> dict[str, str]:
    """Return all properties of an existing table."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table.sql}").collect())


def set_properties(
    spark: SparkSession, table: TableName, properties: Mapping[str, str]
) -> None:
    """Add or update properties of an existing table."""
    spark.sql(f"ALTER TABLE {table.sql} SET {properties_sql(properties)}")


def properties_sql(properties: Mapping[str, str]) -> str:
    """Build the ``TBLPROPERTIES`` clause for a ``CREATE TABLE`` or ``ALTER TABLE`` statement."""
    return f"TBLPROPERTIES ({', '.join(f'{literal(key)} = {literal(value)}' for key, value in properties.items())})"
