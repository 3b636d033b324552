"""Table names and catalog schemas for a dataset."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from lakesmelt.config import DEFAULT_CATALOG, LAYER_SUFFIXES
from lakesmelt.functions.columns import literal, quoted


@dataclass(frozen=True)
class TableName:
    """A three-part table name. Use ``str()`` for display and ``sql`` for the quoted Spark identifier."""

    catalog: str
    schema: str
    name: str

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.name}"

    @property
    def schema_sql(self) -> str:
        """The quoted name of the table's schema."""
        return f"{quoted(self.catalog)}.{quoted(self.schema)}"

    @property
    def sql(self) -> str:
        """The quoted name of the table."""
        return f"{self.schema_sql}.{quoted(self.name)}"

    def with_suffix(self, suffix: str) -> TableName:
        """Return a table name in the same schema with ``suffix`` appended."""
        return replace(self, name=self.name + suffix)


@dataclass(frozen=True)
class LayerTables:
    """The Bronze, Silver and Gold tables of one dataset."""

    bronze: TableName
    silver: TableName
    gold: TableName

    def __iter__(self) -> Iterator[TableName]:
        return iter((self.bronze, self.silver, self.gold))

    def create_schemas(self, spark: SparkSession, storage_root: str = "") -> None:
        """Create missing schemas under ``storage_root``, defaulting to the catalog's warehouse directory."""
        for table in self:
            if not spark.catalog.databaseExists(table.schema_sql):
                folder = f"{storage_root.rstrip('/')}/{table.schema}"
                location_clause = f"LOCATION {literal(folder)}" if storage_root else ""
                spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {table.schema_sql} {location_clause}"
                )


def layer_tables(
    spark: SparkSession, catalog: str, schema_prefix: str, table_name: str
) -> LayerTables:
    """Build a dataset's table names. The default catalog, unless configured, resolves to the session's current one."""
    if catalog == DEFAULT_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        catalog = spark.catalog.currentCatalog()
    names = {
        layer: TableName(
            catalog, schema_prefix + schema_suffix, table_name + table_suffix
        )
        for layer, (schema_suffix, table_suffix) in LAYER_SUFFIXES.items()
    }
    return LayerTables(**names)


def get_schema_location(spark: SparkSession, table: TableName) -> str:
    """Return the storage location of the schema that contains ``table``."""
    return spark.catalog.getDatabase(table.schema_sql).locationUri.rstrip("/")


def get_table_location(spark: SparkSession, table: TableName) -> str:
    """Return the storage location of a table registered in the catalog."""
    details = spark.sql(f"DESCRIBE EXTENDED {table.sql}").collect()
    return {row.col_name: row.data_type for row in details}["Location"]
