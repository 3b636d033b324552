"""Manage Bronze tables, which have one partition per load and a schema that evolves with the source.

Appends never modify existing rows, and retrying a load overwrites only its own partition. Schema versions
and completed loads are also recorded alongside the data, so the table can be re-registered in a catalog
that lacks it, such as that of a new process.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lakesmelt import storage
from lakesmelt.errors import SchemaError
from lakesmelt.functions.columns import (
    INTERNAL_COLUMNS,
    LINEAGE_COLUMNS,
    LOAD_ID,
    RESCUED_DATA,
    ORIGINAL_TEXT,
    literal,
)
from lakesmelt.functions.conversions import conform_to_schema
from lakesmelt.functions.types import schema_to_ddl, fields_by_name
from lakesmelt.operators.bronze import BronzeSchema, cast_to_discovered_types
from lakesmelt.session import generate_unique_name
from lakesmelt.tables.names import TableName, get_schema_location
from lakesmelt.tables.partitions import add_partitions, list_partitions
from lakesmelt.tables.properties import properties_sql, read_properties, set_properties
from lakesmelt.tables.replace import (
    promote_table,
    recover_table,
    rename_table,
    generate_staging_name,
)

# Table properties: the data folder and the columns whose type has drifted from the stored type.
_FOLDER_PROPERTY = "lakesmelt.folder"
_DRIFT_PROPERTY = "lakesmelt.drifted"
# Metadata folders next to the data: schema versions and, per generation, a marker for each completed load.
_SCHEMAS_FOLDER = "_schemas"
_LOADS_FOLDER = "_loads"


class BronzeTable:
    """Appends loads to a Bronze table and evolves its schema."""

    def __init__(
        self,
        spark: SparkSession,
        name: TableName,
        folder: str,
        schema: BronzeSchema | None,
        is_draft: bool = False,
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema or BronzeSchema()
        self._folder = folder
        self._in_catalog = schema is not None
        self._is_draft = is_draft

    @classmethod
    def open(cls, spark: SparkSession, name: TableName) -> BronzeTable:
        """Open the table ``name``, or initialize a new one if it does not exist."""
        if not restore_bronze(spark, name):
            return cls(spark, name, _new_generation_folder(spark, name), None)
        properties = read_properties(spark, name)
        if _FOLDER_PROPERTY not in properties:
            raise SchemaError(
                f"{name} exists, but is not a Bronze table that loads can be appended to"
            )
        return cls(
            spark,
            name,
            properties[_FOLDER_PROPERTY],
            _parse_bronze_schema(spark.table(name.sql).schema, properties),
        )

    @classmethod
    @contextmanager
    def replacing(cls, spark: SparkSession, name: TableName) -> Iterator[BronzeTable]:
        """Yield an empty draft table that replaces ``name`` if the ``with`` block succeeds.

        The replaced table's files remain in storage so that an accidental refresh can be rolled
        back. Deleting them is left to the storage retention policy.
        """
        draft = cls(
            spark,
            name.with_suffix(generate_unique_name("__refresh")),
            _new_generation_folder(spark, name),
            None,
            is_draft=True,
        )
        try:
            yield draft
            _save_schema(spark, draft._folder, draft.schema)
            _register_table(spark, name, draft._folder, draft.schema, draft.load_ids())
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {draft.name.sql}")

    @property
    def generation(self) -> str:
        """An ID that changes whenever the table is recreated, invalidating any record of processed files."""
        return self._folder.rpartition("/")[2]

    def load_ids(self) -> list[str]:
        """Return the IDs of the completed loads registered in the catalog."""
        return (
            [load_id for (load_id,) in list_partitions(self.spark, self.name)]
            if self._in_catalog
            else []
        )

    def read_all(self) -> DataFrame | None:
        """Return all rows cast to their discovered types, or ``None`` if the table does not exist yet."""
        return (
            cast_to_discovered_types(self.spark.table(self.name.sql), self.schema)
            if self._in_catalog
            else None
        )

    def read(self, load_ids: Collection[str]) -> DataFrame:
        """Read the given loads, cast to their discovered types. Partition pruning avoids listing other loads."""
        stored_df = self.spark.table(self.name.sql)
        return cast_to_discovered_types(
            stored_df.filter(stored_df[LOAD_ID].isin(*load_ids)), self.schema
        )

    def declare(self, schema: BronzeSchema) -> None:
        """Create or update the catalog entry to match ``schema`` without modifying data files."""
        if not self._is_draft and (schema != self.schema or not self._in_catalog):
            _save_schema(self.spark, self._folder, schema)
        if not self._in_catalog:
            _create_table(self.spark, self.name, self._folder, schema)
        elif schema.stored[: len(self.schema.stored)] != self.schema.stored:
            # The catalog cannot add a nested field in place.
            _register_table(
                self.spark, self.name, self._folder, schema, self.load_ids()
            )
        elif schema != self.schema:
            set_properties(
                self.spark, self.name, _build_properties(self._folder, schema)
            )
            new_columns = StructType(
                [
                    col
                    for col in schema.table_schema
                    if col.name not in self.schema.table_schema.names
                ]
            )
            if new_columns:
                self.spark.sql(
                    f"ALTER TABLE {self.name.sql} ADD COLUMNS ({schema_to_ddl(new_columns)})"
                )
        self.schema, self._in_catalog = schema, True

    def write(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` to the partition ``load_id``, overwriting any previous attempt."""
        target_schema = self.spark.table(self.name.sql).drop(LOAD_ID).schema
        self.spark.sql(
            f"INSERT OVERWRITE {self.name.sql} PARTITION ({LOAD_ID} = {literal(load_id)}) SELECT * FROM {{rows}}",
            rows=conform_to_schema(df, target_schema),
        )
        marker_path = f"{self._folder}/{_LOADS_FOLDER}/{load_id}"
        if not storage.exists(self.spark, marker_path):
            storage.write_json(self.spark, marker_path, {})


def restore_bronze(spark: SparkSession, name: TableName) -> bool:
    """Re-register the Bronze table from storage if its catalog entry is missing or stale; return whether it exists."""
    in_catalog = recover_table(spark, name)
    root = _get_table_root(spark, name)
    metadata = storage.VersionedDocument(spark, f"{root}/{_SCHEMAS_FOLDER}").latest()
    if metadata is None:
        return in_catalog
    folder = f"{root}/{metadata['generation']}"
    if not in_catalog or _is_catalog_stale(spark, name, folder):
        schemas = (
            StructType.fromJson(metadata[kind]) for kind in ("stored", "discovered")
        )
        load_ids = storage.list_names(spark, f"{folder}/{_LOADS_FOLDER}")
        _register_table(
            spark,
            name,
            folder,
            BronzeSchema(*schemas, tuple(metadata["text_columns"])),
            load_ids,
        )
    return True


def _is_catalog_stale(spark: SparkSession, name: TableName, folder: str) -> bool:
    """Return whether a process using another catalog has refreshed the table or appended loads to it."""
    registered_folder = read_properties(spark, name).get(_FOLDER_PROPERTY)
    if registered_folder != folder:
        return registered_folder is not None
    return storage.count_files(spark, f"{folder}/{_LOADS_FOLDER}") > len(
        list_partitions(spark, name)
    )


def bronze_schema(spark: SparkSession, name: TableName) -> BronzeSchema:
    """Return a Bronze table's stored and discovered schemas from the catalog."""
    return _parse_bronze_schema(
        spark.table(name.sql).schema, read_properties(spark, name)
    )


def read_bronze(spark: SparkSession, name: TableName) -> DataFrame:
    """Read a Bronze table, casting to its discovered types and restoring rescued values to their columns."""
    if not spark.catalog.tableExists(name.sql):
        restore_bronze(spark, name)
    return cast_to_discovered_types(spark.table(name.sql), bronze_schema(spark, name))


def get_discovered_schema(spark: SparkSession, name: TableName) -> StructType:
    """Return the schema of the written table's source and lineage columns; serialize it with ``.json()``."""
    return StructType(
        [
            column
            for column in spark.table(name.sql).schema
            if column.name not in INTERNAL_COLUMNS
        ]
    )


def _get_table_root(spark: SparkSession, name: TableName) -> str:
    return f"{get_schema_location(spark, name)}/{name.name.lower()}"


def _new_generation_folder(spark: SparkSession, name: TableName) -> str:
    return f"{_get_table_root(spark, name)}/{generate_unique_name('generation')}"


def _save_schema(spark: SparkSession, folder: str, schema: BronzeSchema) -> None:
    root, _, generation = folder.rpartition("/")
    schemas = {
        "stored": schema.stored.jsonValue(),
        "discovered": schema.discovered.jsonValue(),
    }
    versions = storage.VersionedDocument(spark, f"{root}/{_SCHEMAS_FOLDER}")
    versions.add(
        {"generation": generation, **schemas, "text_columns": schema.text_columns}
    )


def _register_table(
    spark: SparkSession,
    name: TableName,
    folder: str,
    schema: BronzeSchema,
    load_ids: list[str],
) -> None:
    """Create or replace ``name`` in the catalog with a table over the given loads."""
    temp_table = name.with_suffix(generate_unique_name("__building"))
    staging_table = generate_staging_name(name)
    _create_table(spark, temp_table, folder, schema)
    add_partitions(spark, temp_table, [LOAD_ID], [(load_id,) for load_id in load_ids])
    rename_table(spark, temp_table, staging_table)
    promote_table(spark, staging_table, name)


def _create_table(
    spark: SparkSession, name: TableName, folder: str, schema: BronzeSchema
) -> None:
    spark.sql(
        f"CREATE TABLE {name.sql} ({schema_to_ddl(schema.table_schema)}, {LOAD_ID} string) USING parquet"
        f" PARTITIONED BY ({LOAD_ID}) LOCATION {literal(folder)} {properties_sql(_build_properties(folder, schema))}"
    )


def _build_properties(folder: str, schema: BronzeSchema) -> dict[str, str]:
    return {_FOLDER_PROPERTY: folder, _DRIFT_PROPERTY: schema.drifted.json()}


def _parse_bronze_schema(
    table_schema: StructType, properties: Mapping[str, str]
) -> BronzeSchema:
    metadata_columns = (*LINEAGE_COLUMNS, LOAD_ID, RESCUED_DATA, ORIGINAL_TEXT)
    stored_schema = StructType(
        [
            StructField(column.name, column.dataType)
            for column in table_schema
            if column.name not in metadata_columns
        ]
    )
    drifted_fields = fields_by_name(
        StructType.fromJson(
            json.loads(properties.get(_DRIFT_PROPERTY, StructType().json()))
        )
    )
    discovered_schema = StructType(
        [drifted_fields.get(column.name.lower(), column) for column in stored_schema]
    )
    return BronzeSchema(
        stored_schema,
        discovered_schema,
        tuple(sorted({RESCUED_DATA, ORIGINAL_TEXT}.intersection(table_schema.names))),
    )
