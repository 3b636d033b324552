"""Metadata column names and helpers for selecting and quoting columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DataType, StructType

from lakesmelt.config import KeyList, parse_keys
from lakesmelt.errors import SchemaError

# Bronze lineage columns, the Silver key completeness flag and the Gold run id.
INGEST_TS = "_ingest_ts"
INGEST_RUN_ID = "_ingest_run_id"
SOURCE_FILE = "_source_file"
KEY_COMPLETE = "_dq_pk_complete"
RUN_ID = "_run_id"
LINEAGE_COLUMNS = (INGEST_TS, INGEST_RUN_ID, SOURCE_FILE)

# Internal Bronze columns: the partition key, values that failed to cast, the source text of values that
# format differently after casting, and malformed records.
LOAD_ID = "_load_id"
RESCUED_DATA = "_rescued"
ORIGINAL_TEXT = "_spelled"
CORRUPT_RECORD = "_corrupt_record"
INTERNAL_COLUMNS = (LOAD_ID, RESCUED_DATA, ORIGINAL_TEXT, CORRUPT_RECORD)

# Incremental table columns: the partition keys, each row's hash, and the merge that inserted the row.
MERGE = "_merge"
SLICE = "_slice"
DIGEST = "_digest"
ARRIVAL = "_arrival"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def business_columns(schema: StructType, *types: type[DataType]) -> list[str]:
    """Return the column names that don't start with ``_``, optionally filtered by data type."""
    allowed_types = types or DataType
    return [
        field.name
        for field in schema
        if field.name[:1] != "_" and isinstance(field.dataType, allowed_types)
    ]


def has_source_columns(schema: StructType) -> bool:
    """Return whether the schema has source columns. False until the first valid record is ingested."""
    return any(
        name not in (*LINEAGE_COLUMNS, *INTERNAL_COLUMNS) for name in schema.names
    )


def resolve_keys(schema: StructType, keys: KeyList) -> list[str]:
    """Resolve keys to the schema's column names case-insensitively, removing duplicates."""
    name_lookup = {name.lower(): name for name in schema.names}
    requested_keys = parse_keys(keys)
    unknown_keys = [key for key in requested_keys if key.lower() not in name_lookup]
    if unknown_keys:
        raise SchemaError(
            f"unknown key column {', '.join(unknown_keys)}; the columns are {', '.join(schema.names)}"
        )
    return list(dict.fromkeys(name_lookup[key.lower()] for key in requested_keys))


def all_not_null_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all columns are non-null. It never evaluates to null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"
