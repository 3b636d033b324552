"""Bronze layer: all source records with lineage columns, under a schema that evolves with the source.

New columns and nested fields are added as they appear, but a stored type never changes, as that would
require rewriting all history. A value that doesn't fit its column's type is saved as text in the
``_rescued`` map, and the schema records the widened type. A value that fits but loses its formatting,
such as ``007``, keeps its original text in the ``_spelled`` map. ``cast_to_discovered_types`` restores
values from both maps, so Silver gets the same values regardless of how files were batched into loads.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakesmelt.functions.columns import (
    INGEST_RUN_ID,
    INGEST_TS,
    LOAD_ID,
    RESCUED_DATA,
    SOURCE_FILE,
    ORIGINAL_TEXT,
    literal,
    quoted,
)
from lakesmelt.functions.conversions import (
    to_text_sql,
    infer_common_schema,
    cast_sql,
    is_lossy_cast,
    replace_columns,
)
from lakesmelt.functions.types import (
    fields_by_name,
    fold_case,
    holds,
    is_nested,
    to_parquet_compatible,
    type_sql,
    with_new_fields,
)
from lakesmelt.runs import Run
from lakesmelt.sources.files import SourceRows, raw_text_column_name

_LINEAGE_FIELDS = (
    StructField(INGEST_TS, TimestampType()),
    StructField(INGEST_RUN_ID, StringType()),
    StructField(SOURCE_FILE, StringType()),
)
_STRING_MAP_TYPE = MapType(StringType(), StringType())


@dataclass(frozen=True)
class BronzeSchema:
    """The schema of a Bronze table's source columns.

    Attributes:
        stored: The column types in the table, fixed when each column was first seen.
        discovered: The narrowest types that fit all values loaded so far.
        text_columns: Which of the ``_rescued`` and ``_spelled`` map columns the table has.
    """

    stored: StructType = field(default_factory=StructType)
    discovered: StructType = field(default_factory=StructType)
    text_columns: tuple[str, ...] = ()

    @property
    def table_schema(self) -> StructType:
        """The table schema, excluding the partition column."""
        text_fields = (
            StructField(name, _STRING_MAP_TYPE) for name in self.text_columns
        )
        return StructType([*self.stored, *_LINEAGE_FIELDS, *text_fields])

    @property
    def drifted(self) -> StructType:
        """The discovered columns whose type differs from the stored type."""
        return StructType(
            [
                discovered
                for discovered, stored in zip(self.discovered, self.stored, strict=True)
                if discovered != stored
            ]
        )

    def after(
        self,
        load: SourceRows,
        type_overrides: Mapping[str, DataType],
        existing_df: DataFrame | None,
    ) -> BronzeSchema:
        """Return the evolved schema after appending a load to ``existing_df``. ``type_overrides`` replace inferred types."""

        def override_types(
            schema: StructType, types: Mapping[str, DataType]
        ) -> StructType:
            return StructType(
                [
                    StructField(col.name, types.get(col.name.lower(), col.dataType))
                    for col in schema
                ]
            )

        initial_schema = override_types(
            load.schema,
            {**dict.fromkeys(load.beyond_double, DoubleType()), **type_overrides},
        )
        inputs = [
            (existing_df, override_types(self.discovered, type_overrides)),
            (load.rows, override_types(load.schema, type_overrides)),
        ]
        evolved = BronzeSchema(
            with_new_fields(self.stored, to_parquet_compatible(initial_schema)),
            infer_common_schema(inputs),
        )
        required = {
            RESCUED_DATA: evolved.misfits(load),
            ORIGINAL_TEXT: evolved.respelled(load),
        }
        return replace(
            evolved,
            text_columns=tuple(
                name for name in required if required[name] or name in self.text_columns
            ),
        )

    def misfits(self, load: SourceRows) -> set[str]:
        """Return the lowercase names of the load's columns whose values may not fit the stored type."""
        stored = fields_by_name(self.stored)
        incoming = fields_by_name(load.schema)
        lossy_doubles = {
            name
            for name in load.beyond_double & incoming.keys()
            if stored[name].dataType == DoubleType()
        }
        return lossy_doubles | {
            name
            for name in incoming
            if not holds(stored[name].dataType, incoming[name].dataType)
        }

    def respelled(self, load: SourceRows) -> set[str]:
        """Return the lowercase names of the load's columns whose values may lose their formatting when stored."""
        stored = fields_by_name(self.stored)
        raw_fields = fields_by_name(load.rows.schema)
        return {
            name
            for name in fields_by_name(load.schema)
            if stored[name].dataType != StringType()
            and (
                raw_text_column_name(name) in raw_fields
                or fold_case(raw_fields[name].dataType) != stored[name].dataType
            )
        }


def parse_type_overrides(column_types: Mapping[str, str]) -> dict[str, DataType]:
    """Parse a run's ``column_types`` into type overrides for ``BronzeSchema.after``."""
    return {
        name.lower(): DataType.fromDDL(sql_type)
        for name, sql_type in column_types.items()
    }


def to_bronze(load: SourceRows, schema: BronzeSchema, run: Run) -> DataFrame:
    """Cast the load's columns to their stored types, adding lineage and any rescued values or original text."""
    stored = fields_by_name(schema.stored)
    raw_fields = fields_by_name(load.rows.schema)
    mismatched_columns = schema.misfits(load)
    reformatted_columns = schema.respelled(load)
    columns, rescued, original_text = [], {}, {}
    for name, load_field in fields_by_name(load.schema).items():
        value = quoted(load_field.name)
        source_type = raw_fields[name].dataType
        target = stored[name]
        text = load.text_of(name)
        if target.dataType == StringType():
            cast = text
        elif (
            source_type == StringType()
            and name not in mismatched_columns
            and not is_nested(target.dataType)
        ):
            # Type inference has already validated every value of a string column, so a plain cast is safe.
            cast = f"CAST({value} AS {type_sql(target.dataType)})"
        else:
            cast = cast_sql(value, source_type, target.dataType)
        columns.append(f"{cast} AS {quoted(target.name)}")
        if name in mismatched_columns:
            rescued[target.name] = (
                is_lossy_cast(value, source_type, target.dataType),
                text,
            )
        if name in reformatted_columns:
            original_text[target.name] = (
                f"{to_text_sql(cast, target.dataType)} != {text}",
                text,
            )
    text_maps = [
        f"{_conditional_map_sql(entries)} AS {name}"
        for name, entries in ((RESCUED_DATA, rescued), (ORIGINAL_TEXT, original_text))
        if entries
    ]
    lineage = [
        f"TIMESTAMP '{run.started_at.isoformat()}' AS {INGEST_TS}",
        f"{literal(run.id)} AS {INGEST_RUN_ID}",
    ]
    return load.rows.selectExpr(*columns, *text_maps, *lineage, SOURCE_FILE)


def cast_to_discovered_types(bronze: DataFrame, schema: BronzeSchema) -> DataFrame:
    """Cast drifted columns to their discovered types, using the source text where saved. Supports streaming."""
    casts = {}
    for stored, discovered in zip(
        schema.stored, to_parquet_compatible(schema.discovered), strict=True
    ):
        if stored.dataType != discovered.dataType:
            text_lookups = ", ".join(
                [
                    *(
                        f"{column}[{literal(stored.name)}]"
                        for column in schema.text_columns
                    ),
                    "string(NULL)",
                ]
            )
            from_text = cast_sql(
                f"coalesce({text_lookups})", StringType(), discovered.dataType
            )
            from_stored = cast_sql(
                quoted(stored.name), stored.dataType, discovered.dataType
            )
            casts[stored.name] = f"coalesce({from_text}, {from_stored})"
    return replace_columns(bronze, casts).drop(LOAD_ID, ORIGINAL_TEXT)


def _conditional_map_sql(conditional_entries: Mapping[str, tuple[str, str]]) -> str:
    """Build SQL for a name-to-text map of the entries whose condition is true, or null if there are none."""
    entries = ", ".join(
        f"IF({condition}, named_struct('key', {literal(name)}, 'value', {text}), NULL)"
        for name, (condition, text) in conditional_entries.items()
    )
    any_condition = " OR ".join(
        condition for condition, _ in conditional_entries.values()
    )
    return (
        f"IF({any_condition}, map_from_entries(array_compact(array({entries}))), NULL)"
    )
