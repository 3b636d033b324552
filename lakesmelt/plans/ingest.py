"""Bronze ingestion with the batch or streaming engine. Both append to the same table in the same way."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lakesmelt import storage
from lakesmelt.config import (
    BATCH_ENGINE,
    FULL_REFRESH,
    WRITE_CHECKPOINT_FOLDER,
    SCHEMA_LOCATION_FOLDER,
    RunConfig,
)
from lakesmelt.errors import SchemaError
from lakesmelt.functions.columns import (
    RESCUED_DATA,
    SOURCE_FILE,
    business_columns,
    resolve_keys,
)
from lakesmelt.functions.types import common_type
from lakesmelt.operators.bronze import BronzeSchema, parse_type_overrides, to_bronze
from lakesmelt.runs import Run
from lakesmelt.session import use_default_settings, generate_unique_name
from lakesmelt.sources import Source, read_source
from lakesmelt.sources.folder import FormatDetection
from lakesmelt.streaming.new_files import for_each_new_batch
from lakesmelt.tables import TableName
from lakesmelt.tables.bronze import BronzeTable

# By default a task reads at most 32 files, so small source files would produce small Bronze files. With more files
# per task, the header aggregation needs a higher fallback threshold, or Spark would sort all their lines.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": 16 * 1024,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 10_000,
}
_FORMAT_FILE = "format.json"


class Load(NamedTuple):
    """Bronze rows that are ready to be written."""

    rows: DataFrame
    schema: BronzeSchema
    files_missing: int


def select_engine(source: Source, config: RunConfig) -> str:
    """Return the engine for ``source``. Delta tables can also remove files, so they are always read in full."""
    return BATCH_ENGINE if source.format == "delta" else config.discovery_engine


def read_saved_detection(
    spark: SparkSession, table: TableName, config: RunConfig
) -> FormatDetection | None:
    """Return the original format of the stream being resumed, if any, so an unexpected file cannot change it."""
    if config.discovery_engine == BATCH_ENGINE or config.write_mode == FULL_REFRESH:
        return None
    if not storage.exists(spark, f"{config.state_root}/{WRITE_CHECKPOINT_FOLDER}"):
        return None
    format_path = (
        f"{_get_checkpoint_path(BronzeTable.open(spark, table), config)}/{_FORMAT_FILE}"
    )
    return (
        FormatDetection(**storage.read_json(spark, format_path))
        if storage.exists(spark, format_path)
        else None
    )


def load_bronze(
    spark: SparkSession,
    source: Source,
    table: TableName,
    config: RunConfig,
    run: Run,
    on_load: Callable[[str], None],
) -> int:
    """Ingest ``source`` into ``table`` and return the number of source files missing at read time.

    ``on_load`` is called with each load ID after it is written. A full refresh writes a new table with
    a new checkpoint, and replaces the old table only on completion.
    """
    load_files = (
        _load_all_files
        if select_engine(source, config) == BATCH_ENGINE
        else _load_new_files
    )
    is_full_refresh = config.write_mode == FULL_REFRESH
    target = (
        BronzeTable.replacing(spark, table)
        if is_full_refresh
        else nullcontext(BronzeTable.open(spark, table))
    )
    with target as bronze, use_default_settings(spark, _SMALL_FILE_SETTINGS):
        files_missing = load_files(bronze, source, config, run, on_load)
        # Create the table even if the source has no files.
        bronze.declare(bronze.schema)
    return files_missing


def read_load(
    spark: SparkSession,
    source: Source,
    config: RunConfig,
    run: Run,
    bronze: BronzeTable | None,
) -> Load:
    """Read ``source`` as Bronze rows, with the schema required to write them to ``bronze`` or a new table."""
    current_schema, existing_df = (
        (bronze.schema, bronze.read_all()) if bronze else (BronzeSchema(), None)
    )
    type_overrides = parse_type_overrides(config.column_types)
    known_schema = common_type(
        current_schema.discovered,
        StructType([StructField(*override) for override in type_overrides.items()]),
    )
    source_rows = read_source(spark, source, known_schema)
    evolved_schema = current_schema.after(source_rows, type_overrides, existing_df)
    bronze_df = to_bronze(source_rows, evolved_schema, run)
    if config.fail_on_unfit_values and RESCUED_DATA in bronze_df.columns:
        rescued_row = bronze_df.select(SOURCE_FILE, RESCUED_DATA).dropna().first()
        if rescued_row:
            raise SchemaError(
                f"{rescued_row[SOURCE_FILE]} has values that don't fit the type of {', '.join(rescued_row[RESCUED_DATA])}"
            )
    return Load(bronze_df, evolved_schema, source_rows.files_missing)


def _load_all_files(
    bronze: BronzeTable,
    source: Source,
    config: RunConfig,
    run: Run,
    on_load: Callable[[str], None],
) -> int:
    load = read_load(bronze.spark, source, config, run, bronze)
    if business_columns(load.schema.stored):
        # Validate keys first: a typo would otherwise fail only in Silver, and the rerun would append everything again.
        resolve_keys(load.schema.table_schema, config.primary_keys)
    load_id = generate_unique_name(f"batch_{run.id}")
    bronze.declare(load.schema)
    bronze.write(load.rows, load_id)
    on_load(load_id)
    return load.files_missing


def _load_new_files(
    bronze: BronzeTable,
    source: Source,
    config: RunConfig,
    run: Run,
    on_load: Callable[[str], None],
) -> int:
    spark = bronze.spark
    checkpoint_path = _get_checkpoint_path(bronze, config)

    def load_batch(batch_source: Source, batch_name: str) -> None:
        load_id = f"stream_{batch_name}"
        load = read_load(spark, batch_source, config, run, bronze)
        if not storage.exists(spark, f"{checkpoint_path}/{_FORMAT_FILE}"):
            storage.write_json(
                spark,
                f"{checkpoint_path}/{_FORMAT_FILE}",
                asdict(FormatDetection.of(source)),
            )
        if load.schema.discovered != bronze.schema.discovered:
            schema_path = f"{config.state_root}/{SCHEMA_LOCATION_FOLDER}/{bronze.generation}/{generate_unique_name(run.id)}.json"
            storage.write_json(spark, schema_path, load.schema.discovered.jsonValue())
        bronze.declare(load.schema)
        bronze.write(load.rows, load_id)
        on_load(load_id)

    return for_each_new_batch(
        spark, source, checkpoint_path, config.max_files_per_batch, load_batch
    )


def _get_checkpoint_path(bronze: BronzeTable, config: RunConfig) -> str:
    """Return the checkpoint path for the table's current generation.

    With one checkpoint per generation, datasets that share a state root never skip each other's files,
    and a fully refreshed table reprocesses all files.
    """
    return f"{config.state_root}/{WRITE_CHECKPOINT_FOLDER}/{bronze.generation}"
