"""End-to-end pipeline from a source folder to the Bronze, Silver and Gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakesmelt.config import RunConfig
from lakesmelt.functions.columns import (
    LINEAGE_COLUMNS,
    business_columns,
    has_source_columns,
)
from lakesmelt.operators.gold import Mart, numeric_summary
from lakesmelt.operators.silver import to_silver
from lakesmelt.plans.catch_up import update_silver_incrementally
from lakesmelt.plans.ingest import read_saved_detection, select_engine, load_bronze
from lakesmelt.runs import AuditTrail, Run
from lakesmelt.session import disable_variable_substitution
from lakesmelt.sources import Source, open_source
from lakesmelt.sources.folder import list_folder
from lakesmelt.tables.bronze import get_discovered_schema, read_bronze
from lakesmelt.tables.names import LayerTables, layer_tables, get_schema_location
from lakesmelt.tables.publish import SilverCounts, publish_gold, publish_silver

ProgressListener = Callable[[str, str], None]
"""Callback invoked after each write with the layer and the Bronze load ID or table name.

An exception raised by the listener aborts the run. It is safe to rerun.
"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Result of Bronze ingestion. ``schema`` holds the written table's source and lineage columns."""

    run: Run
    source: Source
    tables: LayerTables
    schema: StructType
    audit: AuditTrail
    files_missing: int


@dataclass(frozen=True)
class RunSummary:
    """Summary of a completed run.

    ``discovered_columns`` are Bronze's source and lineage columns. ``files_left_out`` counts files skipped
    for not matching the resolved format. ``files_missing`` counts files listed by a Delta log or an
    interrupted run that no longer existed. ``flagged_rows`` is ``None`` if there are no primary keys.
    """

    run_id: str
    source_path: str
    resolved_format: str
    discovery_engine: str
    bronze_table: str
    silver_table: str
    gold_table: str
    discovered_columns: list[str]
    files_left_out: int
    files_missing: int
    silver_rows: int
    flagged_rows: int | None

    @property
    def source_columns(self) -> list[str]:
        """The discovered columns, excluding lineage columns."""
        return [name for name in self.discovered_columns if name not in LINEAGE_COLUMNS]


def log_progress(layer: str, written: str) -> None:
    """Log a completed write. This is the default ``ProgressListener``."""
    _log.info("%s: wrote %s", layer, written)


def run_layers(
    spark: SparkSession,
    config: RunConfig,
    *,
    mart: Mart | None = None,
    started_at: datetime | None = None,
    on_progress: ProgressListener = log_progress,
    listing: DataFrame | None = None,
) -> RunSummary:
    """Load the source into Bronze, rebuild Silver from all of Bronze, then rebuild Gold from Silver.

    ``mart`` overrides the generic Gold summary. The parameters and run summary are saved as JSON
    in the dataset's audit trail; a failed run raises without saving a summary.
    """
    ingestion = ingest(
        spark, config, started_at=started_at, on_progress=on_progress, listing=listing
    )
    tables = ingestion.tables

    with disable_variable_substitution(spark):
        counts = _update_silver(spark, ingestion, config)
        on_progress("silver", str(tables.silver))
        publish_gold(
            spark.table(tables.silver.sql),
            tables.gold,
            ingestion.run,
            mart or build_generic_mart(config),
        )
        on_progress("gold", str(tables.gold))

    summary = RunSummary(
        run_id=ingestion.run.id,
        source_path=config.source_path,
        resolved_format=ingestion.source.format,
        discovery_engine=select_engine(ingestion.source, config),
        bronze_table=str(tables.bronze),
        silver_table=str(tables.silver),
        gold_table=str(tables.gold),
        discovered_columns=ingestion.schema.names,
        files_left_out=ingestion.source.files_left_out,
        files_missing=ingestion.files_missing,
        silver_rows=counts.rows,
        flagged_rows=counts.flagged_rows,
    )
    ingestion.audit.save(summary.run_id, "summary", asdict(summary))
    return summary


def ingest(
    spark: SparkSession,
    config: RunConfig,
    *,
    started_at: datetime | None = None,
    on_progress: ProgressListener = log_progress,
    listing: DataFrame | None = None,
) -> IngestionResult:
    """Run only the ingestion step: resolve the format, create the schemas and load Bronze.

    Pass a fresh ``list_folder`` result as ``listing`` to avoid listing the source again.
    """
    listing = listing or list_folder(spark, config.source_path)
    tables = tables_of(spark, config)
    tables.create_schemas(spark, config.storage_root)
    saved_detection = read_saved_detection(spark, tables.bronze, config)
    source = open_source(
        spark,
        config.source_path,
        config.source_format,
        detected_earlier=saved_detection,
        listing=listing,
    )
    audit = get_audit_trail(spark, tables)
    run = audit.begin(asdict(config), started_at)
    with disable_variable_substitution(spark):
        files_missing = load_bronze(
            spark, source, tables.bronze, config, run, partial(on_progress, "bronze")
        )
    schema = get_discovered_schema(spark, tables.bronze)
    audit.save(run.id, "schema", schema.jsonValue())
    return IngestionResult(run, source, tables, schema, audit, files_missing)


def tables_of(spark: SparkSession, config: RunConfig) -> LayerTables:
    """Return the Bronze, Silver and Gold table names for ``config``."""
    return layer_tables(spark, config.catalog, config.schema_prefix, config.table_name)


def get_audit_trail(spark: SparkSession, tables: LayerTables) -> AuditTrail:
    """Return the dataset's audit trail, stored in ``_runs`` next to its Bronze table."""
    return AuditTrail(
        spark,
        f"{get_schema_location(spark, tables.bronze)}/_runs/{tables.bronze.name.lower()}",
    )


def silver_rows(bronze_df: DataFrame, config: RunConfig) -> DataFrame:
    """Transform Bronze rows to Silver using ``config``. Key columns are null until a readable record is ingested."""
    if not has_source_columns(bronze_df.schema):
        missing_keys = [
            key for key in config.primary_keys if key not in bronze_df.columns
        ]
        bronze_df = bronze_df.withColumns(
            dict.fromkeys(missing_keys, lit(None).cast("string"))
        )
    return to_silver(
        bronze_df,
        config.primary_keys,
        keep_incomplete_keys=config.keep_incomplete_keys,
        drop_null_columns=config.drop_null_columns,
        rank_by_name=True,
    )


def build_generic_mart(config: RunConfig) -> Mart:
    """Return the generic Gold summary mart for ``config``."""
    return partial(numeric_summary, all_numeric_types=config.all_numeric_types)


def _update_silver(
    spark: SparkSession, ingestion: IngestionResult, config: RunConfig
) -> SilverCounts:
    tables = ingestion.tables
    if config.merge_silver and business_columns(ingestion.schema):
        return update_silver_incrementally(
            spark, tables, config.primary_keys, ingestion.audit, ingestion.run
        )
    return publish_silver(
        silver_rows(read_bronze(spark, tables.bronze), config), tables.silver
    )
