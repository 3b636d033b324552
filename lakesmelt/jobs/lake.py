"""Input and output locations for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.config import DEFAULT_CATALOG
from lakesmelt.session import (
    new_scratch_folder,
    get_shared_folder,
    generate_unique_name,
)
from lakesmelt.tables import LayerTables, layer_tables

SCHEMA_PREFIX_SETTING = "spark.lakesmelt.schemaPrefix"
"""Spark config key for the output schema prefix. If unset, each job gets new schemas."""

REPORT_FOLDER_SETTING = "spark.lakesmelt.reportFolder"
"""Spark config key for the JSON report folder. Defaults to ``lakesmelt/reports`` in the shared folder."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a lake table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lake table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def report_folder(spark: SparkSession, report_name: str) -> str:
    """Return the default output folder for a report's versions."""
    return f"{spark.conf.get(REPORT_FOLDER_SETTING, None) or f'{get_shared_folder(spark)}/lakesmelt/reports'}/{report_name}"


def scratch_schemas(spark: SparkSession, label: str) -> dict[str, str]:
    """Return a unique ``schema_prefix`` and ``storage_root`` for scratch schemas in the shared folder."""
    return {
        "schema_prefix": generate_unique_name("job"),
        "storage_root": new_scratch_folder(spark, label),
    }


def prepare_output_layers(spark: SparkSession, table_name: str) -> LayerTables:
    """Resolve a dataset's output table names, and create their schemas if missing."""
    configured_prefix = spark.conf.get(SCHEMA_PREFIX_SETTING, None)
    target = (
        {"schema_prefix": configured_prefix, "storage_root": ""}
        if configured_prefix
        else scratch_schemas(spark, table_name)
    )
    tables = layer_tables(spark, DEFAULT_CATALOG, target["schema_prefix"], table_name)
    tables.create_schemas(spark, target["storage_root"])
    return tables
