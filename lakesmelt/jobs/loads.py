"""End-to-end Bronze, Silver and Gold runs that read directly from the lake's Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.config import KeyList, RunConfig
from lakesmelt.jobs.lake import scratch_schemas, table_path
from lakesmelt.operators.gold import get_summarised_columns, unpivot_summary
from lakesmelt.plans.many import run_many
from lakesmelt.plans.run import run_layers
from lakesmelt.session import create_report_df

SALES_KEYS = {
    "lineitem": "l_orderkey,l_linenumber",
    "orders": "o_orderkey",
    "events": "event_id",
    "customer": "",
}


def plant_sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide, sparse plant samples without an explicit schema, and return the unpivoted Gold summary."""
    (config,) = _build_run_configs(spark, data_dir, {"plant_samples": ()})
    return unpivot_summary(spark.table(run_layers(spark, config).gold_table))


def sales_datasets(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Run the pipeline for the four sales datasets concurrently, and return their row and column counts.

    Repeated ``runs`` are incremental: each ingests only the files that arrived since the previous run.
    """
    configs = _build_run_configs(spark, data_dir, SALES_KEYS)
    for _ in range(runs):
        summaries = run_many(spark, configs)
    metrics = [
        (
            config.table_name,
            spark.table(summary.bronze_table).count(),
            summary.silver_rows,
            summary.flagged_rows,
            len(get_summarised_columns(spark.table(summary.gold_table))),
        )
        for config, summary in zip(configs, summaries, strict=True)
    ]
    schema = "table_name string, bronze_rows bigint, silver_rows bigint, flagged_rows bigint, summarised_columns int"
    return create_report_df(spark, metrics, schema)


def _build_run_configs(
    spark: SparkSession, data_dir: str, keys: Mapping[str, KeyList]
) -> list[RunConfig]:
    """Build one run config per table, with shared layer schemas and separate checkpoints."""
    schemas = scratch_schemas(spark, "loads")
    return [
        RunConfig(
            table_path(data_dir, name),
            source_format="parquet",
            table_name=name,
            primary_keys=primary_keys,
            checkpoint_root=f"{schemas['storage_root']}/checkpoints/{name}",
            **schemas,
        )
        for name, primary_keys in keys.items()
    ]
