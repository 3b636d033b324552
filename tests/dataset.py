"""Test harness for writing source files and reading the tables ingested from them."""

from __future__ import annotations

from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakesmelt import RunConfig, RunSummary, ingest, read_bronze, run_layers, tables_of
from lakesmelt.functions.columns import INTERNAL_COLUMNS, LINEAGE_COLUMNS
from lakesmelt.plans.run import IngestionResult, ProgressListener
from lakesmelt.session import generate_unique_name
from lakesmelt.tables import LayerTables


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point in a run."""


def crash_after(layer: str, n_writes: int = 1) -> ProgressListener:
    """Return a listener that raises ``SimulatedCrash`` immediately after ``n_writes`` writes to ``layer``."""
    written_layers = []

    def listener(written_layer: str, _name: str) -> None:
        written_layers.append(written_layer)
        if written_layers.count(layer) == n_writes:
            raise SimulatedCrash(layer)

    return listener


class Dataset:
    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.folder = root / "source"
        self.folder.mkdir(parents=True)
        self.path = str(self.folder)
        self.target = {
            "schema_prefix": generate_unique_name("test"),
            "storage_root": str(root / "tables"),
        }
        self.tables = tables_of(spark, self.config())

    def config(self, **overrides: Any) -> RunConfig:
        return RunConfig(**{"source_path": self.path, **self.target, **overrides})

    def empty_layers(self) -> LayerTables:
        self.tables.create_schemas(self.spark, self.target["storage_root"])
        return self.tables

    def land(self, name: str, content: str | bytes | pa.Table) -> Path:
        file_path = self.folder / name
        file_path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, pa.Table):
            pq.write_table(content, file_path)
        else:
            file_path.write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return file_path

    def ingest(self, **overrides: Any) -> IngestionResult:
        return ingest(self.spark, self.config(**overrides))

    def run(self, **overrides: Any) -> RunSummary:
        return run_layers(self.spark, self.config(**overrides))

    def load_once(self, **overrides: Any) -> DataFrame:
        """Run a single batch ingestion and return the source columns."""
        self.ingest(discovery_engine="plain_read", **overrides)
        return self.values()

    def values(self) -> DataFrame:
        """Read Bronze as it is passed to Silver, without the lineage and internal columns."""
        return read_bronze(self.spark, self.tables.bronze).drop(
            *LINEAGE_COLUMNS, *INTERNAL_COLUMNS
        )

    @property
    def bronze(self) -> DataFrame:
        return self.spark.table(self.tables.bronze.sql)

    @property
    def silver(self) -> DataFrame:
        return self.spark.table(self.tables.silver.sql)

    @property
    def gold(self) -> DataFrame:
        return self.spark.table(self.tables.gold.sql)
