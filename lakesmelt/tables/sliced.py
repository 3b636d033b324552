"""A partitioned table that supports incremental, partition-level updates.

Each merge writes its rows to new partitions, one per task, then drops the superseded partitions.
A manifest of the active partitions is committed to the table's folder between the two steps. This allows an
interrupted merge to be rolled back or completed, and a table missing from the catalog to be re-registered.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from lakesmelt import storage
from lakesmelt.functions.columns import MERGE, SLICE, literal, quoted
from lakesmelt.functions.types import schema_to_ddl
from lakesmelt.session import generate_unique_name
from lakesmelt.tables.names import TableName, get_table_location
from lakesmelt.tables.partitions import (
    Partition,
    add_partitions,
    drop_partitions,
    list_partitions,
    relocate_partition,
)
from lakesmelt.tables.replace import (
    promote_table,
    recover_table,
    stage_table,
    get_latest_version_folder,
)

_PARTITION_COLUMNS = (MERGE, SLICE)
_MERGES_FOLDER = "_merges"

# Every N merges, compact the small partitions written by those merges; likewise for each power of N.
COMPACTION_FAN_IN = 16
SMALL_PARTITION_BYTES = 32 * 1024**2


@dataclass
class PartitionedTable:
    """A table partitioned by ``_merge`` and ``_slice``, as of its ``last_merge``.

    A full overwrite assigns a new ``origin`` and resets the merge counter to 0.
    """

    spark: SparkSession
    name: TableName
    folder: str
    origin: str
    last_merge: int
    partitions: set[Partition]

    @classmethod
    def create(cls, rows: DataFrame, name: TableName) -> PartitionedTable:
        """Create or replace table ``name`` with ``rows``, which may be read from that same table."""
        spark = rows.sparkSession
        staged = stage_table(
            _with_merge_partition_columns(rows, 0), name, _PARTITION_COLUMNS
        )
        partitions = set(list_partitions(spark, staged))
        cls(
            spark,
            staged,
            get_table_location(spark, staged),
            generate_unique_name("table"),
            0,
            partitions,
        )._save()
        promote_table(spark, staged, name)
        return cls.open(spark, name)

    @classmethod
    def open(cls, spark: SparkSession, name: TableName) -> PartitionedTable | None:
        """Load the table at its last committed merge and sync the catalog. Return ``None`` if no manifest exists."""
        in_catalog = recover_table(spark, name)
        folder = (
            get_table_location(spark, name)
            if in_catalog
            else get_latest_version_folder(spark, name)
        )
        manifest = storage.VersionedDocument(
            spark, f"{folder}/{_MERGES_FOLDER}"
        ).latest()
        if manifest is None:
            return None
        if not in_catalog:
            spark.sql(
                f"CREATE TABLE {name.sql} ({schema_to_ddl(StructType.fromJson(manifest['schema']))}) USING parquet"
                f" PARTITIONED BY ({MERGE}, {SLICE}) LOCATION {literal(folder)}"
            )
        committed = set(map(tuple, manifest["partitions"]))
        registered = set(list_partitions(spark, name))
        add_partitions(spark, name, _PARTITION_COLUMNS, committed - registered)
        drop_partitions(spark, name, _PARTITION_COLUMNS, registered - committed)
        table = cls(
            spark, name, folder, manifest["origin"], manifest["merge"], committed
        )
        if in_catalog and manifest["folder"] != folder:
            table._follow_folder()
        return table

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, including the partition columns."""
        df = self.spark.table(self.name.sql)
        return df if partitions is None else df.filter(self.holds(partitions))

    @staticmethod
    def holds(partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in any of ``partitions``."""
        in_list = ", ".join(literal("/".join(partition)) for partition in partitions)
        return expr(
            f"concat_ws('/', string({MERGE}), string({SLICE})) IN ({in_list})"
            if partitions
            else "false"
        )

    def next_merge(self) -> int:
        """Return the next merge ID, skipping any for which an interrupted merge left orphaned files."""
        candidates = itertools.count(self.last_merge + 1)
        return next(
            n
            for n in candidates
            if not storage.exists(self.spark, f"{self.folder}/{MERGE}={n}")
        )

    def merge(self, rows: DataFrame, superseded: Collection[Partition] = ()) -> None:
        """Replace the ``superseded`` partitions with ``rows``, which must have the table's columns."""
        merge_id = self.next_merge()
        retained = self.partitions - set(superseded)
        rows = rows.select(*map(quoted, self.read().drop(*_PARTITION_COLUMNS).columns))
        if to_compact := self._due_for_compaction(retained, merge_id):
            rows = rows.union(self.read(to_compact).drop(*_PARTITION_COLUMNS)).hint(
                "rebalance"
            )
        _with_merge_partition_columns(rows, merge_id).write.insertInto(self.name.sql)

        registered = set(list_partitions(self.spark, self.name))
        self.last_merge, self.partitions = merge_id, (retained - to_compact) | (
            registered - self.partitions
        )
        self._save()
        drop_partitions(
            self.spark, self.name, _PARTITION_COLUMNS, registered - self.partitions
        )

    def _due_for_compaction(
        self, partitions: set[Partition], merge_id: int
    ) -> set[Partition]:
        lookback = 1
        while merge_id % (lookback * COMPACTION_FAN_IN) == 0:
            lookback *= COMPACTION_FAN_IN
        recent = (
            partition
            for partition in partitions
            if int(partition[0]) > merge_id - lookback
        )
        return {
            p
            for p in recent
            if storage.count_bytes(self.spark, self._folder_of(p))
            < SMALL_PARTITION_BYTES
        }

    def _folder_of(self, partition: Partition) -> str:
        return f"{self.folder}/{MERGE}={partition[0]}/{SLICE}={partition[1]}"

    def _follow_folder(self) -> None:
        """Update partition locations: a table rename moves the folder, but Spark's built-in catalog keeps old paths."""
        for partition in self.partitions:
            relocate_partition(
                self.spark,
                self.name,
                _PARTITION_COLUMNS,
                partition,
                self._folder_of(partition),
            )
        self._save()

    def _save(self) -> None:
        metadata = {
            "schema": self.read().schema.jsonValue(),
            "partitions": sorted(self.partitions),
        }
        manifests = storage.VersionedDocument(
            self.spark, f"{self.folder}/{_MERGES_FOLDER}"
        )
        manifests.add(
            {
                "folder": self.folder,
                "origin": self.origin,
                "merge": self.last_merge,
                **metadata,
            }
        )


def _with_merge_partition_columns(rows: DataFrame, merge: int) -> DataFrame:
    return rows.withColumns(
        {MERGE: lit(merge).cast("bigint"), SLICE: spark_partition_id()}
    )
