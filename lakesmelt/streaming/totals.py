"""Update per-folder totals as files arrive, so discovery does not need to list them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakesmelt.operators.inventory import aggregate_by_extension
from lakesmelt.session import checkpoint_dataframe, use_default_settings
from lakesmelt.streaming.queries import process_available_batches
from lakesmelt.tables import TableName
from lakesmelt.tables.merge import upsert
from lakesmelt.tables.replace import refresh_tables

# The aggregation state never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def maintain_folder_totals(
    inventory_df: DataFrame, table: TableName, checkpoint: str
) -> None:
    """Maintain file and byte counts per folder and extension from a stream of inventory rows.

    The state and the table hold one row per folder and extension, regardless of file count. Each batch
    emits only the updated totals, which win the upsert because their file counts are higher.
    """
    spark = inventory_df.sparkSession
    totals_df = aggregate_by_extension(inventory_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            checkpoint_dataframe(batch_df),
            table,
            ["folder", "extension"],
            start_over=batch_id == 0,
        )

    with use_default_settings(spark, _STATE_SETTINGS):
        process_available_batches(totals_df, checkpoint, upsert_batch, "update")
    refresh_tables(spark, table)
