"""Incrementally maintain Silver and Gold tables from a stream of Bronze rows.

Duplicates must be detected however late they arrive, so deduplication state can never expire.
The Silver table itself serves as that state. A streaming state store would be a second copy of
the same size, and would shuffle all duplicates of a row to one task without partial aggregation.

The tables always match a full batch rebuild. Starting from a new checkpoint resets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesmelt.config import KeyList
from lakesmelt.functions.columns import ARRIVAL, MERGE, RUN_ID, quoted, resolve_keys
from lakesmelt.operators.bronze import cast_to_discovered_types
from lakesmelt.operators.gold import Mart, merge_summaries, numeric_summary
from lakesmelt.operators.silver import clean_strings, prune_columns_for_ranking
from lakesmelt.runs import Run
from lakesmelt.streaming.queries import process_available_batches, read_table_stream
from lakesmelt.tables import TableName
from lakesmelt.tables.bronze import bronze_schema, restore_bronze
from lakesmelt.tables.merge import (
    append_new_tuples,
    materialize_distinct_keys,
    filter_by_keys,
    upsert_silver,
)
from lakesmelt.tables.properties import read_properties, set_properties
from lakesmelt.tables.publish import publish_gold
from lakesmelt.tables.replace import refresh_tables, recover_table
from lakesmelt.tables.sliced import PartitionedTable

# Gold table properties: the source Silver table and the last Silver merge included in Gold.
_SILVER_ORIGIN_PROPERTY = "lakesmelt.silver"
_SILVER_MERGE_PROPERTY = "lakesmelt.merge"


def stream_bronze(spark: SparkSession, table: TableName) -> DataFrame:
    """Read a Bronze table as a stream, cast to the types discovered as of stream start."""
    restore_bronze(spark, table)
    return cast_to_discovered_types(
        read_table_stream(spark, table), bronze_schema(spark, table)
    )


def stream_to_silver(bronze: DataFrame, silver: TableName, checkpoint: str) -> None:
    """Clean and deduplicate business tuples, appending new ones to a keyless Silver table."""
    process_available_batches(
        bronze,
        checkpoint,
        lambda batch_df, batch_id: append_new_tuples(
            batch_df, silver, start_over=batch_id == 0
        ),
    )
    refresh_tables(bronze.sparkSession, silver)


def maintain_summary(
    bronze: DataFrame, silver: TableName, gold: TableName, checkpoint: str, run: Run
) -> None:
    """Append each batch's new tuples to a keyless Silver table and merge them into the generic Gold summary."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = append_new_tuples(batch_df, silver, start_over=batch_id == 0)
        last_published_merge = _get_last_published_merge(gold, table)

        def update_summary(silver_df: DataFrame) -> DataFrame:
            # MERGE enables partition pruning. ARRIVAL excludes old rows that compaction moved to newer partitions.
            new_df = silver_df.filter(
                (col(MERGE) > last_published_merge)
                & (col(ARRIVAL) > last_published_merge)
            )
            return merge_summaries(
                table.spark.table(gold.sql).drop(RUN_ID).union(numeric_summary(new_df))
            )

        _publish(
            table,
            gold,
            run,
            numeric_summary if last_published_merge is None else update_summary,
        )

    process_available_batches(bronze, checkpoint, process_batch)
    refresh_tables(bronze.sparkSession, silver, gold)


def maintain_mart(
    bronze: DataFrame,
    silver: TableName,
    gold: TableName,
    checkpoint: str,
    run: Run,
    *,
    keys: KeyList,
    mart: Mart,
    mart_groups: KeyList = (),
    mart_columns: KeyList = (),
) -> None:
    """Upsert a stream into a keyed Silver table and keep a mart built on it up to date.

    An update can lower a maximum or move a row to another group, which running aggregates cannot
    retract. Each batch is therefore merged into Silver, and the mart is recomputed from the merged
    table. Both steps are idempotent, so a batch can safely be replayed.

    If the mart groups by Silver columns without renaming them, list them in ``mart_groups``.
    Only the groups in which a batch adds or removes a row are then recomputed.

    If Silver serves only this mart, list the mart's input columns in ``mart_columns``. Columns
    that cannot affect them are then neither read nor stored.
    """
    if mart_columns:
        bronze = prune_columns_for_ranking(bronze, keys, mart_columns)
    key_columns = resolve_keys(bronze.schema, keys)
    group_columns = resolve_keys(bronze.schema, mart_groups)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, affected_groups_df = batch_df.sparkSession, None
        existing_table = (
            PartitionedTable.open(spark, silver) if group_columns and batch_id else None
        )
        is_gold_current = (
            existing_table
            and _get_last_published_merge(gold, existing_table)
            == existing_table.last_merge
        )
        if is_gold_current and set(batch_df.dtypes) <= set(
            existing_table.read().dtypes
        ):
            affected_groups_df = _find_affected_groups(
                existing_table.read(),
                clean_strings(batch_df),
                key_columns,
                group_columns,
            )
        table = upsert_silver(batch_df, silver, key_columns, start_over=batch_id == 0)

        def recompute_affected_groups(silver_df: DataFrame) -> DataFrame:
            unchanged_df = filter_by_keys(
                spark.table(gold.sql).drop(RUN_ID),
                group_columns,
                affected_groups_df,
                "anti",
            )
            return unchanged_df.union(
                mart(filter_by_keys(silver_df, group_columns, affected_groups_df))
            )

        _publish(
            table,
            gold,
            run,
            mart if affected_groups_df is None else recompute_affected_groups,
        )

    process_available_batches(bronze, checkpoint, process_batch)
    refresh_tables(bronze.sparkSession, silver, gold)


def _find_affected_groups(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: list[str],
    group_columns: list[str],
) -> DataFrame:
    """Return the distinct group keys of the batch and of the existing rows it may replace."""
    matched_df = filter_by_keys(
        existing_df, keys, materialize_distinct_keys(batch_df, keys)
    )
    return materialize_distinct_keys(
        matched_df.select(*map(quoted, group_columns)).union(
            batch_df.select(*map(quoted, group_columns))
        ),
        group_columns,
    )


def _get_last_published_merge(gold: TableName, silver: PartitionedTable) -> int | None:
    """Return the last ``silver`` merge included in ``gold``, or ``None`` if ``silver`` is not its recorded source."""
    properties = (
        read_properties(silver.spark, gold) if recover_table(silver.spark, gold) else {}
    )
    return (
        int(properties[_SILVER_MERGE_PROPERTY])
        if properties.get(_SILVER_ORIGIN_PROPERTY) == silver.origin
        else None
    )


def _publish(silver: PartitionedTable, gold: TableName, run: Run, mart: Mart) -> None:
    publish_gold(silver.read(), gold, run, mart)
    set_properties(
        silver.spark,
        gold,
        {
            _SILVER_ORIGIN_PROPERTY: silver.origin,
            _SILVER_MERGE_PROPERTY: str(silver.last_merge),
        },
    )
