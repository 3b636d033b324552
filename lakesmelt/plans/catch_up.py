"""Incremental Silver updates from Bronze loads that have not been merged yet.

Each merge records the merged load IDs in the audit trail, then logs its run ID in the Silver table's
folder. Merges are idempotent and a table without that log entry is rebuilt, so a run can safely be
interrupted at any point.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from lakesmelt import storage
from lakesmelt.config import KeyList, parse_keys
from lakesmelt.runs import AuditTrail, Run
from lakesmelt.tables import LayerTables, TableName
from lakesmelt.tables.bronze import BronzeTable
from lakesmelt.tables.merge import append_new_tuples, upsert_silver
from lakesmelt.tables.publish import SilverCounts, count_silver
from lakesmelt.tables.sliced import PartitionedTable

_MERGE_DOCUMENT_NAME = "merge"


def update_silver_incrementally(
    spark: SparkSession, tables: LayerTables, keys: KeyList, audit: AuditTrail, run: Run
) -> SilverCounts:
    """Merge pending Bronze loads into Silver, producing the same rows as a full rebuild.

    Silver is rebuilt from scratch if Bronze was fully refreshed, or if the keys or a column's
    type have changed.
    """
    bronze = BronzeTable.open(spark, tables.bronze)
    fingerprint = {
        "generation": bronze.generation,
        "keys": [*parse_keys(keys)],
        "drifted": bronze.schema.drifted.json(),
    }
    load_ids = bronze.load_ids()
    merged_ids = _get_merged_load_ids(spark, tables.silver, audit, fingerprint)
    pending_ids = set(load_ids) - merged_ids
    if pending_ids or not merged_ids:
        if fingerprint["keys"]:
            silver = upsert_silver(
                bronze.read(pending_ids),
                tables.silver,
                keys,
                start_over=not merged_ids,
                rank_by_name=True,
            )
        else:
            silver = append_new_tuples(
                bronze.read(pending_ids), tables.silver, start_over=not merged_ids
            )
        audit.save(
            run.id,
            _MERGE_DOCUMENT_NAME,
            {"basis": fingerprint, "covered": load_ids, "read": sorted(pending_ids)},
        )
        _get_merge_run_log(silver).add(run.id)
    return count_silver(spark.table(tables.silver.sql))


def _get_merge_run_log(silver: PartitionedTable) -> storage.VersionedDocument:
    return storage.VersionedDocument(silver.spark, f"{silver.folder}/_runs")


def _get_merged_load_ids(
    spark: SparkSession,
    table: TableName,
    audit: AuditTrail,
    fingerprint: dict[str, Any],
) -> set[str]:
    silver = PartitionedTable.open(spark, table)
    run_id = silver and _get_merge_run_log(silver).latest()
    if not run_id or not audit.has(run_id, _MERGE_DOCUMENT_NAME):
        return set()
    last_merge = audit.load(run_id, _MERGE_DOCUMENT_NAME)
    return set(last_merge["covered"]) if last_merge["basis"] == fingerprint else set()
