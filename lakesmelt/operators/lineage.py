"""Audits based on the lineage columns of a Bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from lakesmelt.config import KeyList
from lakesmelt.functions import paths
from lakesmelt.functions.columns import (
    INGEST_RUN_ID,
    INGEST_TS,
    SOURCE_FILE,
    all_not_null_sql,
    quoted,
    resolve_keys,
)


def compute_run_growth(bronze: DataFrame, run_id: str) -> DataFrame:
    """Return one row with the ``new_files`` and ``new_rows`` added by a run, and the total ``bronze_rows``."""
    new_file = when(col(INGEST_RUN_ID) == run_id, col(SOURCE_FILE))
    return bronze.agg(
        count_distinct(new_file).alias("new_files"),
        count(new_file).alias("new_rows"),
        count("*").alias("bronze_rows"),
    )


def build_run_audit(bronze: DataFrame, keys: KeyList) -> DataFrame:
    """Count each run's ingested files and rows, re-ingested files and rows, and new keys.

    Runs are ordered by ID. ``null_id_rows`` counts rows with an incomplete key; ``new_ids`` counts
    complete keys not seen in any earlier run. All join inputs are pre-aggregated to one row
    per run.
    """
    key_columns = resolve_keys(bronze.schema, keys)
    has_key = expr(all_not_null_sql(key_columns))
    file_reads = bronze.groupBy(SOURCE_FILE, INGEST_RUN_ID).agg(
        F.min(INGEST_TS).alias("started"),
        count("*").alias("rows"),
        count_if(~has_key).alias("keyless"),
    )
    runs = file_reads.groupBy(INGEST_RUN_ID).agg(
        F.min("started").alias("first_ingest_ts"),
        count("*").alias("source_files"),
        F.sum("rows").alias("bronze_rows"),
        F.sum("keyless").alias("null_id_rows"),
    )
    first_reads = file_reads.groupBy(SOURCE_FILE).agg(
        F.min(struct(INGEST_RUN_ID, "rows")).alias("first")
    )
    new_files = first_reads.select("first.*").groupBy(INGEST_RUN_ID)
    new_files = new_files.agg(
        count("*").alias("new_files"), F.sum("rows").alias("new_rows")
    )
    first_seen = (
        bronze.filter(has_key)
        .groupBy(*map(quoted, key_columns))
        .agg(F.min(INGEST_RUN_ID).alias(INGEST_RUN_ID))
    )
    new_keys = first_seen.groupBy(INGEST_RUN_ID).agg(count("*").alias("new_ids"))

    audit = (
        runs.join(new_files, INGEST_RUN_ID, "left")
        .join(new_keys, INGEST_RUN_ID, "left")
        .fillna(0)
    )
    return audit.select(
        INGEST_RUN_ID,
        "first_ingest_ts",
        "source_files",
        (col("source_files") - col("new_files")).alias("reread_files"),
        "bronze_rows",
        (col("bronze_rows") - col("new_rows")).alias("reread_rows"),
        "null_id_rows",
        "new_ids",
    )


def reconcile_source(
    inventory: DataFrame, bronze: DataFrame, source_path: str
) -> DataFrame:
    """Reconcile a folder's visible files with the source files recorded in Bronze.

    ``status`` is ``loaded``, ``reloaded`` or ``not_loaded`` depending on how many runs read the
    file, or ``gone`` for a loaded file that is no longer in the folder.
    """
    folder = source_path.rstrip("/")
    url = col("file_url")
    source_files = inventory.filter(
        url.startswith(folder + "/")
        & ~paths.is_hidden(paths.path_relative_to(url, lit(folder)))
    )
    loaded_files = bronze.groupBy(col(SOURCE_FILE).alias("file_url")).agg(
        count("*").alias("bronze_rows"),
        count_distinct(INGEST_RUN_ID).alias("ingest_runs"),
    )
    files = source_files.withColumn("present", lit(True)).join(
        loaded_files, "file_url", "full"
    )
    status = (
        when(col("present").isNull(), "gone")
        .when(col("ingest_runs") == 0, "not_loaded")
        .when(col("ingest_runs") == 1, "loaded")
        .otherwise("reloaded")
    )
    count_columns = ["bronze_rows", "ingest_runs"]
    return files.fillna(0, count_columns).select(
        "file_url", "size_bytes", *count_columns, status.alias("status")
    )
