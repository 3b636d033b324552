"""DuckDB reference queries for the Parquet load jobs."""

from lakesmelt.jobs.silver_sql import DISTINCT_PLANT_SAMPLES, clean_strings_sql

CELL_STATISTICS = "count(cell) AS value_count, avg(cell) AS value_avg, min(cell) AS value_min, max(cell) AS value_max"


def _dataset_metrics_sql(
    table: str, keys: str, flag_condition: str, source_query: str = ""
) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS bronze_rows, count(*) AS silver_rows,
           {f"count(*) FILTER ({flag_condition})" if flag_condition else "NULL"} AS flagged_rows,
           (SELECT count(*)::INTEGER FROM (DESCRIBE {table})
            WHERE column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')) AS summarised_columns
    FROM (SELECT DISTINCT {keys} FROM ({source_query or f"FROM {table}"}))
    """


# Append an all-null row so that every column gets a summary row even when the table is empty.
PLANT_SAMPLE_SUMMARY = f"""
SELECT column_name, {CELL_STATISTICS}
FROM (
    SELECT COLUMNS('^(sample_id|m[0-9]+)$')::DOUBLE
    FROM ({DISTINCT_PLANT_SAMPLES} UNION ALL BY NAME SELECT NULL AS sample_id)
)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY 1
"""

SALES_DATASETS = " UNION ALL ".join(
    (
        _dataset_metrics_sql("orders", "o_orderkey", "o_orderkey IS NULL"),
        _dataset_metrics_sql(
            "lineitem",
            "l_orderkey, l_linenumber",
            "l_orderkey IS NULL OR l_linenumber IS NULL",
        ),
        _dataset_metrics_sql("events", "event_id", "event_id IS NULL"),
        _dataset_metrics_sql(
            "customer", "*", "", clean_strings_sql("customer", "c_name", "c_mktsegment")
        ),
    )
)
