"""DuckDB reference queries for the audit jobs."""

from lakesmelt.jobs.audits import PAYMENTS_SOURCE
from lakesmelt.jobs.silver_sql import CLEANED_PAYMENTS, PAYMENT_COLUMNS, PAYMENT_STRINGS

PAYMENTS_WITH_INCOMPLETE_KEYS = f"""
SELECT account_code, booked_at,
       CASE WHEN booked_at IS NOT NULL THEN 'account_code'
            WHEN account_code IS NOT NULL THEN 'booked_at'
            ELSE 'account_code,booked_at' END AS missing_keys,
       count(*) AS bronze_rows, count(DISTINCT _source_file) AS source_files, min(_ingest_run_id) AS first_run_id
FROM ({CLEANED_PAYMENTS}) WHERE account_code IS NULL OR booked_at IS NULL GROUP BY 1, 2
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in PAYMENT_COLUMNS.split(", ")
)

CONFLICTING_PAYMENTS = f"""
SELECT id, count(*) AS bronze_rows, count(DISTINCT row({PAYMENT_COLUMNS})) AS versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM ({CLEANED_PAYMENTS}) GROUP BY id HAVING versions > 1
"""

_STRING_CELLS = " UNION ALL ".join(
    f"SELECT _ingest_run_id, '{name}' AS column_name, {name} AS raw, trim({name}, ' ') AS bare FROM bronze_payments"
    for name in PAYMENT_STRINGS
)

PAYMENT_CLEANUP_REPORT = f"""
SELECT _ingest_run_id, column_name,
       count(*) FILTER (raw IS NULL) AS null_values,
       count(*) FILTER (bare = '') AS blank_values,
       count(*) FILTER (bare != '' AND bare != raw) AS trimmed_values,
       count(*) FILTER (bare != '' AND bare = raw) AS unchanged_values,
       count(*) FILTER (trim(bare, chr(9) || chr(10) || chr(13) || chr(160)) != bare) AS residual_values
FROM ({_STRING_CELLS}) GROUP BY 1, 2
"""

PAYMENT_RUN_AUDIT = """
WITH marked AS (
    SELECT *, _ingest_run_id > min(_ingest_run_id) OVER (PARTITION BY _source_file) AS reread,
           _ingest_run_id = min(_ingest_run_id) OVER (PARTITION BY id) AS first_seen
    FROM bronze_payments
)
SELECT _ingest_run_id, min(_ingest_ts) AS first_ingest_ts,
       count(DISTINCT _source_file) AS source_files, count(DISTINCT _source_file) FILTER (reread) AS reread_files,
       count(*) AS bronze_rows, count(*) FILTER (reread) AS reread_rows,
       count(*) FILTER (id IS NULL) AS null_id_rows, count(DISTINCT id) FILTER (first_seen) AS new_ids
FROM marked GROUP BY 1
"""

PAYMENT_FILE_RECONCILIATION = f"""
WITH source AS (
    SELECT * FROM lake_files
    WHERE starts_with(file_url, '{PAYMENTS_SOURCE}')
      AND NOT regexp_matches(substr(file_url, length('{PAYMENTS_SOURCE}')), '/[_.]')
)
SELECT coalesce(file_url, _source_file) AS file_url, size_bytes,
       count(_source_file) AS bronze_rows, count(DISTINCT _ingest_run_id) AS ingest_runs,
       CASE WHEN size_bytes IS NULL THEN 'gone' WHEN ingest_runs = 0 THEN 'not_loaded'
            WHEN ingest_runs = 1 THEN 'loaded' ELSE 'reloaded' END AS status
FROM source FULL JOIN bronze_payments ON file_url = _source_file GROUP BY 1, 2
"""
