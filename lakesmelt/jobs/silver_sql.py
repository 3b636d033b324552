"""DuckDB reference queries that compute the expected results of the Silver jobs."""

PAYMENT_COLUMNS = "id, name, region, amount, account_code, quantity, booked_at, channel, memo, legacy_code"
PAYMENT_STRINGS = ("name", "region", "account_code", "channel", "memo", "legacy_code")
ACCOUNT_COLUMNS = "account_code, name, region, tier, email, opened_on, is_active"


def clean_strings_sql(table: str, *string_cols: str) -> str:
    """Build a query over all rows of ``table`` that trims the given columns and converts blanks to null."""
    replacements = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in string_cols
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def _latest_records_sql(source_sql: str, keys: str, columns: str) -> str:
    sort_cols = f"_ingest_ts, _source_file, {columns}, _ingest_run_id".split(", ")
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in sort_cols)
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


CLEANED_PAYMENTS = clean_strings_sql("bronze_payments", *PAYMENT_STRINGS)

CLEANED_ACCOUNTS = clean_strings_sql(
    "bronze_accounts", "account_code", "name", "region", "tier", "email"
)

CLEANED_READINGS = clean_strings_sql("meter_readings", "site", "firmware")

LATEST_PAYMENTS = f"""
SELECT *, id IS NOT NULL AS _dq_pk_complete FROM ({_latest_records_sql(CLEANED_PAYMENTS, "id", PAYMENT_COLUMNS)})
"""

DISTINCT_PAYMENTS = _latest_records_sql(
    CLEANED_PAYMENTS, PAYMENT_COLUMNS, PAYMENT_COLUMNS
)

PAYMENTS_PER_ACCOUNT_AND_TIME = f"""
SELECT account_code, booked_at, id, name, region, amount,
       account_code IS NOT NULL AND booked_at IS NOT NULL AS _dq_pk_complete
FROM ({_latest_records_sql(CLEANED_PAYMENTS, "account_code, booked_at", PAYMENT_COLUMNS)})
"""

PAYMENTS_KEEPING_MISSING_IDS = f"""
SELECT id, name, region, amount, account_code, booked_at, id IS NOT NULL AS _dq_pk_complete
FROM (
    SELECT {PAYMENT_COLUMNS} FROM ({LATEST_PAYMENTS}) WHERE id IS NOT NULL
    UNION ALL
    SELECT {PAYMENT_COLUMNS} FROM ({CLEANED_PAYMENTS}) WHERE id IS NULL
)
"""

PAYMENTS_UNDER_CHANGING_KEYS = f"""
SELECT 1 AS build_no, true AS succeeded, count(*) AS silver_rows, true AS has_flag,
       count(*) FILTER (NOT _dq_pk_complete) AS dq_flagged
FROM ({LATEST_PAYMENTS})
UNION ALL
SELECT 2, true, count(*), true, count(*) FILTER (NOT _dq_pk_complete) FROM ({PAYMENTS_PER_ACCOUNT_AND_TIME})
UNION ALL
SELECT 3, false, count(*), true, count(*) FILTER (NOT _dq_pk_complete) FROM ({PAYMENTS_PER_ACCOUNT_AND_TIME})
UNION ALL
SELECT 4, true, count(*), false, NULL FROM ({DISTINCT_PAYMENTS})
"""

LATEST_ACCOUNTS = f"""
SELECT *, account_code IS NOT NULL AS _dq_pk_complete
FROM ({_latest_records_sql(CLEANED_ACCOUNTS, "account_code", ACCOUNT_COLUMNS + ", _export_no, _exporter")})
"""

DISTINCT_READINGS = (
    f"SELECT DISTINCT * EXCLUDE (_file_id, _delivery) FROM ({CLEANED_READINGS})"
)

DISTINCT_PLANT_SAMPLES = f"""
SELECT DISTINCT * FROM ({clean_strings_sql("plant_samples", *(f"t{number:02d}" for number in range(1, 21)))})
"""

PLANT_COLUMNS_IN_USE = f"""
WITH bronze AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM plant_samples) ON COLUMNS(*) INTO NAME column_name VALUE filled
), silver AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({DISTINCT_PLANT_SAMPLES})) ON COLUMNS(*) INTO NAME column_name VALUE filled
)
SELECT column_name, bronze.filled > 0 AS kept, CASE WHEN bronze.filled > 0 THEN silver.filled END AS silver_values
FROM bronze JOIN silver USING (column_name)
"""
