"""DuckDB reference queries for the Gold jobs."""

from lakesmelt.jobs.silver_sql import (
    CLEANED_PAYMENTS,
    LATEST_ACCOUNTS,
    LATEST_PAYMENTS,
    PAYMENT_COLUMNS,
)

QUARTER_CLOSE_RUN_ID = "'20250401T060000Z'"


def summary_stats_sql(*columns: str) -> str:
    """Return a SELECT list with the count, avg, min and max of each column."""
    functions = ("count", "avg", "min", "max")
    return ", ".join(
        f"{function}({name}) AS {name}__{function}"
        for name in columns
        for function in functions
    )


READINGS_SUMMARY = f"""
SELECT {summary_stats_sql("meter_id", "kwh", "temp_c", "pulses")}, {QUARTER_CLOSE_RUN_ID} AS _run_id FROM meter_readings
"""

READINGS_SUMMARY_OF_SMALL_AND_DECIMAL_COLUMNS = f"""
SELECT {summary_stats_sql("phase", "signal_db")},
       count(tariff) AS tariff__count,
       ((sign(sum(tariff)) * (((abs(sum(tariff)) * 200000000)::HUGEINT + count(tariff)) // (2 * count(tariff))))
           ::DECIMAL(18, 0) * 0.00000001)::DECIMAL(16, 8) AS tariff__avg,
       min(tariff) AS tariff__min,
       max(tariff) AS tariff__max
FROM meter_readings
"""

ACCOUNTS_ROW_COUNT = f"SELECT count(*) AS row_count, {QUARTER_CLOSE_RUN_ID} AS _run_id FROM ({LATEST_ACCOUNTS})"

LATEST_PAYMENTS_SUMMARY = f"""
SELECT count(*) AS silver_rows, {summary_stats_sql("id", "amount", "quantity")} FROM ({LATEST_PAYMENTS})
"""

PAYMENTS_BY_REGION_AND_DAY = f"""
SELECT region, booked_at::DATE AS booked_on, count(*) AS payments, count(DISTINCT account_code) AS accounts,
       sum(amount) AS amount_sum, avg(amount) AS amount_avg
FROM ({LATEST_PAYMENTS}) WHERE id IS NOT NULL GROUP BY 1, 2
"""

PAYMENTS_BY_ACCOUNT_TIER = f"""
SELECT account.account_code IS NOT NULL AS account_known, account.tier, account.region, count(*) AS payments,
       count(DISTINCT payment.account_code) AS accounts, sum(amount) AS amount_sum
FROM ({LATEST_PAYMENTS}) payment LEFT JOIN ({LATEST_ACCOUNTS}) account ON payment.account_code = account.account_code
WHERE id IS NOT NULL GROUP BY 1, 2, 3
"""

PAYMENT_SUMMARY_HISTORY = f"""
WITH runs AS (SELECT DISTINCT _ingest_run_id AS _run_id FROM bronze_payments),
silvers AS (SELECT DISTINCT _run_id, {PAYMENT_COLUMNS} FROM runs JOIN ({CLEANED_PAYMENTS}) ON _ingest_run_id <= _run_id)
SELECT _run_id, count(*) AS silver_rows, {summary_stats_sql("amount", "quantity")} FROM silvers GROUP BY 1
"""
