"""Deterministic jobs with fixed parameters that exercise edge cases: restatements, failed rebuilds and reruns."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs import gold, loads, silver

QUARTER_CLOSE = datetime(2025, 4, 1, 6, 0, tzinfo=UTC)


def restated_readings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the Gold readings summary, using the quarter-close timestamp instead of the current time."""
    return gold.readings_summary(spark, data_dir, QUARTER_CLOSE)


def restated_accounts_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the Gold accounts row count, using the quarter-close timestamp instead of the current time."""
    return gold.accounts_row_count(spark, data_dir, QUARTER_CLOSE)


def mistyped_key_among_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a Silver table several times. The build with an unknown key column must leave it unchanged."""
    return silver.payments_under_changing_keys(
        spark, data_dir, ("id", "account_code,booked_at", "no_such_column", "")
    )


def schedule_that_fires_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales datasets twice to check idempotency: the second run finds no new files and must add no rows."""
    return loads.sales_datasets(spark, data_dir, runs=2)
