"""Data quality and lineage audits for the Bronze payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs.lake import read_table
from lakesmelt.operators import lineage, quality

PAYMENTS_SOURCE = "abfss://raw@velmoru.dfs.example/payments/"


def payments_with_incomplete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete (account code, booking time) keys with their missing columns and lineage."""
    return quality.find_incomplete_keys(
        read_table(spark, data_dir, "bronze_payments"), "account_code,booked_at"
    )


def conflicting_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids for which deduplication discards conflicting values, and list the columns that differ."""
    return quality.find_key_conflicts(
        read_table(spark, data_dir, "bronze_payments"), "id"
    )


def payment_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleanup changes and remaining whitespace per run and string column."""
    return quality.build_cleanup_report(read_table(spark, data_dir, "bronze_payments"))


def payment_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resulting Silver rows and the rows with incomplete keys for each candidate key."""
    composite_keys = ("id,booked_at", "account_code,booked_at")
    return quality.evaluate_key_candidates(
        read_table(spark, data_dir, "bronze_payments"), composite_keys
    )


def payment_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows that each run ingested or re-ingested, and the new ids it added."""
    return lineage.build_run_audit(read_table(spark, data_dir, "bronze_payments"), "id")


def payment_file_reconciliation(
    spark: SparkSession, data_dir: str, source_path: str = PAYMENTS_SOURCE
) -> DataFrame:
    """Classify payment files as loaded once, reloaded, never loaded or missing from storage."""
    inventory_df = read_table(spark, data_dir, "lake_files")
    bronze_df = read_table(spark, data_dir, "bronze_payments")
    return lineage.reconcile_source(inventory_df, bronze_df, source_path)
