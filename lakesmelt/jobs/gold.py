"""Gold layer jobs: generic summaries and payment data marts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesmelt.functions.columns import RUN_ID
from lakesmelt.jobs.lake import prepare_output_layers, read_table
from lakesmelt.jobs.silver import build_silver, latest_accounts
from lakesmelt.operators import marts
from lakesmelt.operators.gold import (
    Mart,
    numeric_summary,
    quantile_summary,
    get_summary_column_names,
    build_summary_history,
)
from lakesmelt.operators.silver import to_silver
from lakesmelt.runs import Run
from lakesmelt.tables.publish import publish_gold, publish_silver


def readings_summary(
    spark: SparkSession, data_dir: str, started_at: datetime | None = None
) -> DataFrame:
    """Publish the count, average, minimum and maximum of the readings' int, bigint, float and double columns."""
    readings_df = read_table(spark, data_dir, "meter_readings")
    return publish_gold(
        readings_df,
        prepare_output_layers(spark, "readings").gold,
        Run.starting(started_at),
    )


def readings_summary_of_small_and_decimal_columns(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Summarise all numeric columns of the readings, and return those excluded from the default summary."""
    readings_df = read_table(spark, data_dir, "meter_readings")
    mart = partial(numeric_summary, all_numeric_types=True)
    gold_df = publish_gold(
        readings_df, prepare_output_layers(spark, "readings").gold, Run.starting(), mart
    )
    return gold_df.drop(*numeric_summary(readings_df).columns, RUN_ID)


def accounts_row_count(
    spark: SparkSession, data_dir: str, started_at: datetime | None = None
) -> DataFrame:
    """Publish the Silver row count as the Gold summary for accounts, which have no numeric business columns."""
    tables = prepare_output_layers(spark, "accounts")
    silver_df = build_silver(
        read_table(spark, data_dir, "bronze_accounts"), tables, "account_code"
    )
    return publish_gold(silver_df, tables.gold, Run.starting(started_at))


def latest_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver payments deduplicated by id and their Gold summary; return it with the Silver row count."""
    tables = prepare_output_layers(spark, "payments")
    counts = publish_silver(
        to_silver(read_table(spark, data_dir, "bronze_payments"), "id"), tables.silver
    )
    gold_df = publish_gold(spark.table(tables.silver.sql), tables.gold, Run.starting())
    return gold_df.drop(RUN_ID).select(
        lit(counts.rows).cast("bigint").alias("silver_rows"), "*"
    )


def payments_by_region_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by region and booking date, counting only the latest version of each payment."""
    return _build_payments_mart(spark, data_dir, marts.payments_by_region_and_day)


def payments_by_account_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each payment by the paying account's current tier and region."""
    mart = partial(
        marts.payments_by_account_tier, accounts=latest_accounts(spark, data_dir)
    )
    return _build_payments_mart(spark, data_dir, mart)


def payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the approximate median and tail quantiles of each numeric column of the deduplicated payments."""
    deduplicated_df = to_silver(read_table(spark, data_dir, "bronze_payments"))
    gold_table = prepare_output_layers(spark, "payments").gold
    return publish_gold(
        deduplicated_df, gold_table, Run.starting(), quantile_summary
    ).drop(RUN_ID)


def payment_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the Gold amount and quantity statistics as of each past run, since later runs overwrite them."""
    history_df = build_summary_history(read_table(spark, data_dir, "bronze_payments"))
    return history_df.select(
        RUN_ID, "silver_rows", *get_summary_column_names("amount", "quantity")
    )


def _build_payments_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    tables = prepare_output_layers(spark, "payments")
    silver_df = build_silver(
        read_table(spark, data_dir, "bronze_payments"), tables, "id"
    )
    return publish_gold(silver_df, tables.gold, Run.starting(), mart).drop(RUN_ID)
