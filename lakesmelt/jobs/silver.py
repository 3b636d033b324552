"""Jobs that build Silver tables for the lake's datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakesmelt.config import KeyList
from lakesmelt.errors import SchemaError
from lakesmelt.functions.columns import KEY_COMPLETE, business_columns, literal, quoted
from lakesmelt.functions.reshape import rows_sql
from lakesmelt.jobs.lake import prepare_output_layers, read_table
from lakesmelt.operators.silver import clean_strings, to_silver
from lakesmelt.session import create_report_df
from lakesmelt.tables import LayerTables
from lakesmelt.tables.publish import SilverCounts, count_silver, publish_silver


def build_silver(
    bronze: DataFrame, tables: LayerTables, keys: KeyList = (), **rules: bool
) -> DataFrame:
    """Overwrite a dataset's Silver table and read it back. ``rules`` are passed to ``to_silver``."""
    publish_silver(to_silver(bronze, keys, **rules), tables.silver)
    return bronze.sparkSession.table(tables.silver.sql)


def _build_silver_payments(
    spark: SparkSession, data_dir: str, keys: KeyList = (), **rules: bool
) -> DataFrame:
    return build_silver(
        read_table(spark, data_dir, "bronze_payments"),
        prepare_output_layers(spark, "payments"),
        keys,
        **rules,
    )


def latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each payment. Rows with a null id are deduplicated to one flagged row."""
    return _build_silver_payments(spark, data_dir, "id")


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct cleaned versions of each payment, deduplicated across loads."""
    return _build_silver_payments(spark, data_dir)


def payments_per_account_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments by cleaned account code and booking time, using a key list that needs normalising."""
    silver = _build_silver_payments(spark, data_dir, " Account_Code ,, booked_at,")
    return silver.select(
        "account_code", "booked_at", "id", "name", "region", "amount", KEY_COMPLETE
    )


def payments_keeping_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each payment, keeping and flagging all rows with a null id."""
    silver = _build_silver_payments(spark, data_dir, "id", keep_incomplete_keys=True)
    return silver.select(
        "id", "name", "region", "amount", "account_code", "booked_at", KEY_COMPLETE
    )


def payments_under_changing_keys(
    spark: SparkSession,
    data_dir: str,
    key_lists: Sequence[KeyList] = ("id", "account_code,booked_at", ""),
) -> DataFrame:
    """Rebuild the Silver payments table with each key list and report its row counts after each build.

    A build with an unknown key column fails and leaves the table unchanged.
    """
    bronze = read_table(spark, data_dir, "bronze_payments")
    table = prepare_output_layers(spark, "payments").silver
    build_results = []
    for build_no, keys in enumerate(key_lists, start=1):
        try:
            counts, succeeded = publish_silver(to_silver(bronze, keys), table), True
        except SchemaError:
            exists = spark.catalog.tableExists(table.sql)
            counts, succeeded = (
                count_silver(spark.table(table.sql)) if exists else SilverCounts()
            ), False
        build_results.append(
            (
                build_no,
                succeeded,
                counts.rows,
                counts.flagged_rows is not None,
                counts.flagged_rows,
            )
        )
    return create_report_df(
        spark,
        build_results,
        "build_no int, succeeded boolean, silver_rows bigint, has_flag boolean, dq_flagged bigint",
    )


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the accounts' business string columns and convert blanks to null, without dropping anything."""
    return clean_strings(read_table(spark, data_dir, "bronze_accounts"))


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each cleaned account code."""
    bronze = read_table(spark, data_dir, "bronze_accounts")
    return build_silver(
        bronze, prepare_output_layers(spark, "accounts"), "account_code"
    )


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate meter readings, comparing arrays and structs without normalising them."""
    silver = build_silver(
        read_table(spark, data_dir, "meter_readings"),
        prepare_output_layers(spark, "readings"),
    )
    return silver.select(business_columns(silver.schema))


def plant_columns_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver plant samples table without its all-null columns and report which columns were retained."""
    bronze = read_table(spark, data_dir, "plant_samples")
    silver = build_silver(
        bronze, prepare_output_layers(spark, "plant_samples"), drop_null_columns=True
    )
    silver_cols = set(silver.columns)
    rows = [
        (
            (literal(name), "true", f"count({quoted(name)})")
            if name in silver_cols
            else (literal(name), "false", "NULL")
        )
        for name in business_columns(bronze.schema)
    ]
    return silver.groupBy().agg(
        expr(rows_sql(rows, "column_name string, kept boolean, silver_values bigint"))
    )
