"""Reports on the lake's raw feeds: invoices (CSV) and shipments (JSON Lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesmelt import storage
from lakesmelt.functions.types import to_parquet_compatible
from lakesmelt.jobs.lake import prepare_output_layers, read_table, report_folder
from lakesmelt.operators import source_reports
from lakesmelt.session import create_report_df
from lakesmelt.sources.json_files import infer_json_schema
from lakesmelt.tables.replace import replace_table


def shipment_schema(
    spark: SparkSession, data_dir: str, destination: str = ""
) -> DataFrame:
    """Infer the shipment feed's schema and list every field, including nested ones, with its type.

    The schema is saved as a versioned JSON file in ``destination`` (default: the ``shipment_schema`` report folder).
    """
    schema = infer_json_schema(read_table(spark, data_dir, "json_lines"), "line_text")
    storage.VersionedDocument(
        spark, destination or report_folder(spark, "shipment_schema")
    ).add(to_parquet_compatible(schema).jsonValue())
    return create_report_df(
        spark,
        list(source_reports.iter_field_paths(schema)),
        "field_path string, data_type string",
    )


def shipment_field_preview(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample the shipment feed to preview its fields, their types and their approximate frequencies."""
    return source_reports.preview_json_fields(
        read_table(spark, data_dir, "json_lines"), fraction
    )


def invoice_column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the invoice feed's schema evolution across deliveries."""
    table = prepare_output_layers(spark, "invoices").bronze.with_suffix("_columns")
    replace_table(
        source_reports.build_column_history(read_table(spark, data_dir, "csv_files")),
        table,
    )
    return spark.table(table.sql)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines from both feeds with their file and reason, to report to upstream producers."""
    malformed_by_format = {
        "csv": source_reports.find_malformed_csv_lines(
            read_table(spark, data_dir, "csv_files")
        ),
        "json": source_reports.find_malformed_json_lines(
            read_table(spark, data_dir, "json_lines")
        ),
    }
    csv_df, json_df = (
        df.select(
            lit(source_format).alias("source_format"), "file_id", "problem", "line_text"
        )
        for source_format, df in malformed_by_format.items()
    )
    return csv_df.union(json_df)
