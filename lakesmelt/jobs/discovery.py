"""Source discovery and launch planning based on the lake's file inventory and run requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs.lake import read_table, report_folder
from lakesmelt.operators import inventory, requests
from lakesmelt.runs import Run
from lakesmelt.session import generate_unique_name


def _read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_files")


def _read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def _read_requested_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_requested_folders(_read_run_requests(spark, data_dir))


def folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every lake folder with its file count, size and freshness, to identify sources to ingest."""
    return inventory.build_folder_tree(_read_lake_files(spark, data_dir))


def requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under each requested folder, flagging those that ingestion would skip."""
    return inventory.list_files(
        _read_lake_files(spark, data_dir), _read_requested_folders(spark, data_dir)
    )


def discovery_records(
    spark: SparkSession, data_dir: str, destination: str = ""
) -> DataFrame:
    """Return the storage account, container, prefix, file count and extensions of each requested source.

    The records are written as JSON Lines to ``destination`` (default: the ``discovery_records`` report
    folder), in a subfolder prefixed with the run timestamp.
    """
    records_df = inventory.build_discovery_records(
        _read_lake_files(spark, data_dir), _read_requested_folders(spark, data_dir)
    )
    output_path = f"{destination or report_folder(spark, 'discovery_records')}/{generate_unique_name(Run.starting().id)}"
    records_df.write.json(output_path)
    return spark.read.json(output_path, records_df.schema)


def requested_folder_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each requested folder's format recursively, and count the files in other formats."""
    return inventory.detect_formats_recursive(
        _read_lake_files(spark, data_dir), _read_requested_folders(spark, data_dir)
    )


def request_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's declared format, or detect it by precedence from the folder's top-level entries."""
    return requests.resolve_formats(
        _read_run_requests(spark, data_dir), _read_lake_files(spark, data_dir)
    )


def request_launch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, reporting whether it can launch and which checks fail."""
    return requests.validate_requests(
        _read_run_requests(spark, data_dir), _read_lake_files(spark, data_dir)
    )


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's raw parameters into table names, schema and checkpoint locations, and keys."""
    return requests.resolve_parameters(_read_run_requests(spark, data_dir))


def shared_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoint roots requested by more than one dataset."""
    return requests.find_checkpoint_conflicts(_read_run_requests(spark, data_dir))


def request_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes that each request has to read, for cluster sizing."""
    return requests.compute_workloads(
        _read_run_requests(spark, data_dir), _read_lake_files(spark, data_dir)
    )
