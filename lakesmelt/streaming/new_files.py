"""Discover source files that no previous run has processed.

The checkpoint holds a table of all known files. Newly listed files are appended to it as one Parquet
manifest per batch, and a stream over that table delivers the batches. This avoids listing the source
again, and the stream tracks one entry per batch instead of one per source file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from lakesmelt import storage
from lakesmelt.functions.paths import is_unsplittable
from lakesmelt.session import generate_unique_name
from lakesmelt.sources.files import FILE_SIZE, FileSizes, Source, configure_file_listing
from lakesmelt.streaming.queries import process_available_batches, read_file_stream

_KNOWN_FILES_SCHEMA = f"path string, {FILE_SIZE} bigint, listing string"

_log = logging.getLogger(__name__)


def for_each_new_batch(
    spark: SparkSession,
    source: Source,
    checkpoint: str,
    max_files: int,
    load_batch: Callable[[Source, str], None],
) -> int:
    """Call ``load_batch`` with each batch of at most ``max_files`` new files and the batch name.

    Batch names are stable on replay after a restart and unique across all checkpoints.
    Returns the number of files that were listed by an interrupted run but no longer exist.

    The stream carries only file names and leaves reading to ``load_batch``. Streaming the records
    would require their schema up front; this way each batch can add columns without a
    restart, and only new files are opened.
    """
    known_files_path, listing_id, missing_count = (
        f"{checkpoint}/files",
        generate_unique_name("listing"),
        0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal missing_count
        listed_files = files = batch_df.withColumn(
            "whole", is_unsplittable(col("path"))
        ).collect()
        if not listed_files:
            return
        if listed_files[0].listing != listing_id:
            existing_paths = {
                file.path
                for file in source.inventory.join(batch_df, "path", "semi").collect()
            }
            files = [file for file in listed_files if file.path in existing_paths]
            missing_count += len(listed_files) - len(files)
        sizes = FileSizes.combined(
            FileSizes(size, size if unsplittable else 0)
            for _, size, _, unsplittable in files
        )
        stream_id = storage.read_json(spark, f"{checkpoint}/metadata")["id"].replace(
            "-", ""
        )
        load_batch(
            replace(source.only(sorted(file.path for file in files)), sizes=sizes),
            f"{stream_id}_{batch_id:09d}",
        )

    with configure_file_listing(spark, source.folder):
        _add_new_files(source.inventory, known_files_path, listing_id, max_files)
        if storage.exists(spark, known_files_path):
            read_options = {"recursiveFileLookup": True, "maxFilesPerTrigger": 1}
            process_available_batches(
                read_file_stream(
                    spark,
                    known_files_path,
                    "parquet",
                    _KNOWN_FILES_SCHEMA,
                    **read_options,
                ),
                checkpoint,
                process_batch,
            )
    if missing_count:
        _log.warning(
            "%d files left %s between being listed and being loaded",
            missing_count,
            source.folder,
        )
    return missing_count


def _add_new_files(
    inventory_df: DataFrame, known_files_path: str, listing_id: str, max_files: int
) -> None:
    spark = inventory_df.sparkSession
    observation = Observation()
    new_files_df = inventory_df.select(
        "path", FILE_SIZE, lit(listing_id).alias("listing")
    )
    if storage.exists(spark, known_files_path):
        known_files_df = spark.read.load(
            storage.escape_glob(known_files_path),
            "parquet",
            _KNOWN_FILES_SCHEMA,
            recursiveFileLookup=True,
        )
        new_files_df = new_files_df.join(known_files_df, "path", "anti")
    with storage.kept_if(
        spark, f"{known_files_path}/{listing_id}", lambda: observation.get["files"] > 0
    ) as folder:
        observed_df = new_files_df.hint("rebalance").observe(
            observation, count("*").alias("files")
        )
        observed_df.write.option("maxRecordsPerFile", max_files).parquet(folder)
