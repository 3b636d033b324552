"""Run streaming queries until all available data has been processed."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesmelt.storage import escape_glob
from lakesmelt.tables import TableName

# By default Spark skips files more than a week older than the newest. Late files must never be skipped.
_MAX_FILE_AGE = "365000d"
# PySpark starts its JVM-to-Python callback server on first use, which is not thread-safe.
_query_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Stream each file in ``folder`` once, regardless of its modification time."""
    return spark.readStream.load(
        escape_glob(folder), file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )


def read_table_stream(spark: SparkSession, table: TableName) -> DataFrame:
    """Stream the files of a table. A batch fails if one of its files is deleted during the read."""
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE).table(table.sql)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available micro-batch, re-raising its original exception on failure.

    A batch that was processed but not yet committed to the checkpoint is replayed after a restart
    with the same batch ID, so ``process_batch`` must be idempotent.
    """
    errors: list[Exception] = []

    def process_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.trigger(availableNow=True).outputMode(output_mode)
    with _query_start_lock:
        query = writer.foreachBatch(process_and_capture_errors).start(
            checkpointLocation=checkpoint
        )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]
