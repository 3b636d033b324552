"""Group Parquet or ORC files by schema, reading their footers in parallel."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs, orc, parquet
from pyspark.sql import DataFrame, SparkSession

from lakesmelt.functions.columns import SOURCE_FILE
from lakesmelt.sources.files import Source

# The Parquet metadata key where Spark stores its own schema, which it prefers to the file's schema on read.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def group_files_by_schema(spark: SparkSession, source: Source) -> list[list[str]]:
    """Return the paths of nonempty files grouped by schema. Corrupt files form a separate group.

    Tasks fetch only the footers, unless only Spark can access the file system, in which case they read whole files.
    """
    groups = _group_by_footer_schema(
        source.listing(spark).select("path", SOURCE_FILE), source.format
    )
    if unreadable_paths := groups.pop(None, None):
        contents_df = (
            source.only(unreadable_paths)
            .scan(spark, "binaryFile")
            .select("path", "content")
        )
        for schema_hash, paths in _group_by_footer_schema(
            contents_df, source.format
        ).items():
            groups[schema_hash] += paths
    return sorted(map(sorted, groups.values()))


def _group_by_footer_schema(
    files_df: DataFrame, file_format: str
) -> dict[str | None, list[str]]:
    """Group paths by schema hash (``None`` if unreadable). ``files_df`` holds each file's path and its URL or content."""

    # Nested functions are serialized by value, so the library doesn't need to be installed on the executors.
    def open_file(file: str | bytes) -> pa.NativeFile:
        if isinstance(file, bytes):
            return pa.BufferReader(file)
        file_system, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        return file_system.open_input_file(path)

    def compute_schema_hash(file: str | bytes) -> str | None:
        try:
            with open_file(file) as stream:
                schema = (
                    orc.ORCFile(stream).schema
                    if file_format.lower() == "orc"
                    else parquet.read_schema(stream)
                )
        except (OSError, pa.ArrowException):
            return None
        spark_schema_json = (schema.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
        return hashlib.sha256(
            schema.remove_metadata().serialize().to_pybytes() + spark_schema_json
        ).hexdigest()

    def add_schema_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_hashes = pa.array(
                [compute_schema_hash(file.as_py()) for file in batch.column(1)],
                pa.string(),
            )
            yield pa.record_batch({"path": batch["path"], "signature": schema_hashes})

    groups = defaultdict(list)
    for path, schema_hash in files_df.mapInArrow(
        add_schema_hashes, "path string, signature string"
    ).collect():
        groups[schema_hash].append(path)
    return groups
