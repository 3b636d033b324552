"""Dispatch a source to the reader for its format."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakesmelt.sources.csv_files import read_csv
from lakesmelt.sources.delta_files import read_delta
from lakesmelt.sources.files import Source, SourceRows
from lakesmelt.sources.folder_columns import with_partition_columns
from lakesmelt.sources.json_files import read_json
from lakesmelt.sources.typed_files import read_typed


def read_source(
    spark: SparkSession, source: Source, known_schema: StructType | None = None
) -> SourceRows:
    """Read the files of ``source`` and infer their schema.

    ``known_schema`` holds the types inferred by previous loads, if any.
    """
    if source.paths == ():
        return SourceRows.empty(spark)
    source_rows = _read_files(spark, source, known_schema or StructType())
    return (
        with_partition_columns(spark, source, source_rows)
        if source.partitioned
        else source_rows
    )


def _read_files(
    spark: SparkSession, source: Source, known_schema: StructType
) -> SourceRows:
    match source.format.lower():
        case "csv":
            return read_csv(spark, source)
        case "json":
            return read_json(spark, source, known_schema)
        case "delta":
            return read_delta(spark, source)
    return read_typed(spark, source)
