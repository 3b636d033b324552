"""Join each CSV record to the header of its source file without shuffling the records.

Spark parses all records positionally, so files of any size stay splittable and yield consistent
values. Headers are extracted first and then joined to the records.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    min_by,
    monotonically_increasing_id,
)

from lakesmelt.functions import csv_text
from lakesmelt.functions.columns import SOURCE_FILE
from lakesmelt.session import materialize
from lakesmelt.sources.files import (
    FILE_OFFSET,
    FILE_OFFSET_SQL,
    FILE_PATH_SQL,
    FILE_SIZE,
    FILE_SIZE_SQL,
    Source,
    join_file_metadata,
    repartition_oversized_files,
)

# Spark's CSV reader skips lines that contain none of these characters.
_PRINTABLE_PATTERN = r"[^\x00-\x20]"


class CsvRecords:
    """The records and headers of a CSV source, reusable across multiple passes."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._sizes = source.sizes
        observation = Observation()
        header_lines = materialize(
            _read_header_lines(spark, source).observe(
                observation, csv_text.max_field_count(col("_line"))
            )
        )
        (num_fields,) = observation.get.values()
        raw_headers_df = header_lines.rows.withColumn(
            "_names", csv_text.parse_header_fields(col("_line"), num_fields)
        )
        self._headers = replace(
            header_lines,
            rows=raw_headers_df.withColumn(
                "_names", expr(csv_text.disambiguate_header_sql("_names"))
            ),
        )
        self._records = _read_positional_fields(spark, source, num_fields)

    def with_header(self, layout_sql: str) -> DataFrame:
        """Return each record's ``_fields`` array with its ``_source_file``.

        ``layout_sql`` is a SQL expression over the header's ``_names``. It is evaluated once per file
        and added to each record as ``_layout``.
        """
        layouts_df = self._headers.rows.selectExpr(
            SOURCE_FILE, FILE_SIZE, f"{layout_sql} AS _layout"
        )
        return repartition_oversized_files(
            join_file_metadata(self._records, replace(self._headers, rows=layouts_df)),
            self._sizes,
        )

    def headers(self) -> DataFrame:
        """Return ``_names`` for each file that has a header, including header-only files."""
        return self._headers.rows.select("_names")


def _read_header_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Scan the files as plain text in parallel and return the first nonblank line of each."""
    lines_df = source.scan(spark, "text", "_line string").selectExpr(
        "*", FILE_PATH_SQL, FILE_SIZE_SQL, FILE_OFFSET_SQL
    )
    first_split_df = lines_df.filter(
        (col(FILE_OFFSET) == 0) & col("_line").rlike(_PRINTABLE_PATTERN)
    )
    lines_by_file = first_split_df.withColumn(
        "_place", monotonically_increasing_id()
    ).groupBy(SOURCE_FILE)
    # Using collect_set for the file size forces a hash aggregate. With min_by alone, Spark would sort the lines.
    return lines_by_file.agg(
        min_by("_line", "_place").alias("_line"),
        collect_set(FILE_SIZE)[0].alias(FILE_SIZE),
    )


def _read_positional_fields(
    spark: SparkSession, source: Source, num_fields: int
) -> DataFrame:
    """Read the first ``num_fields`` fields of each record."""
    # Declaring one more column than is selected makes the parser select fields by index and pad short
    # records. Otherwise every record in a file with fewer columns would hit the slow error-handling path.
    records_df = source.scan(
        spark,
        "csv",
        csv_text.positional_schema(num_fields + 1),
        header=True,
        **csv_text.CSV_DIALECT_OPTIONS,
    )
    return records_df.selectExpr(
        f"array({', '.join(records_df.columns[:num_fields])}) AS _fields",
        FILE_PATH_SQL,
        FILE_OFFSET_SQL,
    )
