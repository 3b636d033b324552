"""Reader for CSV files whose headers differ from file to file.

Spark's reader applies one header to a whole folder and maps fields by position, so it silently
misreads files with a different column order. This reader maps fields by name using each file's own
header. The first pass infers column names and types, and the second reads the records.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, expr
from pyspark.sql.types import StructField, StructType

from lakesmelt.functions.columns import SOURCE_FILE, quoted
from lakesmelt.functions.csv_text import header_positions_sql
from lakesmelt.functions.text_types import (
    infer_lossless_type,
    type_bitmask_sql,
    infer_type_from_bitmask,
)
from lakesmelt.sources.csv_records import CsvRecords
from lakesmelt.sources.files import Source, SourceRows, get_source_fields


def read_csv(spark: SparkSession, source: Source) -> SourceRows:
    """Read all fields as strings and infer each column's type from all of its values.

    Empty or missing fields become null; extra fields are ignored.
    """
    records = CsvRecords(spark, source)
    type_masks = _collect_type_evidence(records)
    schema = get_source_fields(
        StructType(
            [
                StructField(name, infer_lossless_type(mask))
                for name, mask in type_masks.items()
            ]
        )
    )
    if not schema:
        return SourceRows.empty(spark)

    df = records.with_header(header_positions_sql("_names", schema.names)).selectExpr(
        *(
            f"nullif(get(_fields, _layout[{position}]), '') AS {quoted(name)}"
            for position, name in enumerate(schema.names)
        ),
        SOURCE_FILE,
    )
    high_precision_columns = {
        name.lower()
        for name, mask in type_masks.items()
        if infer_lossless_type(mask) != infer_type_from_bitmask(mask)
    }
    return SourceRows(df, schema, beyond_double=frozenset(high_precision_columns))


def _collect_type_evidence(records: CsvRecords) -> dict[str, int]:
    """Return the type bitmask of every column in any header, ordered by average position across records."""
    records_df = records.with_header("_names").selectExpr(
        "_layout AS _names", "_fields"
    )
    # Exploding to one row per cell keeps the generated code small regardless of the column count.
    cells_df = records_df.unionByName(records.headers(), allowMissingColumns=True)
    cells_df = cells_df.selectExpr("_fields", "posexplode(_names) AS (_place, _name)")
    cells_df = cells_df.selectExpr(
        "_name", "_place", "nullif(get(_fields, _place), '') AS cell"
    )
    column_stats = (
        cells_df.groupBy("_name")
        .agg(avg("_place"), expr(type_bitmask_sql("cell")))
        .collect()
    )

    canonical_names, type_masks = {}, {}
    for _, name, mask in sorted(
        (avg_position, name, mask) for name, avg_position, mask in column_stats
    ):
        canonical_name = canonical_names.setdefault(name.lower(), name)
        type_masks[canonical_name] = type_masks.get(canonical_name, 0) | mask
    return type_masks
