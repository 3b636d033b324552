"""Derive partition columns from Hive-style ``column=value`` folders. Paths are parsed per file, so layouts may vary."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    split,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from lakesmelt.functions.columns import SOURCE_FILE, quoted
from lakesmelt.functions.conversions import infer_common_schema
from lakesmelt.functions.paths import decode_url, parent_folder
from lakesmelt.functions.text_types import infer_lossless_type, type_bitmask_sql
from lakesmelt.functions.types import fields_by_name
from lakesmelt.operators.skew import lookup_join
from lakesmelt.session import checkpoint_dataframe
from lakesmelt.sources.files import (
    Source,
    SourceRows,
    get_source_fields,
    raw_text_column_name,
)

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"
# The partition value that Spark and Hive write for null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FOLDER = "_file_folder"
_VALUES = "_folder_values"


def extract_partition_path(url: Column, base_path: str) -> Column:
    """Extract the part of a file URL between ``base_path`` and the file name. Each segment starts with a slash."""
    depth = re.sub(_SCHEME_AND_HOST_PATTERN, "", base_path).rstrip("/").count("/")
    return regexp_extract(
        parent_folder(url), rf"{_SCHEME_AND_HOST_PATTERN}+(?:/[^/]++){{{depth}}}(.*)", 1
    ).alias("levels")


def with_partition_columns(
    spark: SparkSession, source: Source, source_rows: SourceRows
) -> SourceRows:
    """Add partition columns as strings. Missing values fall back to the data column of the same name, or null."""
    folder_col = parent_folder(col(SOURCE_FILE)).alias(_FOLDER)
    files_df = source.inventory if source.paths is None else source.listing(spark)
    folders_df = checkpoint_dataframe(
        files_df.select(
            folder_col, extract_partition_path(col(SOURCE_FILE), source.folder)
        ).distinct()
    )
    name_variants, partition_schema = _discover_partition_columns(folders_df)
    schema = infer_common_schema(
        [(source_rows.rows, source_rows.schema), (None, partition_schema)]
    )

    patterns = [
        f".*/(?:{'|'.join(map(re.escape, name_variants[name]))})=([^/]+)"
        for name in fields_by_name(partition_schema)
    ]
    partition_values = array(
        *(
            _parse_partition_value(regexp_extract("levels", pattern, 1))
            for pattern in patterns
        )
    ).alias(_VALUES)
    df = source_rows.rows.select("*", folder_col)
    df = lookup_join(
        df, folders_df.select(_FOLDER, partition_values), [_FOLDER], SOURCE_FILE, "left"
    )
    for index, name in enumerate(fields_by_name(partition_schema)):
        fallback_col = (
            expr(source_rows.text_of(name))
            if name in fields_by_name(source_rows.schema)
            else lit(None)
        )
        other_columns = [
            quoted(column)
            for column in df.columns
            if column.lower() not in (name, raw_text_column_name(name))
        ]
        df = df.select(
            *other_columns,
            coalesce(col(_VALUES)[index], fallback_col).alias(
                fields_by_name(schema)[name].name
            ),
        )
    return replace(source_rows, rows=df.drop(_FOLDER, _VALUES), schema=schema)


def _discover_partition_columns(
    folders_df: DataFrame,
) -> tuple[dict[str, list[str]], StructType]:
    """Return each partition column's URL-encoded name variants and the partition schema, outermost column first."""
    segments_df = folders_df.select(
        posexplode(split("levels", "/")).alias("depth", "level")
    )
    partitions_df = segments_df.filter("level RLIKE '^[^=]+=.'")
    key_value = split("level", "=", 2)
    values_df = partitions_df.select(
        "depth",
        key_value[0].alias("spelling"),
        _parse_partition_value(key_value[1]).alias("cell"),
    )
    decoded_name = _unescape_path_name(col("spelling"))
    stats_df = values_df.groupBy(lower(decoded_name)).agg(
        F.min("depth"),
        F.min(decoded_name),
        collect_set("spelling"),
        expr(type_bitmask_sql("cell")),
    )
    column_stats = sorted(row[1:] for row in stats_df.collect())
    partition_schema = StructType(
        [
            StructField(name, infer_lossless_type(type_bitmask))
            for _, name, _, type_bitmask in column_stats
        ]
    )
    return {
        name.lower(): variants for _, name, variants, _ in column_stats
    }, get_source_fields(partition_schema)


def _unescape_path_name(encoded: Column) -> Column:
    """URL-decode a path segment, then undo the escaping that writers apply to partition folder names."""
    decoded = decode_url(encoded)
    return coalesce(try_url_decode(F.replace(decoded, lit("+"), lit("%2B"))), decoded)


def _parse_partition_value(raw_value: Column) -> Column:
    return when(
        ~raw_value.isin("", _NULL_PARTITION_VALUE), _unescape_path_name(raw_value)
    )
