"""Read the latest snapshot of a Delta table with plain Spark.

The transaction log is read as a DataFrame, and the latest action for each file determines whether it
is still active. Tables using features that change how their Parquet files are interpreted are rejected,
unless the session has the Delta connector, in which case the connector is used instead.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, isnotnull, lit
from pyspark.sql.types import StructType

from lakesmelt import storage
from lakesmelt.errors import SourceError
from lakesmelt.functions.columns import SOURCE_FILE, literal, quoted
from lakesmelt.functions.paths import DELTA_LOG, decode_url
from lakesmelt.functions.types import fold_case, type_sql
from lakesmelt.session import materialize
from lakesmelt.sources.files import (
    FILE_OFFSET_SQL,
    FILE_PATH_SQL,
    FILE_SIZE,
    Source,
    SourceRows,
    join_file_metadata,
    get_source_fields,
)
from lakesmelt.sources.typed_files import to_source_rows

# The log action fields that a reader needs, as defined by the Delta protocol.
_ACTIONS_SCHEMA = """
    add struct<path: string, partitionValues: map<string, string>, deletionVector: struct<storageType: string>>,
    remove struct<path: string>,
    metaData struct<schemaString: string, partitionColumns: array<string>, configuration: map<string, string>>,
    protocol struct<minReaderVersion: int, readerFeatures: array<string>>
"""
_VERSION_DIGITS = 20
# Reader features that either need no special handling or are safe as long as the table doesn't use them.
_ALLOWED_READER_FEATURES = {
    "timestampNtz",
    "vacuumProtocolCheck",
    "columnMapping",
    "deletionVectors",
}

_log = logging.getLogger(__name__)


def read_delta(spark: SparkSession, source: Source) -> SourceRows:
    """Read only the active files in the latest snapshot, and count any that are missing."""
    if "DeltaSparkSessionExtension" in (
        spark.conf.get("spark.sql.extensions", None) or ""
    ):
        return to_source_rows(spark.read.format("delta").load(source.folder))

    snapshot_df = materialize(
        _get_latest_actions(_read_log_actions(spark, source.folder))
    ).rows
    metadata = _get_validated_metadata(snapshot_df, source.folder)
    schema = get_source_fields(
        fold_case(StructType.fromJson(json.loads(metadata.schemaString)))
    )
    added_files_df = snapshot_df.filter("add IS NOT NULL").select(
        concat(lit(source.folder + "/"), "file").alias("_path"),
        col("add.partitionValues").alias("_partition"),
    )
    listing_df = source.listing(spark).selectExpr(
        "path AS _path", SOURCE_FILE, FILE_SIZE
    )
    active_files = materialize(added_files_df.join(listing_df, "_path", "left"))

    # Spark's file index already holds every scanned path, so collecting the active paths adds no extra cost.
    file_statuses = active_files.rows.select("_path", isnotnull(SOURCE_FILE)).collect()
    existing_paths = [path for path, exists in file_statuses if exists]
    if missing_count := len(file_statuses) - len(existing_paths):
        _log.warning(
            "%d files that the log of %s lists are not in its folder",
            missing_count,
            source.folder,
        )
    data_schema = get_source_fields(schema, excluding=metadata.partitionColumns or ())
    df = (
        source.only(existing_paths)
        .scan(spark, "parquet", data_schema)
        .selectExpr("*", FILE_PATH_SQL, FILE_OFFSET_SQL)
    )
    if metadata.partitionColumns:
        df = join_file_metadata(df, active_files)
    select_exprs = [
        (
            quoted(field.name)
            if field.name in data_schema.names
            else f"CAST(nullif(_partition[{literal(field.name)}], '') AS {type_sql(field.dataType)}) {quoted(field.name)}"
        )
        for field in schema
    ]
    return SourceRows(
        df.selectExpr(*select_exprs, SOURCE_FILE), schema, files_missing=missing_count
    )


def _read_log_actions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the actions from the last checkpoint and all later commits, each with its ``version``."""
    log_path = f"{table_path}/{DELTA_LOG}"
    if not storage.exists(spark, log_path):
        raise SourceError(
            f"{table_path} is not a Delta table: it has no {DELTA_LOG} folder"
        )

    def read_actions(file_format: str, name_glob: str) -> DataFrame:
        df = Source(log_path, file_format, name_glob).scan(
            spark, file_format, _ACTIONS_SCHEMA, mode="FAILFAST"
        )
        return df.selectExpr(
            "*", "bigint(substring_index(_metadata.file_name, '.', 1)) AS version"
        )

    commits_df = read_actions("json", "[0-9]" * _VERSION_DIGITS + ".json")
    last_checkpoint_path = f"{log_path}/_last_checkpoint"
    if not storage.exists(spark, last_checkpoint_path):
        return commits_df
    version = storage.read_json(spark, last_checkpoint_path)["version"]
    checkpoint_df = read_actions(
        "parquet", f"{version:0{_VERSION_DIGITS}d}.checkpoint*.parquet"
    )
    return checkpoint_df.unionByName(commits_df.filter(col("version") > version))


def _get_latest_actions(actions_df: DataFrame) -> DataFrame:
    """Return each ``file``'s latest ``add``, or null if removed. The null-``file`` row holds the metadata and protocol."""
    return actions_df.groupBy(
        decode_url(coalesce("add.path", "remove.path")).alias("file")
    ).agg(
        expr("max_by(add, struct(version, add IS NOT NULL)) AS add"),
        expr(
            "max_by(metaData, version) FILTER (WHERE metaData IS NOT NULL) AS metaData"
        ),
        expr(
            "max_by(protocol, version) FILTER (WHERE protocol IS NOT NULL) AS protocol"
        ),
    )


def _get_validated_metadata(snapshot_df: DataFrame, table_path: str) -> Row:
    table_info = snapshot_df.selectExpr(
        "any_value(metaData, true) AS metadata",
        "any_value(protocol.readerFeatures, true) AS features",
        "bool_or(add.deletionVector IS NOT NULL) AS deletes_rows",
        "bool_or(add.path RLIKE '^(/|[a-z0-9]+:/)') AS borrows_files",
    ).first()
    if table_info.metadata is None:
        raise SourceError(
            f"the log of {table_path} is incomplete: it doesn't state the table's schema"
        )
    feature_usage = {
        "column mapping": (table_info.metadata.configuration or {}).get(
            "delta.columnMapping.mode", "none"
        )
        != "none",
        "deletion vectors": table_info.deletes_rows,
        "files outside its folder": table_info.borrows_files,
    }
    unknown_features = sorted(set(table_info.features or ()) - _ALLOWED_READER_FEATURES)
    unsupported_features = [
        name for name, used in feature_usage.items() if used
    ] + unknown_features
    if unsupported_features:
        raise SourceError(
            f"{table_path} needs the Delta connector, because it uses {', '.join(unsupported_features)}"
        )
    return table_info.metadata
