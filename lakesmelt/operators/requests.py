"""Validation and workload sizing for a table of run requests, before any run starts.

A request has a ``request_id``, a ``requested_at`` timestamp and the raw run parameters, with the
catalog in ``catalog_name``. Null means the parameter was not specified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from lakesmelt import config
from lakesmelt.functions import paths
from lakesmelt.operators import inventory as lake
from lakesmelt.operators.skew import lookup_join, with_preceding_aggregates

_DEFAULTS = {
    "catalog_name": config.DEFAULT_CATALOG,
    "schema_prefix": config.DEFAULT_SCHEMA_PREFIX,
    "table_name": config.DEFAULT_TABLE_NAME,
    "discovery_engine": config.STREAMING_ENGINE,
    "write_mode": config.INCREMENTAL,
    "source_format": config.AUTO_FORMAT,
    "source_path": "",
    "checkpoint_root": "",
    "primary_keys": "",
}
_TABLE_PARTS = ("catalog_name", "schema_prefix", "table_name")
# Matches one name in a comma-separated key list, excluding surrounding whitespace.
_KEY_NAME_PATTERN = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"


def get_requested_folders(requests: DataFrame) -> DataFrame:
    """Return the distinct, nonempty ``folder`` paths referenced by the requests."""
    return _with_defaults(requests).select("folder").filter("folder != ''").distinct()


def resolve_parameters(requests: DataFrame) -> DataFrame:
    """Resolve the table names, schema and checkpoint locations, and key columns of each request with a source path."""
    root = when(col("checkpoint_root") != "", col("checkpoint_root")).otherwise(
        _default_checkpoint()
    )
    tables = (
        format_string(f"%s.%s{schema}.%s{table}", *_TABLE_PARTS).alias(f"{layer}_table")
        for layer, (schema, table) in config.LAYER_SUFFIXES.items()
    )
    requests_with_path = _with_defaults(requests).filter("source_path != ''")
    return requests_with_path.select(
        "request_id",
        *tables,
        "discovery_engine",
        "write_mode",
        concat(root, lit(f"/{config.SCHEMA_LOCATION_FOLDER}")).alias("schema_location"),
        concat(root, lit(f"/{config.WRITE_CHECKPOINT_FOLDER}")).alias(
            "write_checkpoint"
        ),
        regexp_extract_all("primary_keys", lit(_KEY_NAME_PATTERN), 0).alias(
            "key_columns"
        ),
    )


def validate_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Check whether each request can launch: it needs an ABFSS path containing files, and valid options."""
    checks = _with_folder_metadata(requests, lake.count_files(inventory)).select(
        "request_id",
        (col("source_path") != "").alias("has_path"),
        col("source_path").startswith(paths.LAKE_SCHEME).alias("is_abfss"),
        coalesce("files_found", lit(0)).alias("files_found"),
        (
            col("discovery_engine").isin(*config.ENGINES)
            & col("write_mode").isin(*config.WRITE_MODES)
        ).alias("options_valid"),
    )
    return checks.withColumn(
        "may_launch",
        expr("has_path AND is_abfss AND options_valid AND files_found > 0"),
    )


def resolve_formats(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Resolve each request's source format using non-recursive detection, and report the ``basis`` for it.

    The basis is ``declared``, ``detected``, ``default`` or, with a null format, ``unlistable``.
    """
    formats = lake.detect_formats_shallow(inventory).withColumn("listed", lit(True))

    def build_result(resolved_format: Column, basis: str) -> Column:
        return struct(
            resolved_format.alias("resolved_format"), lit(basis).alias("basis")
        )

    decision = (
        when(
            ~col("source_format").isin("", config.AUTO_FORMAT),
            build_result(col("source_format"), "declared"),
        )
        .when(
            col("detected_format").isNotNull(),
            build_result(col("detected_format"), "detected"),
        )
        .when(col("listed"), build_result(lit(paths.FALLBACK_FORMAT), "default"))
        .otherwise(build_result(lit(None), "unlistable"))
    )
    return (
        _with_folder_metadata(requests, formats)
        .withColumn("decision", decision)
        .select("request_id", "decision.*")
    )


def find_checkpoint_conflicts(requests: DataFrame) -> DataFrame:
    """The checkpoint roots that the streaming requests of several datasets share, and since when."""
    configured_root = col("checkpoint_root")
    checkpoint = when(
        configured_root != "", paths.strip_trailing_slashes(configured_root)
    ).otherwise(_default_checkpoint())
    streaming_requests = _with_defaults(requests).filter(
        _is_streaming() & (col("source_path") != "")
    )
    datasets = streaming_requests.groupBy(
        checkpoint.alias("checkpoint_path"), "folder", *_TABLE_PARTS
    )
    datasets = datasets.agg(
        count("*").alias("requests"), F.min("requested_at").alias("shared_since")
    )
    totals = datasets.groupBy("checkpoint_path").agg(
        count("*").alias("datasets"), F.sum("requests").alias("requests")
    )
    # A conflict begins with the second dataset. Each task shuffles only its first two rows per checkpoint.
    row_number = F.row_number().over(
        Window.partitionBy("checkpoint_path").orderBy("shared_since")
    )
    conflict_starts = (
        datasets.withColumn("arrival", row_number)
        .filter("arrival = 2")
        .select("checkpoint_path", "shared_since")
    )
    return totals.join(conflict_starts, "checkpoint_path")


def compute_workloads(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the number of visible files and bytes that each request has to read.

    A batch request reads everything in its folder as of the request time. A streaming request reads
    files added since the previous streaming request with the same folder and checkpoint root. Both
    are derived from the folder's running totals, which avoids joining requests to files.
    """
    normalized_requests = _with_defaults(requests).withColumnRenamed(
        "requested_at", "time"
    )
    folder_totals = lake.compute_folder_totals_as_of(
        inventory, normalized_requests.select("folder", "time").filter("folder != ''")
    )
    request_totals = lookup_join(
        normalized_requests, folder_totals, ["folder", "time"], "request_id", "left"
    ).fillna(0, ["files", "bytes"])

    # When requests share a checkpoint and timestamp, only the one with the lowest ID reads the new files.
    checkpoint_keys = ["folder", "checkpoint_root"]
    snapshots = request_totals.filter(_is_streaming()).groupBy(
        *checkpoint_keys, "time", "files", "bytes"
    )
    snapshots = snapshots.agg(
        F.min("request_id").alias("request_id"),
        struct("time", "files", "bytes").alias("held"),
    )
    first_requests = with_preceding_aggregates(
        snapshots, checkpoint_keys, "time", {"held": "max"}
    ).select("request_id", "held", "earlier_held")

    def build_workload_column(metric: str) -> Column:
        increment = zeroifnull(col("held")[metric]) - zeroifnull(
            col("earlier_held")[metric]
        )
        return (
            when(_is_streaming(), increment)
            .otherwise(col(metric))
            .alias(f"{metric}_to_read")
        )

    return request_totals.join(first_requests, "request_id", "left").select(
        "request_id", build_workload_column("files"), build_workload_column("bytes")
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna(_DEFAULTS).withColumn(
        "folder", paths.strip_trailing_slashes(col("source_path"))
    )


def _with_folder_metadata(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    return lookup_join(
        _with_defaults(requests),
        metadata.filter("folder != ''"),
        ["folder"],
        "request_id",
        "left",
    )


def _is_streaming() -> Column:
    return col("discovery_engine") == config.STREAMING_ENGINE


def _default_checkpoint() -> Column:
    return concat("folder", lit(f"/{config.CHECKPOINT_FOLDER}"))
