"""Bulk file discovery across folders, based on a storage inventory.

An inventory has one row per file: ``file_url``, ``size_bytes`` and ``modified_at``. A file is
under a folder if its URL starts with the folder path followed by a slash.

Joining on that prefix would compare every file with every folder. Instead, each row is exploded
into one row per ancestor folder, a small fan-out that allows equi-joins on the folder path. When
only totals are needed, files are pre-aggregated by directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    try_element_at,
    when,
)

from lakesmelt.functions import paths
from lakesmelt.operators.skew import lookup_join, with_preceding_aggregates


def directory_column() -> Column:
    """Return the parent folder of ``file_url``, aliased as ``directory``."""
    return paths.parent_folder(col("file_url")).alias("directory")


def file_name_column() -> Column:
    """Return the file name from ``file_url``."""
    return paths.file_name(col("file_url"))


def explode_ancestors(directories: DataFrame) -> DataFrame:
    """Explode each row into one row per ``folder``: its ``directory`` and every ancestor.

    ``level`` is the folder's path segment count. ``below`` is the directory's path relative to the
    folder, with a slash after each segment, and is empty for the directory itself.
    """
    levels = directories.withColumn(
        "level", explode(sequence(lit(1), paths.segment_count(col("directory"))))
    )
    folders = levels.withColumn(
        "folder", expr("substring_index(directory, '/', level)")
    )
    return folders.withColumn(
        "below", paths.path_relative_to(concat("directory", lit("/")), col("folder"))
    )


def build_folder_tree(inventory: DataFrame) -> DataFrame:
    """Return file counts, size, last modified time and a Delta table flag for each container and folder."""
    directories = inventory.groupBy(directory_column()).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    # The first three segments are the scheme, the empty string between its two slashes, and the container.
    folders = (
        explode_ancestors(directories)
        .withColumn("depth", col("level") - 3)
        .filter("depth >= 0")
    )
    return folders.groupBy("folder", "depth").agg(
        _count_files_where(col("below") == "").alias("direct_files"),
        F.sum("files").alias("files_found"),
        F.sum("bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
        _has_delta_log().alias("is_delta"),
    )


def aggregate_by_extension(inventory: DataFrame) -> DataFrame:
    """Aggregate file count, size and modification times by directory and extension. Supports streaming."""
    extension = coalesce(paths.extension(file_name_column()), lit(""))
    return inventory.groupBy(
        directory_column().alias("folder"), extension.alias("extension")
    ).agg(
        count("*").alias("files_found"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )


def list_files(inventory: DataFrame, folders: DataFrame) -> DataFrame:
    """List all files under each distinct ``folder`` by relative path, flagging the hidden files that loads skip."""
    url = col("file_url")
    ancestors = explode_ancestors(
        inventory.select(
            "*", directory_column(), paths.last_hidden_segment(url).alias("hidden")
        )
    )
    return lookup_join(ancestors, folders, ["folder"], "file_url", "semi").select(
        "folder",
        paths.path_relative_to(url, col("folder")).alias("relative_path"),
        "size_bytes",
        "modified_at",
        (col("hidden") > col("level")).alias("is_hidden"),
    )


def compute_folder_totals_as_of(
    inventory: DataFrame, as_of_times: DataFrame
) -> DataFrame:
    """Return the total visible ``files`` and ``bytes`` as of each distinct ``folder`` and ``time`` in ``as_of_times``.

    File events and as-of times are unioned into one timeline per folder, so its running totals serve all lookups.
    """
    visible_files = list_files(
        inventory, as_of_times.select("folder").distinct()
    ).filter("NOT is_hidden")
    file_events = visible_files.selectExpr(
        "folder", "modified_at AS time", "size_bytes", "false AS is_asked"
    )
    events = file_events.union(as_of_times.selectExpr("folder", "time", "0", "true"))
    timeline = events.groupBy("folder", "time").agg(
        expr("count_if(NOT is_asked) AS files"),
        expr("sum(size_bytes) AS bytes"),
        expr("bool_or(is_asked) AS is_asked"),
    )
    running_totals = with_preceding_aggregates(
        timeline, ["folder"], "time", {"files": "sum", "bytes": "sum"}
    )
    total_exprs = (
        f"{metric} + zeroifnull(earlier_{metric}) AS {metric}"
        for metric in ("files", "bytes")
    )
    return running_totals.filter("is_asked").selectExpr("folder", "time", *total_exprs)


def count_files(inventory: DataFrame) -> DataFrame:
    """Return the recursive file count, ``files_found``, for every nonempty ``folder``."""
    directories = inventory.groupBy(directory_column()).agg(count("*").alias("files"))
    return (
        explode_ancestors(directories)
        .groupBy("folder")
        .agg(F.sum("files").alias("files_found"))
    )


def build_discovery_records(inventory: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the URL components, file count and extensions of each distinct ``folder`` that is an ABFSS URL."""
    extension_counts = inventory.groupBy(
        directory_column(), paths.extension(file_name_column()).alias("extension")
    ).count()
    extension_counts = (
        explode_ancestors(extension_counts)
        .groupBy("folder", "extension")
        .agg(F.sum("count").alias("files"))
    )
    url = concat("folder", lit("/"))
    contents = folders.filter(url.rlike(paths.LAKE_URL_PATTERN)).join(
        extension_counts, "folder", "left"
    )
    records = contents.groupBy("folder").agg(
        url.alias("abfss_path"),
        regexp_extract(url, paths.LAKE_URL_PATTERN, 2).alias("storage_account"),
        regexp_extract(url, paths.LAKE_URL_PATTERN, 1).alias("container"),
        regexp_extract(url, paths.LAKE_URL_PATTERN, 3).alias("prefix"),
        coalesce(F.sum("files"), lit(0)).alias("files_found"),
        sort_array(collect_list("extension")).alias("detected_formats"),
    )
    return records.drop("folder")


def detect_formats_shallow(inventory: DataFrame) -> DataFrame:
    """Infer each nonempty ``folder``'s ``detected_format`` from its direct children, or null if unknown."""
    file_format = paths.detectable_format_or_null(
        paths.extension(file_name_column())
    ).alias("format")
    by_folder = explode_ancestors(
        inventory.select(directory_column(), file_format).distinct()
    ).groupBy("folder")
    direct_format = when(col("below") == "", col("format"))
    return by_folder.agg(
        _select_format_by_precedence(direct_format).alias("detected_format")
    )


def detect_formats_recursive(inventory: DataFrame, folders: DataFrame) -> DataFrame:
    """Resolve the read format of each ``folder``, and count the visible files that do and don't match it.

    Detection includes subfolders and ignores compression suffixes.
    """
    format_counts = inventory.groupBy(
        directory_column(),
        paths.is_hidden(file_name_column()).alias("hidden"),
        paths.detect_file_format(file_name_column()).alias("format"),
    ).agg(count("*").alias("files"))
    is_visible = ~col("hidden") & ~paths.is_hidden(col("below"))
    resolved_format = coalesce(
        _select_format_by_precedence(when(is_visible, col("format"))),
        lit(paths.FALLBACK_FORMAT),
    )
    data_format = when(resolved_format == "delta", "parquet").otherwise(resolved_format)
    matching_count = coalesce(
        *(
            when(
                data_format == name,
                _count_files_where(is_visible & (col("format") == name)),
            )
            for name in paths.DETECTABLE_FORMATS
        )
    )
    by_folder = explode_ancestors(format_counts).groupBy("folder")
    return by_folder.agg(
        resolved_format.alias("resolved_format"),
        matching_count.alias("matching_files"),
        (_count_files_where(is_visible) - matching_count).alias("foreign_files"),
    ).join(folders, "folder", "semi")


def _count_files_where(condition: Column) -> Column:
    return F.sum(when(condition, col("files")).otherwise(0))


def _has_delta_log() -> Column:
    return bool_or(col("below").startswith(paths.DELTA_LOG + "/"))


def _select_format_by_precedence(file_format: Column) -> Column:
    """Aggregate to ``delta`` if the folder has a Delta log, otherwise to the highest-precedence format or null."""
    precedence = lit(list(paths.DETECTABLE_FORMATS))
    min_position = F.min(array_position(precedence, file_format)).cast("int")
    return when(_has_delta_log(), "delta").otherwise(
        try_element_at(precedence, min_position)
    )
