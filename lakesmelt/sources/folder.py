"""Discover the files, format and partition layout of a source folder."""

from __future__ import annotations

import logging
import re
from collections.abc import Container, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    when,
)

from lakesmelt import storage
from lakesmelt.config import AUTO_FORMAT, CHECKPOINT_FOLDER
from lakesmelt.errors import ConfigError, SourceError
from lakesmelt.functions import paths
from lakesmelt.functions.columns import SOURCE_FILE
from lakesmelt.session import create_report_df
from lakesmelt.sources.files import FILE_SIZE, FileSizes, Source
from lakesmelt.sources.folder_columns import extract_partition_path

# Placeholder for files whose format cannot be detected from their name.
_UNKNOWN_FORMAT = ""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FormatDetection:
    """The format used to read a folder, and whether only files with a matching extension are included."""

    format: str
    by_name: bool

    @classmethod
    def of(cls, source: Source) -> FormatDetection:
        """Return the detection result for an opened source."""
        return cls(source.format, source.name_glob != "*")


@dataclass(frozen=True)
class DiscoveryRecord:
    """A summary of a source path's contents at discovery time.

    Attributes:
        source_path: The path as given.
        storage_account: The storage account in a data lake URL; empty for other paths.
        container: The container in a data lake URL; empty for other paths.
        prefix: The folder within the container; empty for other paths.
        files_found: The recursive file count, including hidden and zero-byte files; 0 if the path
            doesn't exist. Excludes the streaming engine's ``_checkpoints`` folder.
        detected_formats: The distinct extensions of the visible files, lowercased and sorted.
            Zero-byte files are considered only if there are no others.
    """

    source_path: str
    storage_account: str = ""
    container: str = ""
    prefix: str = ""
    files_found: int = 0
    detected_formats: tuple[str, ...] = ()

    @classmethod
    def without_files(cls, source_path: str) -> DiscoveryRecord:
        """Build a record by parsing the path, without accessing storage."""
        url_match = re.match(paths.LAKE_URL_PATTERN, source_path.rstrip("/") + "/")
        container, storage_account, prefix = (
            url_match.groups() if url_match else ("", "", "")
        )
        return cls(source_path, storage_account, container, prefix)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> DiscoveryRecord:
        """Deserialize a record from a JSON document with either an ``abfss_path`` or a ``source_path`` key."""
        path = (
            document.get("source_path", document.get("abfss_path"))
            if isinstance(document, Mapping)
            else None
        )
        if not isinstance(path, str) or not isinstance(
            document.get("files_found"), int
        ):
            raise ConfigError(
                "a discovery record needs a source_path or abfss_path, and a number of files_found"
            )
        formats = tuple(document.get("detected_formats", ()))
        return replace(
            cls.without_files(path),
            files_found=document["files_found"],
            detected_formats=formats,
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the record with the same fields as records built from an inventory."""
        fields = asdict(self)
        return {"abfss_path": fields.pop("source_path"), **fields}


def discover(
    spark: SparkSession, source_path: str, listing: DataFrame | None = None
) -> DiscoveryRecord:
    """Count the files under ``source_path`` and collect their extensions. Reuses a ``list_folder`` result if given."""
    record = DiscoveryRecord.without_files(source_path)
    if not source_path:
        return record
    checkpoint_file_count = storage.count_files(
        spark, f"{source_path.rstrip('/')}/{CHECKPOINT_FOLDER}"
    )
    files_found = storage.count_files(spark, source_path) - checkpoint_file_count
    if not files_found:
        return record
    files_df = listing or list_folder(spark, source_path)
    extensions = _collect_extensions(files_df)
    if not extensions:
        # A scan skips zero-byte files, but inputFiles() still lists them.
        extensions = _collect_extensions(
            create_report_df(
                spark,
                [(url,) for url in files_df.inputFiles()],
                f"{SOURCE_FILE} string",
            )
        )
    return replace(record, files_found=files_found, detected_formats=extensions)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reusable listing of the visible, nonempty files under ``folder``."""
    if not storage.exists(spark, folder):
        raise SourceError(f"the source folder {folder} does not exist")
    return Source(storage.qualify_path(spark, folder), "binaryFile").listing(spark)


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_url``, ``size_bytes`` and ``modified_at`` for each visible, nonempty file under ``folder``.

    This is the input to the inventory operators. URLs use the same format as Bronze's ``_source_file``.
    """
    files_df = list_folder(spark, folder)
    return files_df.selectExpr(
        f"{SOURCE_FILE} AS file_url", f"{FILE_SIZE} AS size_bytes", "modified_at"
    )


def open_source(
    spark: SparkSession,
    source_path: str,
    declared_format: str = AUTO_FORMAT,
    *,
    detected_earlier: FormatDetection | None = None,
    listing: DataFrame | None = None,
) -> Source:
    """Resolve a folder's format and the files to read. Reuses a ``list_folder`` result if given.

    A declared format applies to every visible file. Otherwise ``detected_earlier`` is used. If neither is set,
    the highest-precedence format is detected from file names at any depth, ignoring compression suffixes,
    and files in other formats are skipped. Falls back to CSV if no extension is recognized.
    """
    files_df = listing or list_folder(spark, source_path)
    folder = storage.qualify_path(spark, source_path)
    explicit_format = None if declared_format == AUTO_FORMAT else declared_format
    if explicit_format == "delta" or (
        not explicit_format and storage.exists(spark, f"{folder}/{paths.DELTA_LOG}")
    ):
        return Source(folder, "delta")

    files_df = files_df.withColumn(
        "kind",
        coalesce(
            paths.detect_file_format(paths.file_name(col("path"))), lit(_UNKNOWN_FORMAT)
        ),
    )
    stats_by_format = _collect_stats_by_kind(files_df, folder)
    detection = (
        FormatDetection(explicit_format, by_name=False)
        if explicit_format
        else detected_earlier or _detect_format(stats_by_format)
    )
    selected_formats = (
        list(stats_by_format)
        if explicit_format
        else [detection.format, *([] if detection.by_name else [_UNKNOWN_FORMAT])]
    )
    selected_stats = [
        stats_by_format[fmt] for fmt in selected_formats if fmt in stats_by_format
    ]
    skipped_count = sum(stats.files for stats in stats_by_format.values()) - sum(
        stats.files for stats in selected_stats
    )
    if skipped_count:
        _log.warning(
            "%s is read as %s, which leaves out %d other files",
            folder,
            detection.format,
            skipped_count,
        )
    return Source(
        folder,
        detection.format,
        name_glob=paths.name_glob(detection.format) if detection.by_name else "*",
        partitioned=any(stats.partitioned for stats in selected_stats),
        paths=None if selected_stats else (),
        sizes=FileSizes.combined(
            FileSizes(stats.total, stats.largest_unsplittable)
            for stats in selected_stats
        ),
        files_left_out=skipped_count,
        inventory=files_df.filter(col("kind").isin(selected_formats)),
    )


def _detect_format(found_formats: Container[str]) -> FormatDetection:
    detected_format = next(
        (fmt for fmt in paths.DETECTABLE_FORMATS if fmt in found_formats), None
    )
    return FormatDetection(
        detected_format or paths.FALLBACK_FORMAT, by_name=detected_format is not None
    )


def _collect_extensions(files_df: DataFrame) -> tuple[str, ...]:
    extension = paths.extension(paths.file_name(paths.decode_url(col(SOURCE_FILE))))
    return tuple(files_df.agg(sort_array(collect_set(extension))).first()[0])


def _collect_stats_by_kind(files_df: DataFrame, folder: str) -> dict[str, Row]:
    url = col(SOURCE_FILE)
    stats_df = files_df.groupBy("kind").agg(
        bool_or(extract_partition_path(url, folder).contains("=")).alias("partitioned"),
        expr("count(*) AS files"),
        expr(f"sum({FILE_SIZE}) AS total"),
        F.max(when(paths.is_unsplittable(url), col(FILE_SIZE)).otherwise(0)).alias(
            "largest_unsplittable"
        ),
    )
    return {row.kind: row for row in stats_df.collect()}
