"""Pipeline launch with a pre-flight check that rejects source paths without files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from lakesmelt import storage
from lakesmelt.config import RunConfig
from lakesmelt.errors import SourceError
from lakesmelt.functions.paths import DELTA_LOG
from lakesmelt.operators.gold import Mart
from lakesmelt.plans.run import RunSummary, get_audit_trail, run_layers, tables_of
from lakesmelt.sources.folder import DiscoveryRecord, discover, list_folder

_STORE_SCHEMES = (
    "abfs",
    "abfss",
    "file",
    "gs",
    "hdfs",
    "s3",
    "s3a",
    "viewfs",
    "wasb",
    "wasbs",
)


class LaunchRefused(SourceError):
    """The launch was rejected before anything was written. ``record`` holds the discovery result, if available."""

    def __init__(self, reason: str, record: DiscoveryRecord | None = None) -> None:
        super().__init__(reason)
        self.record = record


@dataclass(frozen=True)
class Launch:
    """The discovery record and run summary of a successful launch."""

    record: DiscoveryRecord
    summary: RunSummary


def launch(
    spark: SparkSession,
    source: str | DiscoveryRecord,
    *,
    mart: Mart | None = None,
    started_at: datetime | None = None,
    **parameters: Any,
) -> Launch:
    """Run all three layers if the source has files. ``parameters`` are passed to ``RunConfig``.

    ``source`` is a path to scan or an existing discovery record. The check prevents a mistyped or
    emptied path from overwriting valid tables with empty ones. A folder that contains only hidden
    files, such as ``_SUCCESS``, is treated as empty.
    """
    listing = None
    if isinstance(source, DiscoveryRecord):
        record = source
    else:
        listing = (
            list_folder(spark, source)
            if source and storage.exists(spark, source)
            else None
        )
        record = discover(spark, source, listing)
    if not record.source_path:
        raise LaunchRefused("no source path was given", record)
    if record.files_found <= 0 or _is_empty_source(spark, record.source_path):
        raise LaunchRefused(f"no files to load under {record.source_path}", record)
    config = RunConfig(record.source_path, **parameters)
    return run_discovered(
        spark, record, config, mart=mart, started_at=started_at, listing=listing
    )


def launch_from_record(spark: SparkSession, record_path: str, **options: Any) -> Launch:
    """Launch a run from a saved discovery record. ``options`` are passed to ``launch``.

    Raises ``LaunchRefused`` if the record is missing, unreadable or incomplete, or if its source path
    is not in a file store (for example, an HTTP URL).
    """
    if not storage.exists(spark, record_path):
        raise LaunchRefused(f"there is no discovery record at {record_path}")
    try:
        record = DiscoveryRecord.from_document(storage.read_json(spark, record_path))
    except ValueError as exc:
        raise LaunchRefused(f"{record_path} is not valid: {exc}") from exc
    record_scheme = urlsplit(storage.qualify_path(spark, record_path)).scheme
    if urlsplit(record.source_path).scheme not in ("", record_scheme, *_STORE_SCHEMES):
        raise LaunchRefused(
            f"{record.source_path} is not a path in a file store", record
        )
    return launch(spark, record, **options)


def run_discovered(
    spark: SparkSession, record: DiscoveryRecord, config: RunConfig, **options: Any
) -> Launch:
    """Call ``run_layers`` without validating ``record``, then save the record to the audit trail."""
    summary = run_layers(spark, config, **options)
    get_audit_trail(spark, tables_of(spark, config)).save(
        summary.run_id, "discovery", record.to_document()
    )
    return Launch(record, summary)


def _is_empty_source(spark: SparkSession, folder: str) -> bool:
    if not storage.exists(spark, folder):
        return False
    return not storage.has_visible_file(spark, folder) and not storage.exists(
        spark, f"{folder}/{DELTA_LOG}"
    )
