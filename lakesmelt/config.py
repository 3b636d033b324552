"""Run configuration, defaults and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from lakesmelt.errors import ConfigError

# Parameter values and defaults, exactly as schedulers pass them.
AUTO_FORMAT = "auto"
DEFAULT_CATALOG = "main"
DEFAULT_SCHEMA_PREFIX = "medallion"
DEFAULT_TABLE_NAME = "dataset"
STREAMING_ENGINE = "auto_loader"
BATCH_ENGINE = "plain_read"
ENGINES = (STREAMING_ENGINE, BATCH_ENGINE)
INCREMENTAL = "incremental"
FULL_REFRESH = "full_refresh"
WRITE_MODES = (INCREMENTAL, FULL_REFRESH)

# Each layer's table is named <prefix><schema suffix>.<table><table suffix>.
LAYER_SUFFIXES = {
    "bronze": ("_bronze", ""),
    "silver": ("_silver", ""),
    "gold": ("_gold", "_summary"),
}

# Streaming state folders: the default checkpoint root under the source path, and its subfolders.
CHECKPOINT_FOLDER = "_checkpoints"
SCHEMA_LOCATION_FOLDER = "bronze_schema"
WRITE_CHECKPOINT_FOLDER = "bronze_write"

KeyList = str | Iterable[str]


def parse_keys(keys: KeyList | None) -> tuple[str, ...]:
    """Parse a key list such as ``" id ,, leg"`` into column names, trimming whitespace and skipping blanks."""
    raw_keys = keys.split(",") if isinstance(keys, str) else keys or ()
    return tuple(filter(None, map(str.strip, raw_keys)))


@dataclass(frozen=True)
class RunConfig:
    """Source and target configuration for a run. Only ``source_path`` is required.

    Attributes:
        source_path: Folder to load, on any file system that Spark can read.
        source_format: A Spark file format, or ``auto`` to detect it from the file names.
        catalog: Catalog for the three tables. ``main`` resolves to the session's current catalog
            unless a catalog with that name is configured.
        schema_prefix: The schemas are ``<prefix>_bronze``, ``<prefix>_silver`` and ``<prefix>_gold``.
        table_name: Name of the Bronze and Silver tables; Gold appends ``_summary``.
        checkpoint_root: Folder for the streaming engine's state; ``<source>/_checkpoints`` if empty.
        discovery_engine: ``auto_loader`` reads each file once; ``plain_read`` reads all files on every run.
        primary_keys: Columns that identify a Silver row; if empty, deduplication uses the whole row.
        write_mode: ``incremental`` appends to Bronze; ``full_refresh`` overwrites it.
        storage_root: Folder in which missing schemas are created; the catalog's warehouse if empty.
        column_types: SQL types that override the inferred types of the named columns.
        fail_on_unfit_values: Fail the load if a value cannot be cast to its column's stored type,
            instead of preserving the value in ``_rescued``.
        max_files_per_batch: Maximum number of files the streaming engine commits per micro-batch.
        keep_incomplete_keys: Keep every row with a null key column instead of deduplicating by key.
        drop_null_columns: Drop all-null columns from Silver.
        merge_silver: Merge only new Bronze loads into Silver instead of doing a full rebuild.
        all_numeric_types: Also include tinyint, smallint and decimal columns in Gold.
    """

    source_path: str
    source_format: str = AUTO_FORMAT
    catalog: str = DEFAULT_CATALOG
    schema_prefix: str = DEFAULT_SCHEMA_PREFIX
    table_name: str = DEFAULT_TABLE_NAME
    checkpoint_root: str = ""
    discovery_engine: str = STREAMING_ENGINE
    primary_keys: KeyList = ()
    write_mode: str = INCREMENTAL
    storage_root: str = ""
    column_types: Mapping[str, str] = field(default_factory=dict)
    fail_on_unfit_values: bool = False
    max_files_per_batch: int = 20_000
    keep_incomplete_keys: bool = False
    drop_null_columns: bool = False
    merge_silver: bool = False
    all_numeric_types: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "primary_keys", parse_keys(self.primary_keys))
        for name in ("source_path", "catalog", "schema_prefix", "table_name"):
            if not getattr(self, name):
                raise ConfigError(f"{name} must not be empty")
        for name, choices in (
            ("discovery_engine", ENGINES),
            ("write_mode", WRITE_MODES),
        ):
            if getattr(self, name) not in choices:
                raise ConfigError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if self.max_files_per_batch < 1:
            raise ConfigError("max_files_per_batch must be at least 1")
        if self.merge_silver and (self.keep_incomplete_keys or self.drop_null_columns):
            raise ConfigError(
                "keep_incomplete_keys and drop_null_columns need a rebuild, and so rule out merge_silver"
            )
        if self._checkpoints_look_like_data():
            raise ConfigError(
                "a checkpoint_root inside the source folder needs a name that starts with '_'"
            )

    @property
    def state_root(self) -> str:
        """The effective checkpoint root."""
        return (
            self.checkpoint_root.rstrip("/")
            or f"{self.source_path.rstrip('/')}/{CHECKPOINT_FOLDER}"
        )

    def _checkpoints_look_like_data(self) -> bool:
        source_dir = self.source_path.rstrip("/")
        checkpoint_dir = self.state_root + "/"
        relative_path = checkpoint_dir.removeprefix(source_dir)
        return (
            checkpoint_dir.startswith(source_dir + "/")
            and "/_" not in relative_path
            and "/." not in relative_path
        )
