"""Source definitions, result types and helpers shared by all readers."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import astuple, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructField, StructType

from lakesmelt.functions.columns import (
    INTERNAL_COLUMNS,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    ORIGINAL_TEXT,
    quoted,
)
from lakesmelt.functions.conversions import to_text_sql
from lakesmelt.functions.paths import is_unsplittable
from lakesmelt.functions.types import fields_by_name
from lakesmelt.session import MaterializedFrame, use_default_settings
from lakesmelt.storage import escape_glob

# The broadcast threshold for per-file metadata, and the size of the file slice that one task
# processes when falling back to a shuffle join.
MAX_BROADCAST_BYTES = 64 * 1024**2
SLICE_BYTES = 128 * 1024**2
# Compressed files up to this size are read too quickly to be worth repartitioning.
MIN_SPREAD_BYTES = 1024**2

FILE_OFFSET = "_file_offset"
FILE_SIZE = "_file_size"
FILE_PATH_SQL = f"_metadata.file_path AS {SOURCE_FILE}"
FILE_OFFSET_SQL = f"_metadata.file_block_start AS {FILE_OFFSET}"
FILE_SIZE_SQL = f"_metadata.file_size AS {FILE_SIZE}"


@dataclass(frozen=True)
class FileSizes:
    """File size statistics in bytes, captured at listing time and used to decide when to repartition."""

    total: int = 0
    largest_unsplittable: int = 0

    @classmethod
    def combined(cls, file_sizes: Iterable[FileSizes]) -> FileSizes:
        """Aggregate the size statistics of several file sets."""
        totals, unsplittable_sizes = zip(
            *map(astuple, (cls(), *file_sizes)), strict=True
        )
        return cls(sum(totals), max(unsplittable_sizes))


@dataclass(frozen=True)
class Source:
    """The files to load from one folder, and their format.

    Attributes:
        folder: The fully qualified folder URL.
        format: The Spark format used to read the files.
        name_glob: Limits the load to matching file names.
        partitioned: Whether there are ``column=value`` subfolders, which become partition columns.
        paths: Limits the load to these files within the folder.
        sizes: Size statistics for the files.
        files_left_out: The number of visible files skipped because they are in another format.
        inventory: The file ``listing`` captured when the source was opened.
    """

    folder: str
    format: str
    name_glob: str = "*"
    partitioned: bool = False
    paths: tuple[str, ...] | None = None
    sizes: FileSizes = FileSizes()
    files_left_out: int = 0
    inventory: DataFrame | None = field(default=None, compare=False, repr=False)

    def only(self, paths: Iterable[str]) -> Source:
        """Return a copy of this source limited to the given files."""
        return replace(self, paths=tuple(paths))

    def scan(
        self,
        spark: SparkSession,
        as_format: str,
        schema: StructType | str | None = None,
        **options,
    ) -> DataFrame:
        """Scan the files with the Spark reader for ``as_format``."""
        options |= {"pathGlobFilter": self.name_glob, "recursiveFileLookup": True}
        input_paths = [
            escape_glob(path)
            for path in ((self.folder,) if self.paths is None else self.paths)
        ]
        with configure_file_listing(spark, self.folder):
            return spark.read.load(input_paths, as_format, schema, **options)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the ``path``, lineage URL, size and ``modified_at`` of nonempty files without reading their content."""
        files_df = self.scan(spark, "binaryFile")
        select_exprs = (
            "path",
            FILE_PATH_SQL,
            FILE_SIZE_SQL,
            "modificationTime AS modified_at",
        )
        return files_df.selectExpr(*select_exprs).coalesce(
            spark.sparkContext.defaultParallelism
        )


@dataclass(frozen=True)
class SourceRows:
    """The records read from a set of files.

    Attributes:
        rows: The columns of ``schema`` plus ``_source_file``. To preserve the raw text, a column may
            still be a string or have a companion column named by ``raw_text_column_name``.
        schema: The narrowest type that fits each column; ``NullType`` where no value was seen.
        beyond_double: The lowercase names of numeric columns that are not doubles in ``schema``
            only because some of their integers would lose precision.
        files_missing: The number of files that belong to the source but were not found.
    """

    rows: DataFrame
    schema: StructType
    beyond_double: frozenset[str] = frozenset()
    files_missing: int = 0

    @classmethod
    def empty(cls, spark: SparkSession) -> SourceRows:
        """Return an empty result for a source with no files."""
        return cls(spark.sql(f"SELECT '' AS {SOURCE_FILE} LIMIT 0"), StructType())

    def text_of(self, name: str) -> str:
        """Return a SQL expression for the raw source text of column ``name``."""
        source_field = (
            self._as_read.get(raw_text_column_name(name)) or self._as_read[name.lower()]
        )
        return to_text_sql(quoted(source_field.name), source_field.dataType)

    @cached_property
    def _as_read(self) -> dict[str, StructField]:
        return fields_by_name(self.rows.schema)


def raw_text_column_name(name: str) -> str:
    """Return the name of the companion column that holds the raw text of column ``name``."""
    return f"{ORIGINAL_TEXT} {name.lower()}"


def configure_file_listing(
    spark: SparkSession, folder: str
) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. By default, Spark launches a task per input path.

    Local file systems are fast enough that listing a few hundred files doesn't justify a Spark job.
    """
    settings = {"parallelism": spark.sparkContext.defaultParallelism}
    if folder.startswith("file:"):
        settings["threshold"] = 1_000
    return use_default_settings(
        spark,
        {
            f"spark.sql.sources.parallelPartitionDiscovery.{key}": settings[key]
            for key in settings
        },
    )


def get_source_fields(
    schema: StructType, *, excluding: Iterable[str] = ()
) -> StructType:
    """Drop reserved and excluded fields from ``schema``. Bronze's own columns replace any of the same name."""
    excluded_names = {
        name.lower() for name in (*LINEAGE_COLUMNS, *INTERNAL_COLUMNS, *excluding)
    }
    return StructType(
        [column for column in schema if column.name.lower() not in excluded_names]
    )


def repartition_oversized_files(rows: DataFrame, sizes: FileSizes) -> DataFrame:
    """Repartition rows from large unsplittable files to avoid straggler tasks.

    ``rows`` must have ``_source_file`` and ``_file_size``. A single task still decompresses each such file,
    but the more expensive downstream steps run on all cores. Rows from other files are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = max(MIN_SPREAD_BYTES, 2 * sizes.total // parallelism)
    if sizes.largest_unsplittable > threshold_bytes:
        is_oversized = (col(FILE_SIZE) > threshold_bytes) & is_unsplittable(
            col(SOURCE_FILE)
        )
        rows = rows.filter(~is_oversized).union(
            rows.filter(is_oversized).repartition(parallelism)
        )
    return rows.drop(FILE_SIZE)


def join_file_metadata(rows: DataFrame, file_metadata: MaterializedFrame) -> DataFrame:
    """Inner join each row to its file's metadata, dropping rows from files that have none.

    ``rows`` must have ``_source_file`` and ``_file_offset``; ``file_metadata`` must have one row per
    ``_source_file``, with ``_file_size``. Small metadata is broadcast to avoid shuffling the rows.
    Otherwise the join key includes a file slice index, which prevents a very large file from
    skewing a single task.
    """
    if file_metadata.size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(file_metadata.rows), SOURCE_FILE).drop(FILE_OFFSET)
    sliced_rows_df = rows.withColumn("_slice", expr(f"{FILE_OFFSET} div {SLICE_BYTES}"))
    sliced_metadata_df = file_metadata.rows.withColumn(
        "_slice", expr(f"explode(sequence(0L, {FILE_SIZE} div {SLICE_BYTES}))")
    )
    joined_df = sliced_rows_df.join(
        sliced_metadata_df.hint("shuffle_hash"), [SOURCE_FILE, "_slice"]
    )
    return joined_df.drop(FILE_OFFSET, "_slice")
