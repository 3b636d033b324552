"""Spark session utilities: shared scratch space, checkpointing and temporary config overrides."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesmelt.errors import ConfigError
from lakesmelt.functions.columns import quote_identifiers


@dataclass(frozen=True)
class MaterializedFrame:
    """A checkpointed DataFrame and its size as JSON, used to decide whether to broadcast it."""

    rows: DataFrame
    size_bytes: int


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lakesmelt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a table, schema or folder name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/lakesmelt/{generate_unique_name(prefix)}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> MaterializedFrame:
    """Checkpoint ``df`` and measure its size in the same pass."""
    observation = Observation()
    size_expr = expr(
        f"coalesce(sum(octet_length(to_json(struct({quote_identifiers(df.columns)})))), 0) AS size"
    )
    checkpointed_df = checkpoint_dataframe(df.observe(observation, size_expr))
    return MaterializedFrame(checkpointed_df, observation.get["size"])


@contextmanager
def requiring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply settings required for correctness within a ``with`` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Temporarily apply tuning defaults. Unlike ``requiring``, this keeps values already set on the session."""
    return requiring(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def disable_variable_substitution(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent Spark from expanding ``${...}`` in source column names to a config value or secret."""
    return requiring(spark, {"spark.sql.variable.substitute": False})


def fork_session(
    spark: SparkSession, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Create a session with an isolated copy of ``spark``'s configuration, overridden by ``settings``."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, str(value))
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return session


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of report rows, such as run summaries or the columns of a schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
