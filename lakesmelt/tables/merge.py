"""Incrementally merge new Bronze loads into a Silver table.

Keyed and keyless merges both match a full rebuild, regardless of load order or replays. To find matches,
only the identifying columns of existing rows are read, as the probe side of a hash join with the load.
New rows go into new partitions, and an existing partition is rewritten only if a row in it may be replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, struct
from pyspark.sql.types import StructType

from lakesmelt.config import KeyList
from lakesmelt.errors import SchemaError
from lakesmelt.functions.columns import (
    ARRIVAL,
    DIGEST,
    INGEST_TS,
    KEY_COMPLETE,
    MERGE,
    SLICE,
    SOURCE_FILE,
    quoted,
    resolve_keys,
)
from lakesmelt.functions.conversions import (
    canonicalize_sql,
    infer_common_schema,
    conform_to_schema,
)
from lakesmelt.functions.types import fold_case
from lakesmelt.operators import skew
from lakesmelt.operators.silver import (
    clean_strings,
    flag_complete_keys,
    get_latest_per_key,
    with_digest,
)
from lakesmelt.session import checkpoint_dataframe, materialize
from lakesmelt.tables.names import TableName
from lakesmelt.tables.sliced import PartitionedTable

_MERGE_KEY = "_merge_key"


def upsert_silver(
    load: DataFrame,
    silver: TableName,
    keys: KeyList,
    *,
    start_over: bool = False,
    rank_by_name: bool = False,
) -> PartitionedTable:
    """Upsert a load into a keyed Silver table, keeping the highest-ranked version of each key.

    ``start_over`` discards existing rows and treats this as the first load. ``rank_by_name`` is passed to
    ``get_latest_per_key`` and must be the same for all loads of a table.
    """
    key_columns = resolve_keys(load.schema, keys)
    if not key_columns:
        raise SchemaError(
            "an upsert needs key columns; without keys, use append_new_tuples"
        )
    cleaned_df = flag_complete_keys(clean_strings(load), key_columns)
    return upsert(
        cleaned_df,
        silver,
        key_columns,
        start_over=start_over,
        rank_by_name=rank_by_name,
    )


def upsert(
    source_df: DataFrame,
    name: TableName,
    keys: Sequence[str],
    *,
    start_over: bool = False,
    rank_by_name: bool = False,
) -> PartitionedTable:
    """Upsert ``source_df``, keeping the existing or incoming row that ``get_latest_per_key`` ranks highest per key."""
    table, source_df = _prepare_upsert(source_df, name, start_over)
    keys = resolve_keys(source_df.schema, keys)
    if table is None:
        return PartitionedTable.create(
            _repartition_by_key_range(
                get_latest_per_key(source_df, keys, rank_by_name), keys
            ),
            name,
        )

    join_key = _build_null_safe_join_key(source_df, keys)
    row_version = struct(
        *(
            [
                column
                for column in (INGEST_TS, SOURCE_FILE)
                if column in source_df.columns
            ]
            or [lit(0)]
        )
    )
    source_versions_df = _with_hash_join_hint(
        source_df.groupBy(join_key).agg(F.max(row_version).alias("_newest"))
    )
    existing_df = table.read().select(join_key, row_version.alias("_age"), MERGE, SLICE)
    matched_df = checkpoint_dataframe(
        existing_df.join(source_versions_df, _MERGE_KEY).selectExpr(
            _MERGE_KEY, MERGE, SLICE, "_age <= _newest AS contested"
        )
    )
    matched_partitions = (
        matched_df.groupBy(MERGE, SLICE).agg(bool_or("contested")).collect()
    )
    partitions_to_rewrite = [
        (str(merge_id), str(slice_id))
        for merge_id, slice_id, needs_rewrite in matched_partitions
        if needs_rewrite
    ]

    rewrite_df = table.read(partitions_to_rewrite).drop(MERGE, SLICE)
    latest_df = get_latest_per_key(
        filter_by_keys(rewrite_df, keys, source_versions_df).union(source_df),
        keys,
        rank_by_name,
    )
    if len(partitions_to_rewrite) < len(matched_partitions):
        latest_df = filter_by_keys(
            latest_df,
            keys,
            matched_df.filter(~table.holds(partitions_to_rewrite)),
            "anti",
        )
    # Unmatched rows in rewritten partitions are copied as is, without a shuffle.
    table.merge(
        _repartition_by_key_range(latest_df, keys).union(
            filter_by_keys(rewrite_df, keys, source_versions_df, "anti")
        ),
        partitions_to_rewrite,
    )
    return table


def append_new_tuples(
    load: DataFrame, silver: TableName, *, start_over: bool = False
) -> PartitionedTable:
    """Clean and deduplicate a load's business tuples, appending those not yet in a keyless Silver table.

    ``start_over`` discards existing rows and treats this as the first load. Tuples are compared by
    ``_digest``, and ``_arrival`` records the ID of the merge that inserted each one.
    """
    table, source_df = _prepare_upsert(
        clean_strings(load), silver, start_over, DIGEST, ARRIVAL
    )
    deduplicated_df = get_latest_per_key(with_digest(source_df), [DIGEST])
    if table is None:
        return PartitionedTable.create(
            deduplicated_df.withColumn(ARRIVAL, lit(0).cast("bigint")), silver
        )

    deduplicated_df = checkpoint_dataframe(deduplicated_df)
    existing_digests_df = (
        table.read()
        .select(DIGEST)
        .join(_with_hash_join_hint(deduplicated_df.select(DIGEST)), DIGEST, "semi")
    )
    new_df = deduplicated_df.join(
        existing_digests_df.hint("shuffle_hash"), DIGEST, "anti"
    )
    table.merge(new_df.withColumn(ARRIVAL, lit(table.next_merge()).cast("bigint")))
    return table


def materialize_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Eagerly compute the distinct values of ``keys`` in ``df``, for use with ``filter_by_keys``."""
    return _with_hash_join_hint(
        df.select(_build_null_safe_join_key(df, keys)).distinct()
    )


def filter_by_keys(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``keys_df`` from ``materialize_distinct_keys``."""
    return (
        df.select("*", _build_null_safe_join_key(df, keys))
        .join(keys_df, _MERGE_KEY, how)
        .drop(_MERGE_KEY)
    )


def _build_null_safe_join_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Combine ``keys`` into one struct column so that nulls compare equal in a join."""
    fields = (
        f"{canonicalize_sql(quoted(key), df.schema[key].dataType)} AS k{index}"
        for index, key in enumerate(keys)
    )
    return expr(f"struct({', '.join(fields)})").alias(_MERGE_KEY)


def _repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign one key range per task, and thus per table partition, so updates to nearby keys rewrite few partitions."""
    return df.repartitionByRange(
        *(expr(canonicalize_sql(quoted(key), df.schema[key].dataType)) for key in keys)
    )


def _with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Materialize already distinct keys and hint them as the build side of a hash join, broadcast if small enough."""
    materialized = materialize(keys_df)
    return materialized.rows.hint(
        "broadcast"
        if materialized.size_bytes <= skew.MAX_LOOKUP_BYTES
        else "shuffle_hash"
    )


def _prepare_upsert(
    source_df: DataFrame, name: TableName, start_over: bool, *metadata_columns: str
) -> tuple[PartitionedTable | None, DataFrame]:
    """Return the target table and ``source_df`` conformed to its schema, minus the merge's ``metadata_columns``.

    If the table must be rebuilt, because it was not written by merges or its schema has to evolve,
    return ``None`` and the union of the existing and incoming rows.
    """
    spark = source_df.sparkSession
    table = None if start_over else PartitionedTable.open(spark, name)
    if table is None and (start_over or not spark.catalog.tableExists(name.sql)):
        return None, source_df
    existing_df = spark.table(name.sql).drop(MERGE, SLICE, *metadata_columns)
    fields = infer_common_schema(
        [(df, fold_case(df.schema)) for df in (existing_df, source_df)]
    )
    schema = StructType(sorted(fields, key=lambda field: field.name == KEY_COMPLETE))
    if table is None or schema != fold_case(existing_df.schema):
        return None, conform_to_schema(existing_df, schema).union(
            conform_to_schema(source_df, schema)
        )
    return table, conform_to_schema(source_df, schema)
