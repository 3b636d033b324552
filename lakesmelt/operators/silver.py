"""Silver layer: clean strings, deduplicate Bronze rows and flag incomplete keys.

Deduplication uses an aggregation to handle skew. Each task partially aggregates before the shuffle, so
a hot key costs one shuffled row per task, even with a third of the table's rows, as the null key can have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from lakesmelt.config import KeyList
from lakesmelt.errors import SchemaError
from lakesmelt.functions.columns import (
    DIGEST,
    INGEST_TS,
    KEY_COMPLETE,
    SOURCE_FILE,
    all_not_null_sql,
    business_columns,
    has_source_columns,
    quoted,
    quote_identifiers,
    resolve_keys,
)
from lakesmelt.functions.conversions import (
    to_text_sql,
    canonicalize_sql,
    replace_columns,
)
from lakesmelt.functions.types import contains, in_name_order

_ALL_TECHNICAL_MESSAGE = (
    "all columns are technical, so every row would be a duplicate; declare keys"
)


def to_silver(
    bronze: DataFrame,
    keys: KeyList = (),
    *,
    keep_incomplete_keys: bool = False,
    drop_null_columns: bool = False,
    rank_by_name: bool = False,
) -> DataFrame:
    """Clean strings, then deduplicate by key, or by all business columns if no keys are given.

    Nulls compare equal, so rows with a null key are deduplicated too, unless ``keep_incomplete_keys``
    is set. When keys are given, ``_dq_pk_complete`` flags rows whose key columns are all non-null.
    See ``get_latest_per_key`` for how each key's row is selected and for ``rank_by_name``.
    """
    key_columns = resolve_keys(bronze.schema, keys)
    cleaned = clean_strings(
        drop_all_null_columns(bronze, keep=key_columns) if drop_null_columns else bronze
    )
    if not key_columns:
        return deduplicate_rows(cleaned)
    if not keep_incomplete_keys:
        return flag_complete_keys(
            get_latest_per_key(cleaned, key_columns, rank_by_name), key_columns
        )
    has_key = expr(all_not_null_sql(key_columns))
    combined = get_latest_per_key(
        cleaned.filter(has_key), key_columns, rank_by_name
    ).union(cleaned.filter(~has_key))
    return flag_complete_keys(combined, key_columns)


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim top-level business string columns and convert empty strings to null.

    Only U+0020 is trimmed: tabs, no-break spaces and strings nested in arrays or structs are unchanged.
    """
    string_columns = business_columns(df.schema, StringType)
    return replace_columns(
        df, {name: f"nullif(trim({quoted(name)}), '')" for name in string_columns}
    )


def drop_all_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the business columns that are null in every row. Finding them requires one scan."""
    candidates = [name for name in business_columns(df.schema) if name not in keep]
    if not candidates:
        return df
    counts = df.selectExpr(*(f"count({quoted(name)})" for name in candidates)).first()
    return df.drop(
        *(name for name, count in zip(candidates, counts, strict=True) if count == 0)
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all business columns, keeping the technical columns of the latest duplicate."""
    columns = business_columns(df.schema)
    if not columns and has_source_columns(df.schema) and not df.isEmpty():
        raise SchemaError(_ALL_TECHNICAL_MESSAGE)
    return get_latest_per_key(df, columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], rank_by_name: bool = False
) -> DataFrame:
    """Return the latest full row per key, ranked by ``_ingest_ts``, ``_source_file``, then the other columns.

    Nulls sort lowest and NaN highest. The selection depends only on values, so it is deterministic
    across task retries and rebuilds.

    The other columns break ties in schema order, which for discovered columns is first-seen order.
    ``rank_by_name`` orders columns and nested fields by name instead, with technical columns last.
    """
    sort_exprs = {
        field.name: canonicalize_sql(quoted(field.name), field.dataType, rank_by_name)
        for field in df.schema
        if contains(field.dataType, MapType, VariantType)
        or (rank_by_name and not in_name_order(field.dataType))
    }
    value_columns = [
        name for name in df.columns if name not in keys or name in sort_exprs
    ]
    if rank_by_name:
        business_names = set(business_columns(df.schema))
        value_columns.sort(key=lambda name: (name not in business_names, name.lower()))
    sort_columns = list(
        dict.fromkeys(
            name
            for name in (INGEST_TS, SOURCE_FILE, *value_columns)
            if name in value_columns
        )
    )
    if not sort_columns:
        return df.distinct()
    row_struct = f"struct({quote_identifiers(sort_columns)})"
    sort_key = f"struct({', '.join(sort_exprs.get(name, quoted(name)) for name in sort_columns)})"
    latest_sql = (
        f"max_by({row_struct}, {sort_key})" if sort_exprs else f"max({row_struct})"
    )
    # Without keys, all rows form one group. Group by a constant so that an empty table yields no rows.
    by_key = df.groupBy(
        [expr(sort_exprs.get(key, quoted(key))) for key in keys] or lit(True)
    )
    latest_rows = by_key.agg(expr(f"{latest_sql} AS _latest"))
    return latest_rows.selectExpr(
        *(
            ("_latest." if name in value_columns else "") + quoted(name)
            for name in df.columns
        )
    )


def prune_columns_for_ranking(
    df: DataFrame, keys: KeyList, columns: KeyList
) -> DataFrame:
    """Drop the columns that cannot affect the values of ``columns`` in each key's latest row.

    Rows are compared column by column, so any column after the last requested one can only break
    ties between rows that already match on all requested columns.
    """
    last_index = max(map(df.columns.index, resolve_keys(df.schema, columns)))
    required_columns = {
        *df.columns[: last_index + 1],
        *resolve_keys(df.schema, keys),
        INGEST_TS,
        SOURCE_FILE,
    }
    return df.drop(*(name for name in df.columns if name not in required_columns))


def with_digest(df: DataFrame) -> DataFrame:
    """Add ``_digest``: a SHA-256 hash of the business columns, which takes 32 bytes regardless of row width."""
    fields = StructType([df.schema[name] for name in business_columns(df.schema)])
    if not fields:
        raise SchemaError(_ALL_TECHNICAL_MESSAGE)
    values = ", ".join(
        f"{canonicalize_sql(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
        for field in fields
    )
    return df.withColumn(
        DIGEST, expr(f"unhex(sha2({to_text_sql(f'struct({values})', fields)}, 256))")
    )


def flag_complete_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_dq_pk_complete``: true if all key columns are non-null."""
    return df.withColumn(KEY_COMPLETE, expr(all_not_null_sql(keys)))
