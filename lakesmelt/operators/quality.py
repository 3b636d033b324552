"""Data quality reports on a Bronze table and the effect of Silver's rules, for choosing keys and repairing data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit
from pyspark.sql.types import StringType

from lakesmelt.config import KeyList
from lakesmelt.functions.columns import (
    INGEST_RUN_ID,
    RESCUED_DATA,
    SOURCE_FILE,
    all_not_null_sql,
    business_columns,
    literal,
    quoted,
    resolve_keys,
)
from lakesmelt.functions.conversions import canonicalize_sql
from lakesmelt.functions.reshape import rows_sql
from lakesmelt.operators.silver import clean_strings

# Whitespace that cleaning does not trim: tab, CR, LF and the no-break space.
_RESIDUAL_WHITESPACE = "\t\r\n\N{NO-BREAK SPACE}"
# HyperLogLog distinct counts use 2**15 registers, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def build_cleanup_report(bronze: DataFrame) -> DataFrame:
    """Count values by cleaning outcome for each run and business string column.

    The null, blank, trimmed and unchanged counts sum to the run's row count. ``residual_values``
    counts values that still have leading or trailing whitespace after cleaning.
    """
    rows = []
    residual_chars = ", ".join(map(literal, _RESIDUAL_WHITESPACE))
    for name in business_columns(bronze.schema, StringType):
        value = quoted(name)
        trimmed = f"trim({quoted(name)})"
        conditions = (
            f"{value} IS NULL",
            f"{trimmed} = ''",
            f"{trimmed} != '' AND {trimmed} != {value}",
            f"{trimmed} != '' AND {trimmed} = {value}",
            f"left({trimmed}, 1) IN ({residual_chars}) OR right({trimmed}, 1) IN ({residual_chars})",
        )
        rows.append(
            [literal(name), *(f"count_if({condition})" for condition in conditions)]
        )
    count_fields = ", ".join(
        f"{kind}_values bigint"
        for kind in ("null", "blank", "trimmed", "unchanged", "residual")
    )
    return bronze.groupBy(INGEST_RUN_ID).agg(
        expr(rows_sql(rows, f"column_name string, {count_fields}"))
    )


def build_rescue_report(bronze: DataFrame) -> DataFrame:
    """Count rescued values and their source files by run and column, with the minimum value as an example.

    Shows when a column's type drifted upstream. The result is empty if no values were rescued.
    """
    rescued = (
        col(RESCUED_DATA)
        if RESCUED_DATA in bronze.columns
        else lit(None).cast("map<string, string>")
    )
    rescued_values = bronze.select(
        INGEST_RUN_ID, SOURCE_FILE, explode(rescued).alias("column_name", "text")
    )
    return rescued_values.groupBy(INGEST_RUN_ID, "column_name").agg(
        count("*").alias("rescued_values"),
        count_distinct(SOURCE_FILE).alias("source_files"),
        F.min("text").alias("example"),
    )


def find_incomplete_keys(bronze: DataFrame, keys: KeyList) -> DataFrame:
    """Return the keys that Silver flags as incomplete, with their null columns and row and file counts."""
    key_columns = resolve_keys(bronze.schema, keys)
    missing_keys_sql = _matching_names_sql(
        {key: f"{quoted(key)} IS NULL" for key in key_columns}
    )
    incomplete_rows = clean_strings(bronze).filter(
        f"NOT {all_not_null_sql(key_columns)}"
    )
    return incomplete_rows.groupBy(*map(quoted, key_columns)).agg(
        expr(missing_keys_sql).alias("missing_keys"),
        count("*").alias("bronze_rows"),
        count_distinct(SOURCE_FILE).alias("source_files"),
        F.min(INGEST_RUN_ID).alias("first_run_id"),
    )


def find_key_conflicts(bronze: DataFrame, keys: KeyList) -> DataFrame:
    """Return the keys with multiple distinct versions after cleaning, and the columns that differ.

    A column differs if its minimum and maximum differ, or if it is null in only some versions.
    This avoids collecting a key's versions or comparing them pairwise.
    """
    key_columns = resolve_keys(bronze.schema, keys)
    value_columns = [
        name for name in business_columns(bronze.schema) if name not in key_columns
    ]
    versions = (
        _normalize_for_comparison(bronze)
        .groupBy(*map(quoted, key_columns + value_columns))
        .agg(count("*").alias("_copies"))
    )
    conflict_conditions = {
        name: "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))".format(
            quoted(name)
        )
        for name in value_columns
    }
    key_stats = versions.groupBy(*map(quoted, key_columns)).agg(
        F.sum("_copies").alias("bronze_rows"),
        count("*").alias("versions"),
        expr(_matching_names_sql(conflict_conditions)).alias("differing_columns"),
    )
    return key_stats.filter(col("versions") > 1)


def evaluate_key_candidates(
    bronze: DataFrame, composite_keys: Iterable[KeyList] = ()
) -> DataFrame:
    """Estimate the Silver row count for each candidate key: every business column and given composite key.

    HyperLogLog sketches let all candidates share one scan without shuffling rows.
    ``incomplete_rows`` is exact.
    """
    candidates = [[name] for name in business_columns(bronze.schema)]
    candidates += [resolve_keys(bronze.schema, keys) for keys in composite_keys]
    rows = []
    for columns in candidates:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        key_hash = f"xxhash64({', '.join(f'{quoted(name)}, {quoted(name)} IS NULL' for name in columns)})"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({key_hash}, {_SKETCH_BITS}))"
        incomplete_count = f"count_if(NOT {all_not_null_sql(columns)})"
        rows.append(
            [
                literal(",".join(columns)),
                "count(*)",
                incomplete_count,
                f"least({estimate}, count(*))",
            ]
        )
    schema = "key_list string, bronze_rows bigint, incomplete_rows bigint, estimated_silver_rows bigint"
    return _normalize_for_comparison(bronze).selectExpr(rows_sql(rows, schema))


def _normalize_for_comparison(bronze: DataFrame) -> DataFrame:
    """Clean strings and canonicalize every column so it can be grouped, sorted and hashed."""
    columns = (
        f"{canonicalize_sql(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
        for field in bronze.schema
    )
    return clean_strings(bronze).selectExpr(*columns)


def _matching_names_sql(conditions: dict[str, str]) -> str:
    """Build SQL for a comma-separated list of the names whose condition is true."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws({', '.join([literal(','), *names])})"
