"""Skew-resistant join and running aggregate for data with hot keys."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from lakesmelt.session import checkpoint_dataframe, materialize

JoinType = Literal["inner", "left", "semi"]

MAX_LOOKUP_BYTES = 32 * 1024**2

# Target rows per salt bucket. Only the hottest keys are salted, which bounds the broadcast key list.
# Any key beyond that limit has less than a thousandth of the rows and is joined unsalted.
ROWS_PER_SLICE = 50_000
_MAX_SALT_BUCKETS = 10_000
_MAX_HOT_KEYS = 1_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], salt_by: str, how: JoinType
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, without sending a hot key to a single task.

    The lookup table is materialized and broadcast if it is small enough. Otherwise hot keys are salted
    with the hash of ``salt_by``, and their lookup rows are replicated for each salt bucket.
    """
    lookup = materialize(lookup_df)
    if lookup.size_bytes <= MAX_LOOKUP_BYTES:
        return rows.join(broadcast(lookup.rows), keys, how)

    num_buckets = least(
        ceil(count("*") / ROWS_PER_SLICE), lit(_MAX_SALT_BUCKETS)
    ).alias("_slices")
    hot_keys_df = rows.groupBy(keys).agg(num_buckets).filter("_slices > 1")
    top_keys_df = checkpoint_dataframe(
        hot_keys_df.orderBy(desc("_slices")).limit(_MAX_HOT_KEYS)
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(broadcast(top_keys_df), keys, "left").fillna(1, ["_slices"])
        return joined_df.withColumn("_slice", expr(salt_sql)).drop("_slices")

    salted_df = with_salt(
        rows, f"IF(_slices = 1, 0, pmod(xxhash64({salt_by}), _slices))"
    )
    replicated_df = with_salt(lookup.rows, "explode(sequence(0L, _slices - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_slice"], how).drop(
        "_slice"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    aggregations: Mapping[str, Literal["sum", "max"]],
) -> DataFrame:
    """Add ``earlier_<column>``: the sum or maximum over the key's preceding rows, or null if there are none.

    ``df`` must have one row per key and ``time_col``, with no nulls in either. A window partitioned only
    by key would send all rows of a hot key to one task. Instead, one window runs within each hour and
    another over the hourly aggregates, so both partition sizes are bounded by time.
    """

    def preceding_window(partition_cols: list[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    bucketed_df = checkpoint_dataframe(
        df.withColumn(
            "_hour", expr(f"unix_date(date({time_col})) * 24L + hour({time_col})")
        )
    )
    within_hour_cols = {}
    prior_hours_cols = []
    result_cols = []
    for column, agg_name in aggregations.items():
        aggregate, combine = {
            "sum": (F.sum, _add_ignoring_nulls),
            "max": (F.max, greatest),
        }[agg_name]
        within_hour_cols[f"_within_{column}"] = aggregate(column).over(
            preceding_window([*keys, "_hour"], time_col)
        )
        prior_hours_cols.append(
            aggregate(aggregate(column))
            .over(preceding_window(keys, "_hour"))
            .alias(f"_carried_{column}")
        )
        result_cols.append(
            combine(col(f"_carried_{column}"), col(f"_within_{column}")).alias(
                f"earlier_{column}"
            )
        )
    hourly_df = bucketed_df.groupBy(*keys, "_hour").agg(*prior_hours_cols)
    return (
        bucketed_df.withColumns(within_hour_cols)
        .join(hourly_df.hint("merge"), [*keys, "_hour"])
        .select(*df.columns, *result_cols)
    )


def _add_ignoring_nulls(first: Column, second: Column) -> Column:
    """Add two columns, ignoring nulls like ``sum``. The result is null only if both are null."""
    return coalesce(first + second, first, second)
