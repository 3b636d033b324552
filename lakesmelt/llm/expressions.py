"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from lakesmelt.functions.columns import quoted


def column(name: str) -> Column:
    """Return a column by its literal name, which may contain dots."""
    return col(quoted(name))


def unpack_row(packed_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Flatten the ``row`` struct, used to avoid column name collisions, and add ``value`` as column ``name``."""
    row_cols = [
        col("row")[col_name].alias(col_name)
        for col_name in packed_df.select("row.*").drop(name).columns
    ]
    return packed_df.select("row", value.alias("value")).select(
        *row_cols, col("value").alias(name)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A direct reference in a lambda is evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n), avoiding the O(n^2) cost of appending to an array."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)
