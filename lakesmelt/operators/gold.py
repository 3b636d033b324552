"""Gold layer: summaries driven only by the Silver schema. Each aggregates all columns in a single pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StructType,
)

from lakesmelt.functions.columns import (
    INGEST_RUN_ID,
    RUN_ID,
    business_columns,
    literal,
    quoted,
)
from lakesmelt.functions.reshape import rows_sql
from lakesmelt.operators.silver import clean_strings

Mart = Callable[[DataFrame], DataFrame]
"""A transformation from a Silver table to its Gold table."""

# Default column types, statistics and fallback column for the generic summary.
SUMMARY_TYPES = (IntegerType, LongType, FloatType, DoubleType)
STATISTICS = ("count", "avg", "min", "max")
ROW_COUNT = "row_count"

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def get_numeric_columns(
    schema: StructType, *, all_numeric_types: bool = False
) -> list[str]:
    """Return the numeric business columns that Gold summarises, including key columns."""
    return business_columns(
        schema, *((NumericType,) if all_numeric_types else SUMMARY_TYPES)
    )


def get_statistic_column_name(column: str, statistic: str) -> str:
    """Return the Gold column name for one statistic of a column."""
    return f"{column}__{statistic}"


def get_summary_column_names(*columns: str) -> list[str]:
    """Return the Gold column names for all statistics of the given columns."""
    return [
        get_statistic_column_name(column, statistic)
        for column in columns
        for statistic in STATISTICS
    ]


def numeric_summary(silver: DataFrame, *, all_numeric_types: bool = False) -> DataFrame:
    """Return one row with the count, average, minimum and maximum of each numeric business column.

    Nulls are ignored. NaN is counted, sorts highest and makes the average NaN. A table without
    numeric columns gets ``row_count`` instead. Supports streaming.
    """
    measures = [
        f"{statistic}({quoted(column)}) AS {quoted(get_statistic_column_name(column, statistic))}"
        for column in get_numeric_columns(
            silver.schema, all_numeric_types=all_numeric_types
        )
        for statistic in STATISTICS
    ]
    return silver.selectExpr(*(measures or [f"count(*) AS {ROW_COUNT}"]))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the ``numeric_summary`` rows of disjoint subsets of a table into one overall summary."""
    measures = []
    for column in get_summarised_columns(summaries):
        count_col, avg_col, min_col, max_col = map(
            quoted, get_summary_column_names(column)
        )
        measures += [
            f"coalesce(sum({count_col}), 0) AS {count_col}",
            f"try_divide(sum({avg_col} * {count_col}), sum({count_col})) AS {avg_col}",
            f"min({min_col}) AS {min_col}",
            f"max({max_col}) AS {max_col}",
        ]
    return summaries.selectExpr(
        *(measures or [f"coalesce(sum({ROW_COUNT}), 0) AS {ROW_COUNT}"])
    )


def get_summarised_columns(summary: DataFrame) -> list[str]:
    """Return the names of the Silver columns included in a ``numeric_summary``."""
    suffix = get_statistic_column_name("", "count")
    return [
        name.removesuffix(suffix) for name in summary.columns if name.endswith(suffix)
    ]


def unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot the ``numeric_summary`` row into one row per column, which suits wide tables."""
    rows = [
        [
            literal(column),
            *(
                quoted(get_statistic_column_name(column, statistic))
                for statistic in STATISTICS
            ),
        ]
        for column in get_summarised_columns(summary)
    ]
    schema = "column_name string, value_count bigint, value_avg double, value_min double, value_max double"
    return summary.selectExpr(rows_sql(rows, schema))


def quantile_summary(silver: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each numeric business column, ignoring nulls and NaN.

    Mergeable sketches avoid a global sort. Each estimate is an actual value from the column,
    with a relative rank error of at most ``1 / accuracy``.
    """
    rows = []
    for column in get_numeric_columns(silver.schema):
        value = f"nanvl(double({quoted(column)}), NULL)"
        percentiles = (
            f"percentile_approx({value}, array{tuple(QUANTILES.values())}, {accuracy})"
        )
        rows.append(
            [
                literal(column),
                f"count({value})",
                *(f"{percentiles}[{i}]" for i in range(len(QUANTILES))),
            ]
        )
    schema = "column_name string, value_count bigint, " + ", ".join(
        f"{name} double" for name in QUANTILES
    )
    return silver.selectExpr(rows_sql(rows, schema))


def build_summary_history(bronze: DataFrame) -> DataFrame:
    """Return the row count and ``numeric_summary`` of a keyless Silver table as of each run.

    A distinct record is added to Silver by the first run that loads it and is never removed. Bronze is
    therefore deduplicated once and pre-aggregated per run before the running aggregates are computed.
    """
    columns = get_numeric_columns(bronze.schema)
    by_record = clean_strings(bronze).groupBy(
        *map(quoted, business_columns(bronze.schema))
    )
    first_seen = by_record.agg(F.min(INGEST_RUN_ID).alias(RUN_ID)).withColumn(
        "_arrived", lit(True)
    )
    # A run that loaded only duplicates has no new records but still needs an output row.
    runs = bronze.select(col(INGEST_RUN_ID).alias(RUN_ID)).distinct()

    cumulative_window = Window.orderBy(RUN_ID).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measures = [F.sum(F.count("_arrived")).over(cumulative_window).alias("silver_rows")]
    for column in columns:
        value = col(quoted(column))
        count = F.sum(F.count(value)).over(cumulative_window)
        running_stats = {
            "count": count,
            "avg": try_divide(
                F.sum(F.sum(value.cast("double"))).over(cumulative_window), count
            ),
            "min": F.min(F.min(value)).over(cumulative_window),
            "max": F.max(F.max(value)).over(cumulative_window),
        }
        measures += [
            running_stats[statistic].alias(get_statistic_column_name(column, statistic))
            for statistic in STATISTICS
        ]
    return (
        first_seen.unionByName(runs, allowMissingColumns=True)
        .groupBy(RUN_ID)
        .agg(*measures)
    )
