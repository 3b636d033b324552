"""Publish full rebuilds of the Silver and Gold tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit

from lakesmelt.functions.columns import KEY_COMPLETE, RUN_ID
from lakesmelt.operators.gold import Mart, numeric_summary
from lakesmelt.runs import Run
from lakesmelt.tables.names import TableName
from lakesmelt.tables.replace import replace_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverCounts:
    """Row counts for a Silver table. ``flagged_rows`` is ``None`` for keyless tables."""

    rows: int = 0
    flagged_rows: int | None = None


def publish_silver(silver_df: DataFrame, table: TableName) -> SilverCounts:
    """Replace the Silver table with the result of ``to_silver``, counting rows as they are written."""
    if not silver_df.columns:
        # Dropping null columns can leave an empty schema, but Parquet requires at least one column.
        silver_df = silver_df.withColumn("_no_columns", lit(True))
    observation = Observation()
    replace_table(
        silver_df.observe(observation, *_build_count_expressions(silver_df)), table
    )
    counts = SilverCounts(**observation.get)
    _log.info("%s now has %d rows", table, counts.rows)
    return counts


def count_silver(silver_df: DataFrame) -> SilverCounts:
    """Count the rows of an existing Silver table."""
    return SilverCounts(
        **silver_df.agg(*_build_count_expressions(silver_df)).first().asDict()
    )


def publish_gold(
    silver_df: DataFrame, table: TableName, run: Run, mart: Mart = numeric_summary
) -> DataFrame:
    """Replace the Gold table with ``mart(silver_df)`` plus a run ID column, and return the new table."""
    replace_table(mart(silver_df).withColumn(RUN_ID, lit(run.id)), table)
    return silver_df.sparkSession.table(table.sql)


def _build_count_expressions(silver_df: DataFrame) -> list[Column]:
    flagged_exprs = (
        [expr(f"count_if(NOT {KEY_COMPLETE}) AS flagged_rows")]
        if KEY_COMPLETE in silver_df.columns
        else []
    )
    return [expr("count(1) AS rows"), *flagged_exprs]
