"""Dry run of the pipeline on the full source before going live. No schema or table is created."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from lakesmelt.config import RunConfig
from lakesmelt.functions.columns import (
    KEY_COMPLETE,
    all_not_null_sql,
    business_columns,
    quoted,
    resolve_keys,
)
from lakesmelt.operators.bronze import cast_to_discovered_types
from lakesmelt.operators.gold import get_statistic_column_name, get_summarised_columns
from lakesmelt.operators.silver import deduplicate_rows
from lakesmelt.plans.ingest import read_load
from lakesmelt.plans.run import build_generic_mart, silver_rows
from lakesmelt.runs import Run
from lakesmelt.session import new_scratch_folder, disable_variable_substitution
from lakesmelt.sources import open_source


@dataclass(frozen=True)
class TrialReport:
    """Results of a dry run.

    Attributes:
        discovered_columns: Columns that Bronze would have.
        missing_columns: Expected columns that were not discovered.
        bronze_rows: Bronze row count, including duplicates.
        bronze_unclean: Number of Bronze rows with leading or trailing spaces in a checked string column.
        silver_rows: Number of rows that Silver would have.
        flagged_rows: Number of Silver rows with an incomplete key.
        silver_unclean: Number of Silver rows in which a checked string is still empty or untrimmed.
        failed_checks: Names of the failed checks; empty if the source is ready for production.
    """

    discovered_columns: list[str]
    missing_columns: list[str]
    bronze_rows: int
    bronze_unclean: int
    silver_rows: int
    flagged_rows: int
    silver_unclean: int
    failed_checks: list[str]


def trial_run(
    spark: SparkSession, config: RunConfig, expected_columns: Sequence[str] = ()
) -> TrialReport:
    """Run the pipeline's transformations in scratch space and validate each layer against the previous one.

    String checks apply to ``expected_columns`` or, if none are given, to all business string columns.
    """
    scratch_folder = new_scratch_folder(spark, "trial")
    source = open_source(spark, config.source_path, config.source_format)
    with disable_variable_substitution(spark):
        load = read_load(spark, source, config, Run.starting(), None)
        bronze = cast_to_discovered_types(
            _round_trip_parquet(load.rows, f"{scratch_folder}/bronze"), load.schema
        )
        silver = _round_trip_parquet(
            silver_rows(bronze, config), f"{scratch_folder}/silver"
        )
        return _build_trial_report(bronze, silver, config, expected_columns)


def _build_trial_report(
    bronze: DataFrame,
    silver: DataFrame,
    config: RunConfig,
    expected_columns: Sequence[str],
) -> TrialReport:
    gold = build_generic_mart(config)(silver)
    expected_names = {name.lower() for name in expected_columns}
    discovered_names = {name.lower() for name in bronze.columns}
    string_columns = business_columns(bronze.schema, StringType)
    checked_columns = [
        quoted(name)
        for name in string_columns
        if name.lower() in expected_names or not expected_names
    ]
    untrimmed_sql = " OR ".join(
        ["false", *(f"{column} != trim({column})" for column in checked_columns)]
    )
    empty_sql = " OR ".join(
        ["false", *(f"{column} = ''" for column in checked_columns)]
    )
    keys = (
        resolve_keys(silver.schema, config.primary_keys)
        if KEY_COMPLETE in silver.columns
        else []
    )
    flag_sql, key_complete_sql = (
        (KEY_COMPLETE, all_not_null_sql(keys)) if keys else ("true", "true")
    )
    summarised_columns = get_summarised_columns(gold)

    bronze_stats = bronze.selectExpr(
        "count(*) AS rows", f"count_if({untrimmed_sql}) AS unclean"
    ).first()
    silver_stats = silver.selectExpr(
        "count(*) AS rows",
        f"count_if({untrimmed_sql} OR {empty_sql}) AS unclean",
        f"count_if(NOT {flag_sql}) AS flagged",
        f"count_if({flag_sql} != {key_complete_sql}) AS misflagged",
        f"array({', '.join(f'count({quoted(name)})' for name in summarised_columns)}) AS value_counts",
    ).first()
    gold_stats = gold.first()
    gold_counts = [
        gold_stats[get_statistic_column_name(name, "count")]
        for name in summarised_columns
    ]
    missing_columns = [
        name for name in expected_columns if name.lower() not in discovered_names
    ]
    checks = {
        "expected_columns_discovered": not missing_columns,
        "strings_cleaned": silver_stats.unclean == 0,
        "no_duplicates": _has_no_duplicates(silver, keys, config.keep_incomplete_keys),
        "incomplete_keys_flagged": silver_stats.misflagged == 0,
        "gold_counts_match_silver": silver_stats.value_counts == gold_counts,
    }
    return TrialReport(
        discovered_columns=bronze.columns,
        missing_columns=missing_columns,
        bronze_rows=bronze_stats.rows,
        bronze_unclean=bronze_stats.unclean,
        silver_rows=silver_stats.rows,
        flagged_rows=silver_stats.flagged,
        silver_unclean=silver_stats.unclean,
        failed_checks=[name for name, passed in checks.items() if not passed],
    )


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _has_no_duplicates(
    silver: DataFrame, keys: Sequence[str], keep_incomplete_keys: bool
) -> bool:
    if not keys:
        return deduplicate_rows(silver).count() == silver.count()
    keyed_df = silver.filter(KEY_COMPLETE) if keep_incomplete_keys else silver
    key_counts_df = keyed_df.groupBy(*map(quoted, keys)).agg({"*": "count"})
    return key_counts_df.filter(key_counts_df[len(keys)] > 1).isEmpty()
