"""Running the same job for several datasets side by side, so that small ones fill the cluster's gaps."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lakesmelt.config import RunConfig
from lakesmelt.errors import ConfigError
from lakesmelt.plans.run import RunSummary, run_layers, tables_of
from lakesmelt.session import fork_session
from lakesmelt.tables.replace import refresh_tables


def run_many(
    spark: SparkSession, configs: Sequence[RunConfig], *, at_once: int = 4
) -> list[RunSummary]:
    """Run all three layers for each dataset, and return the summaries in input order.

    A failed dataset doesn't stop the others. After all runs finish, failures are raised together
    as an ``ExceptionGroup``; summaries of successful runs remain available in their audit trails.
    """
    dataset_tables = [tables_of(spark, config) for config in configs]
    duplicate_targets = [
        name
        for name, count in Counter(
            str(tables.bronze).lower() for tables in dataset_tables
        ).items()
        if count > 1
    ]
    if duplicate_targets:
        raise ConfigError(
            f"several datasets would write {', '.join(duplicate_targets)}"
        )

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run_layers),
                fork_session(spark),
                config,
            )
            for config in configs
        ]
    failures = {}
    for tables, future in zip(dataset_tables, futures, strict=True):
        refresh_tables(spark, *tables)
        if future.exception():
            failures[str(tables.bronze)] = future.exception()
    if failures:
        raise ExceptionGroup(
            f"the runs for {', '.join(failures)} failed", list(failures.values())
        )
    return [future.result() for future in futures]
