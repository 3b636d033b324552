"""Shared fixtures: the Spark session, input data lakes for job tests, and a fresh dataset per test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_lake
from tests.dataset import Dataset

_FAST_JVM_OPTIONS = "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny queries, which gain nothing from large buffers or the optimising JIT.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_lake() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward_lake(sample_lake: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_lake.write(
        odd_lake.tables(), sample_lake, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_lake(sample_lake: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_lake.write(
        dict.fromkeys(odd_lake.tables(), []),
        sample_lake,
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture(params=["sample_lake", "awkward_lake", "empty_lake"])
def lake(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(spark: SparkSession, tmp_path: Path) -> Dataset:
    return Dataset(spark, tmp_path)
