"""Tests for operator scalability on large and skewed data: scans, shuffles and partition balance."""

from __future__ import annotations

import gzip
import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from lakesmelt import launch, numeric_summary, to_silver
from lakesmelt.jobs.lake import read_table
from lakesmelt.operators import requests, skew
from lakesmelt.session import requiring
from lakesmelt.sources import files, open_source, read_source
from tests.comparing import (
    assert_rows,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
)


@pytest.mark.parametrize("keys", ["id", ""])
def test_silver_shuffles_once_after_partial_aggregation(spark, sample_lake, keys):
    plan = get_physical_plan(
        to_silver(read_table(spark, sample_lake, "bronze_payments"), keys)
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_max" in pre_shuffle_plan


def test_gold_scan_prunes_unused_columns(spark, sample_lake):
    plan = get_physical_plan(
        numeric_summary(read_table(spark, sample_lake, "bronze_payments"))
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:bigint,amount:double,quantity:int>"
    ]


def test_launch_lists_source_once_then_scans_only_new_files(
    spark, dataset, monkeypatch
):
    dataset.land("a.csv", "id\n1\n")
    launch(spark, dataset.path, **dataset.target)
    new_file = dataset.land("b.csv", "id\n2\n")
    scanned_paths = []
    original_scan = files.Source.scan

    def spy_scan(source: files.Source, *args, **kwargs):
        scanned_paths.append(source.paths)
        return original_scan(source, *args, **kwargs)

    monkeypatch.setattr(files.Source, "scan", spy_scan)
    launch(spark, dataset.path, **dataset.target)
    assert (scanned_paths[0], set(scanned_paths[1:])) == (None, {(f"file:{new_file}",)})


def test_csv_header_mapping_avoids_shuffle(spark, dataset):
    dataset.land("small.csv", "a,b\n1,2\n")
    dataset.land("large.csv", "b,a\n2,1\n4,3\n")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        read_source(spark, open_source(spark, dataset.path)).rows
    )


def test_wide_csv_columns_are_matched_by_name(spark, dataset):
    for name, indices in {"up": range(600), "down": range(599, -1, -1)}.items():
        dataset.land(
            f"{name}.csv",
            ",".join(f"c{i}" for i in indices) + "\n" + ",".join(map(str, indices)),
        )
    df = read_source(spark, open_source(spark, dataset.path)).rows
    assert_rows(df.select("c0", "c17", "c599"), [("0", "17", "599")] * 2)


@pytest.mark.parametrize(
    ("extension", "header", "record"),
    [("csv", "n\n", "{}\n"), ("json", "", '{{"n": {}}}\n')],
)
def test_oversized_gzip_file_is_repartitioned(
    spark, dataset, monkeypatch, extension, header, record
):
    monkeypatch.setattr(files, "MIN_SPREAD_BYTES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    for name, values in {"large": range(4000), "small": [-1]}.items():
        dataset.land(
            f"{name}.{extension}.gz",
            gzip.compress((header + "".join(map(record.format, values))).encode()),
        )
    df = read_source(spark, open_source(spark, dataset.path)).rows
    assert get_max_partition_fraction(df) < 0.2
    assert_rows(df.selectExpr("int(n)"), [(value,) for value in range(-1, 4000)])


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5900 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS fact")
    with requiring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = skew.lookup_join(df, lookup_df, ["key"], "id", how)
        assert get_max_partition_fraction(joined_df) < 0.25
    assert_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_hourly_bucketed_running_aggregates_match_reference(spark):
    rng, start = Random(5), datetime(1969, 12, 31, 21)
    steps = [(key, step) for key in "ab" for step in rng.sample(range(90), 40)]
    events = [
        (key, start + timedelta(minutes=20 * step), rng.choice([None, -3, 8]))
        for key, step in steps
    ]
    expected = []
    for key, timestamp, size in events:
        preceding = [
            event[2]
            for event in events
            if event[0] == key and event[1] < timestamp and event[2] is not None
        ]
        expected.append(
            (
                key,
                timestamp,
                size,
                size,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    df = create_df(
        spark, "key string, time timestamp_ntz, size int", *events
    ).withColumn("peak", col("size"))
    assert_rows(
        skew.with_preceding_aggregates(
            df, ["key"], "time", {"size": "sum", "peak": "max"}
        ),
        expected,
    )


def test_compute_workloads_scans_inventory_once(spark, sample_lake):
    inventory_df = read_table(spark, sample_lake, "lake_files")
    rows_read = spark.sparkContext.accumulator(0)
    tracked_df = spark.createDataFrame(
        inventory_df.rdd.filter(lambda _: rows_read.add(1) is None), inventory_df.schema
    )
    requests.compute_workloads(
        read_table(spark, sample_lake, "run_requests"), tracked_df
    ).collect()
    assert rows_read.value == inventory_df.count()
