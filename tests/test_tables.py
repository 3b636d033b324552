"""Tests for table replacement and merging, including recovery from interrupted writes."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakesmelt import SchemaError, to_silver
from lakesmelt.operators import skew
from lakesmelt.tables import TableName, layer_tables, sliced
from lakesmelt.tables.merge import append_new_tuples, upsert, upsert_silver
from lakesmelt.tables.publish import SilverCounts, count_silver, publish_silver
from lakesmelt.tables.replace import replace_table, generate_staging_name
from tests.comparing import assert_rows, create_df
from tests.dataset import SimulatedCrash

VERSIONED_SCHEMA = "`the.id` int, name string, _ingest_ts int"
LOADS = (
    [(1, "old", 1), (None, "x", 1), (2, " same", 1)],
    [(1, None, 2), (None, "y", 0), (2, "same", 2), (3, "", 2)],
)
MERGE_FUNCTIONS = [append_new_tuples, lambda df, table: upsert(df, table, ["id"])]


def stored(spark: SparkSession, table: TableName) -> DataFrame:
    """Read a merged table without its merge metadata columns."""
    return spark.table(table.sql).drop("_merge", "_slice", "_digest", "_arrival")


@pytest.fixture
def silver(dataset) -> TableName:
    return dataset.empty_layers().silver


def test_layer_table_names_use_prefix_and_table_name(spark):
    assert list(map(str, layer_tables(spark, "main", "shop", "sales"))) == [
        "spark_catalog.shop_bronze.sales",
        "spark_catalog.shop_silver.sales",
        "spark_catalog.shop_gold.sales_summary",
    ]
    assert (
        layer_tables(spark, "other", "a b", "c`; --").bronze.sql
        == "`other`.`a b_bronze`.`c``; --`"
    )


def test_replace_table_supports_reading_from_target(spark, silver):
    replace_table(spark.range(3), silver)
    replace_table(
        spark.table(silver.sql).selectExpr("string(sum(id)) AS total"), silver
    )
    assert spark.table(silver.sql).first().asDict() == {"total": "3"}
    assert [table.name for table in spark.catalog.listTables(silver.schema)] == [
        silver.name
    ]


def test_failed_write_preserves_existing_table(spark, silver):
    replace_table(spark.range(3), silver)
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) AS id"),
            silver,
        )
    assert spark.table(silver.sql).count() == 3
    replace_table(spark.range(1), silver)
    assert spark.table(silver.sql).count() == 1


@pytest.mark.parametrize(
    ("keys", "expected"), [("the.id", SilverCounts(4, 1)), ("", SilverCounts(6, None))]
)
def test_write_metrics_match_table_counts(spark, silver, keys, expected):
    counts = publish_silver(
        to_silver(create_df(spark, VERSIONED_SCHEMA, *LOADS[0], *LOADS[1]), keys),
        silver,
    )
    assert counts == count_silver(spark.table(silver.sql)) == expected


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, silver):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = to_silver(spark.range(50_000).selectExpr("id % 30000 AS id"), "id")
    counts = publish_silver(df.mapInArrow(fail_first_attempt, df.schema), silver)
    assert counts == count_silver(spark.table(silver.sql)) == SilverCounts(30_000, 0)


@pytest.mark.parametrize("loads", list(permutations(LOADS)))
def test_reordered_and_replayed_upserts_match_full_rebuild(spark, silver, loads):
    for batch in (*loads, loads[0]):
        upsert_silver(create_df(spark, VERSIONED_SCHEMA, *batch), silver, "the.id")
    assert_rows(
        stored(spark, silver),
        to_silver(
            create_df(spark, VERSIONED_SCHEMA, *LOADS[0], *LOADS[1]), "the.id"
        ).collect(),
    )


def test_upsert_adds_columns_and_widens_types(spark, silver):
    upsert_silver(create_df(spark, "id int, n int", (1, 1), (2, 2)), silver, "id")
    upsert_silver(
        create_df(spark, "note string, ID bigint, n double", ("x", 2, 2.5)),
        silver,
        "id",
    )
    assert_rows(stored(spark, silver), [(1, 1.0, None, True), (2, 2.5, "x", True)])


def test_upsert_completes_interrupted_table_replacement(spark, silver):
    upsert_silver(spark.range(2), generate_staging_name(silver), "id")
    upsert_silver(spark.range(2, 3), silver, "id")
    assert spark.table(silver.sql).count() == 3


def test_upsert_requires_keys(spark, silver):
    with pytest.raises(SchemaError, match="needs key columns"):
        upsert_silver(spark.range(1), silver, "")


def test_appends_new_rows_without_rewriting_existing_files(spark, silver):
    append_new_tuples(create_df(spark, VERSIONED_SCHEMA, *LOADS[0]), silver)
    initial_files = set(spark.table(silver.sql).inputFiles())
    for batch in (LOADS[1], LOADS[1]):
        append_new_tuples(create_df(spark, VERSIONED_SCHEMA, *batch), silver)
    expected_df = to_silver(
        create_df(spark, VERSIONED_SCHEMA, *LOADS[0], *LOADS[1])
    ).drop("_ingest_ts")
    assert_rows(stored(spark, silver).drop("_ingest_ts"), expected_df.collect())
    assert initial_files < set(spark.table(silver.sql).inputFiles())


def test_append_deduplicates_after_schema_evolution(spark, silver):
    append_new_tuples(create_df(spark, "n int", (1,)), silver)
    append_new_tuples(
        create_df(spark, "note string, n double", (" ", 1.0), ("x", 1.0)), silver
    )
    assert_rows(stored(spark, silver), [(1.0, None), (1.0, "x")])


def test_small_upsert_rewrites_only_affected_files(spark, silver):
    def make_batch(keys: range, ingest_ts: int):
        return create_df(
            spark,
            VERSIONED_SCHEMA,
            *((key, f"at {ingest_ts}", ingest_ts) for key in keys),
        )

    batches = [make_batch(range(start, start + 100), 5) for start in (0, 100, 200)]
    file_snapshots = [
        set(upsert_silver(df, silver, "the.id").read().inputFiles()) for df in batches
    ]
    # A stale, late-arriving row for the first batch, an update to the second, and a new key.
    updates_df = make_batch(range(7, 8), 1).union(make_batch(range(150, 400, 200), 9))
    final_files = set(upsert_silver(updates_df, silver, "the.id").read().inputFiles())
    assert file_snapshots[2] - final_files == file_snapshots[1] - file_snapshots[0]
    assert_rows(
        stored(spark, silver),
        to_silver(reduce(DataFrame.union, [*batches, updates_df]), "the.id").collect(),
    )


@pytest.mark.parametrize("merge_load", MERGE_FUNCTIONS)
def test_merge_handles_too_many_keys_to_broadcast(
    spark, silver, monkeypatch, merge_load
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
    merge_load(spark.range(4000), silver)
    merge_load(spark.range(3000, 5000), silver)
    assert_rows(stored(spark, silver), spark.range(5000).collect())


@pytest.mark.parametrize("merge_load", MERGE_FUNCTIONS)
def test_small_partitions_are_compacted(spark, silver, monkeypatch, merge_load):
    monkeypatch.setattr(sliced, "COMPACTION_FAN_IN", 2)
    tables = [merge_load(spark.range(i, i + 1), silver) for i in range(5)]
    assert [len(table.partitions) for table in tables] == [1, 2, 2, 3, 2]
    assert_rows(stored(spark, silver), spark.range(5).collect())


@pytest.mark.parametrize(
    ("owner", "step"), [(sliced.PartitionedTable, "_save"), (sliced, "drop_partitions")]
)
def test_recovery_from_interrupted_merge_leaves_no_duplicate_keys(
    spark, silver, monkeypatch, owner, step
):
    def simulate_crash(*_args):
        raise SimulatedCrash(step)

    table = upsert_silver(
        create_df(spark, VERSIONED_SCHEMA, *LOADS[0]), silver, "the.id"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, simulate_crash)
        table.merge(table.read(), table.partitions)
    upsert_silver(create_df(spark, VERSIONED_SCHEMA, (9, "new", 1)), silver, "the.id")
    assert_rows(stored(spark, silver).select("`the.id`"), [(None,), (1,), (2,), (9,)])


def test_mixed_bigint_and_double_keys_widen_without_precision_loss(spark, silver):
    upsert_silver(create_df(spark, "id bigint", (2**53,), (2**53 + 1,)), silver, "id")
    upsert_silver(create_df(spark, "id double", (1.5,)), silver, "id")
    assert_rows(
        stored(spark, silver).select("id"),
        [("9007199254740992",), ("9007199254740993",), ("1.5",)],
    )
