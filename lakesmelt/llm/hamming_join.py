"""Hamming distance self-join on 64-bit codes: collect statistics, plan the search, probe and verify candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakesmelt.llm.batches import slice_by_size, counts_to_offsets, concat_ranges
from lakesmelt.llm.components import EDGE_SCHEMA, contract_to_stars
from lakesmelt.llm.pigeonhole import (
    CODE_BITS,
    SearchPlan,
    bit_matrix,
    count_parts,
    group_bits,
    histogram_bits,
    project_bits,
)
from lakesmelt.operators.skew import lookup_join

CELL_ROWS = 4_096
"""Approximate maximum number of rows per side (index entries or probes) in one cell of a join key."""

_CANDIDATE_BATCH_SIZE = 500_000
_CELL_KEYS = ["key", "entry_block", "probe_block"]


def link_similar_codes(codes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting all codes within ``max_distance``, directly or transitively.

    ``codes_df`` must have a single column of distinct codes and is scanned several times. Skewed keys are salted into
    a grid of cells, and each task reduces its matches to a spanning forest to avoid emitting every pair in a cluster.
    """
    plan = plan_search(codes_df, max_distance)

    def generate_join_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_probe, key_fn in ((False, plan.entries), (True, plan.probes)):
                for keys, codes in key_fn(batch.column(0).to_numpy()):
                    yield pa.record_batch(
                        {
                            "key": keys,
                            "is_probe": np.full(len(codes), is_probe),
                            "code": codes,
                        }
                    )

    keyed_df = codes_df.mapInArrow(
        generate_join_keys, "key long, is_probe boolean, code long"
    )
    # Sort in a total order so that a retried task builds the same forest.
    cells_df = (
        _salt_skewed_keys(keyed_df)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "is_probe", "code")
    )
    return cells_df.mapInArrow(
        lambda batches: contract_to_stars(_find_matches(batches, max_distance)),
        EDGE_SCHEMA,
    )


def plan_search(codes_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan by grouping bits by correlation across all codes and computing a histogram per group."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        matrix = bits.astype(np.float64)
        return np.append(matrix.T @ matrix, len(bits)).astype(np.int64)

    totals = _sum_counters(codes_df, count_cooccurrences, CODE_BITS * CODE_BITS + 1)
    cooccurrences = totals[:-1].reshape(CODE_BITS, CODE_BITS)
    n_codes = max(int(totals[-1]), 1)
    parts = group_bits(cooccurrences, n_codes, count_parts(n_codes, max_distance))
    groups = [group for part in parts for group in histogram_bits(part)]

    def count_values(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(project_bits(bits, group), minlength=1 << len(group))
                for group in groups
            ]
        )

    offsets = counts_to_offsets([1 << len(group) for group in groups])
    histograms = np.split(
        _sum_counters(codes_df, count_values, offsets[-1]), offsets[1:-1]
    )
    return SearchPlan(
        max_distance, n_codes, parts, dict(zip(groups, histograms, strict=True))
    )


def _sum_counters(
    codes_df: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count`` to each batch's bit matrix and sum the resulting ``size`` counters across all batches."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(bit_matrix(batch.column(0).to_numpy())) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    sums = (
        codes_df.mapInArrow(aggregate_partition, "counter long, n long")
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums["counter"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _salt_skewed_keys(rows: DataFrame) -> DataFrame:
    """Salt both sides of each skewed key into blocks, replicating each row for every block on the opposite side."""
    is_probe = F.col("is_probe")
    skewed_keys_df = (
        rows.groupBy("key")
        .agg(
            ceil(count_if(~is_probe) / CELL_ROWS).alias("entry_blocks"),
            ceil(count_if(is_probe) / CELL_ROWS).alias("probe_blocks"),
        )
        .filter("entry_blocks > 1 OR probe_blocks > 1")
    )

    def select_by_side(probe_col: str, entry_col: str) -> Column:
        return when(is_probe, F.col(probe_col)).otherwise(F.col(entry_col))

    return (
        lookup_join(rows, skewed_keys_df, ["key"], "code", "left")
        .fillna(1, ["entry_blocks", "probe_blocks"])
        .filter("entry_blocks > 0 AND probe_blocks > 0")
        .withColumn(
            "own",
            pmod(xxhash64("code"), select_by_side("probe_blocks", "entry_blocks")),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), select_by_side("entry_blocks", "probe_blocks") - 1)
            ),
        )
        .select(
            "key",
            select_by_side("other", "own").alias("entry_block"),
            select_by_side("own", "other").alias("probe_block"),
            is_probe.cast("long"),
            "code",
        )
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of shape (n_columns, n_rows), splitting only at cell boundaries."""
    buffer = np.empty((len(_CELL_KEYS) + 2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([col.to_numpy() for col in batch.columns])]
        )
        last_cell_start = np.count_nonzero(
            (buffer[: len(_CELL_KEYS)] != buffer[: len(_CELL_KEYS), -1:]).any(axis=0)
        )
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer


def _find_matches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each cell's (probe, entry) pairs within ``max_distance`` where the entry is the smaller code.

    Entries must be sorted before probes within each cell.
    """
    for rows in _rebatch_by_cell(batches):
        if not rows.size:
            continue
        is_probe, codes = rows[-2].astype(bool), rows[-1]
        is_cell_start = np.concatenate(
            [[True], np.diff(rows[: len(_CELL_KEYS)]).any(axis=0)]
        )
        cell_ids = np.cumsum(is_cell_start) - 1
        cell_starts = np.flatnonzero(is_cell_start)
        n_entries = np.bincount(cell_ids[~is_probe], minlength=len(cell_starts))
        probes = codes[is_probe]
        starts = cell_starts[cell_ids[is_probe]]
        counts = n_entries[cell_ids[is_probe]]
        for chunk in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            probe_codes = np.repeat(probes[chunk], counts[chunk])
            entry_codes = codes[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count((probe_codes ^ entry_codes).view(np.uint64))
                <= max_distance
            ) & (entry_codes < probe_codes)
            yield np.stack([probe_codes[is_match], entry_codes[is_match]])
