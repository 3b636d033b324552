"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, so each (shard, block) pair is a
cogroup of bounded size. Each cogroup builds an inverted index of its shard, accumulates each query's
weighted postings into a dense score array, and selects the top k with a partial sort. Spark then merges
the per-shard results. No broadcasting or pruning is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from lakesmelt.llm.batches import counts_to_offsets
from lakesmelt.llm.expressions import column

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "candidate_id", "score"], pa.int64())
)
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize a dense vector to sparse ``term`` (index) and ``weight`` entries, one per non-zero floor(scale * x).

    Returns null if the vector is null or has a null, NaN or infinite component. Weights are clipped to int64.
    """
    entries = transform(
        vector,
        lambda x, i: struct(
            i.cast("long").alias("term"),
            floor(x.cast("double") * scale).alias("weight"),
        ),
    )
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, F.filter(entries, lambda entry: entry["weight"] != 0))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need an integer id and a sparse vector: an array of integer ``term`` and ``weight`` structs, as
    produced by ``quantize_vector``. Returns ``query_id``, ``rank`` (1-based), ``candidate_id`` and ``score``.
    Scores are exact, but clipped to int64. Ties go to the smaller id. Each task holds about ``block_rows`` rows
    from each input.

    Rows with a null id or vector are skipped, as are entries with a null field. An empty vector, or one with no
    terms in common, scores 0. Duplicate ids are resolved by keeping the maximum vector. Other columns are ignored.
    """
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    cores_per_block = (
        candidates.sparkSession.sparkContext.defaultParallelism // n_blocks
    )
    n_shards = max(1, cores_per_block, math.ceil(candidates.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        entries = F.filter(
            column(vector_col),
            lambda entry: entry["term"].isNotNull() & entry["weight"].isNotNull(),
        )
        valid = df.select(
            column(id_col).cast("long").alias("id"), entries.alias("vector")
        ).filter("id IS NOT NULL")
        unique = (
            valid.groupBy("id")
            .agg(F.max("vector").alias("vector"))
            .filter("vector IS NOT NULL")
        )
        bucket = pmod(F.hash("id"), lit(n_buckets))
        return unique.select(
            "*",
            bucket.alias(bucket_col),
            explode(sequence(lit(0), lit(n_copies - 1))).alias(copy_col),
        )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *_search_shard(block, shard.sort_by("id"), k, exclude_self),
            ]
        )
        return pa.Table.from_arrays(list(matches), schema=_MATCH_SCHEMA)

    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    shards = bucket_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    shard_top_k = blocks.cogroup(shards).applyInArrow(
        search_cogroup, "query_id long, candidate_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "candidate_id")
    )
    return shard_top_k.select(
        "query_id", rank.alias("rank"), "candidate_id", "score"
    ).filter(col("rank") <= k)


class _Postings(NamedTuple):
    """Posting list for one term: the shard rows that contain it, their weights, and the weights' L1 norm."""

    rows: np.ndarray
    weights: np.ndarray
    mass: float


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top matches as three rows: query id, candidate ids, scores. The shard must be sorted by id."""
    if not block.num_rows or not shard.num_rows:
        return
    ids = shard["id"].to_numpy()
    postings = _build_inverted_index(shard)
    counts, terms, weights = _flatten_sparse_vectors(block)
    for query_id, (start, end) in zip(
        block["id"].to_pylist(), pairwise(counts_to_offsets(counts)), strict=True
    ):
        entries = zip(
            terms[start:end].tolist(), weights[start:end].tolist(), strict=True
        )
        scores = _accumulate_scores(
            [(weight, postings[term]) for term, weight in entries if term in postings],
            len(ids),
        )
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = (
            top_indices[ids[top_indices] != query_id] if exclude_self else top_indices
        )[:k]
        yield np.stack(
            [np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices]]
        )


def _accumulate_scores(
    weighted_postings: list[tuple[int, _Postings]], n_rows: int
) -> np.ndarray:
    """Compute each row's score, falling back to arbitrary-precision Python integers if int64 could overflow."""
    fits_int64 = (
        sum(abs(weight) * postings.mass for weight, postings in weighted_postings)
        < _INT64_LIMITS.max / 2
    )
    scores = np.zeros(n_rows, np.int64 if fits_int64 else object)
    for weight, postings in weighted_postings:
        np.add.at(
            scores,
            postings.rows,
            weight * postings.weights.astype(scores.dtype, copy=False),
        )
    return (
        scores
        if fits_int64
        else scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
    )


def _flatten_sparse_vectors(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry count of each row, and the concatenated terms and weights of all rows."""
    entries = pc.list_flatten(table["vector"])
    terms, weights = (
        pc.struct_field(entries, name).cast(pa.int64()).to_numpy()
        for name in ("term", "weight")
    )
    return pc.list_value_length(table["vector"]).to_numpy(), terms, weights


def _build_inverted_index(shard: pa.Table) -> dict[int, _Postings]:
    """Map each term in the shard to its posting list."""
    counts, terms, weights = _flatten_sparse_vectors(shard)
    order = np.argsort(terms, kind="stable")
    rows, weights = np.repeat(np.arange(len(counts)), counts)[order], weights[order]
    unique_terms, lengths = np.unique_counts(terms[order])
    term_slices = zip(
        unique_terms.tolist(),
        starmap(slice, pairwise(counts_to_offsets(lengths))),
        strict=True,
    )
    abs_weights = abs(weights.astype(float))
    return {
        term: _Postings(rows[span], weights[span], float(abs_weights[span].sum()))
        for term, span in term_slices
    }


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, highest first, breaking ties by lower index."""
    kth = max(len(scores) - count, 0)
    candidate_indices = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return candidate_indices[
        np.argsort(-scores[candidate_indices], kind="stable")[:count]
    ]
