"""Distributed connected components, computed by alternating contraction and pointer jumping.

These are the small-star and large-star steps of Kiveris et al. (2014), with small-star extended to a
union-find over all edges buffered in a task. No task needs to hold an entire component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lakesmelt.operators.skew import lookup_join
from lakesmelt.session import checkpoint_dataframe

EDGE_SCHEMA = "node long, parent long"

_LINKS_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as its ``parent``.

    ``edges_df`` has the same two columns, with each edge directed from the larger node to the smaller.
    """
    while True:
        forest_df = checkpoint_dataframe(
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        candidates_df = forest_df.union(forest_df.select("parent", "parent"))
        labels_df = candidates_df.groupBy("node").agg(
            F.min("parent").alias("least"), F.max("parent").alias("greatest")
        )
        conflicts_df = checkpoint_dataframe(
            labels_df.filter("least < greatest").select(
                col("node").alias("parent"), "least"
            )
        )
        if conflicts_df.isEmpty():
            return forest_df.distinct()
        joined_df = lookup_join(forest_df, conflicts_df, ["parent"], "node", "left")
        edges_df = joined_df.select("node", coalesce("least", "parent").alias("parent"))


def contract_to_stars(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape ``(2, n)`` to about one edge per node, preserving connectivity."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > _LINKS_IN_MEMORY:
            star_edges = _to_star_edges(np.hstack(buffer))
            if 2 * star_edges.shape[1] > _LINKS_IN_MEMORY:
                yield pa.record_batch(list(star_edges), names=["node", "parent"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            n_buffered = star_edges.shape[1]
    yield pa.record_batch(
        list(_to_star_edges(np.hstack(buffer))), names=["node", "parent"]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
