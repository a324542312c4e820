"""Distributed connected components for graphs of any size and shape.

Two steps alternate until every component is a star rooted at its smallest node, which takes a polylogarithmic number
of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Edges always point from the
larger node to the smaller and are partitioned by the larger, so the root of a large star does not cause skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

EDGE_SCHEMA = "node long, parent long"
LINKS_IN_MEMORY = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null long columns. Edge direction, duplicates and self-loops are ignored.
    """
    endpoints_df = edges_df.toDF("a", "b")
    edges_df = endpoints_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        parents_df = materialize(
            stars_df.groupBy(F.col("node").alias("via")).agg(
                F.min("parent").alias("onward"), F.count("*").alias("ways")
            )
        )
        grandparents_df = join_lookup(
            stars_df,
            parents_df.select(F.col("via").alias("parent"), "onward"),
            ["parent"],
            ["node"],
        )
        if (
            parents_df.filter("ways > 1").isEmpty()
            and grandparents_df.filter("onward IS NOT NULL").isEmpty()
        ):
            return stars_df.withColumnRenamed("parent", "root")
        edges_df = grandparents_df.select(
            "node", F.coalesce("onward", "parent").alias("parent")
        )


def contract_to_stars(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edges, given as arrays of shape (2, n), to stars with the same connectivity, in bounded memory."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= LINKS_IN_MEMORY:
            buffer = [_compute_star_edges(np.hstack(buffer))]
            num_edges = buffer[0].shape[1]
            if 2 * num_edges >= LINKS_IN_MEMORY:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                num_edges = 0
    if num_edges:
        yield pa.record_batch(
            list(_compute_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
