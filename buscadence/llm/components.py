"""Connected components by distributed union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from buscadence.operators.joins import skew_join
from buscadence.runtime import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``links`` holds undirected, non-null edges (``node``, ``parent``); duplicates and self-loops are allowed.
    Two steps alternate until every node points directly to its root. Union partitions edges by their larger
    endpoint and runs a local union-find per partition. Find points each node to its grandparent. Edges are
    never grouped by root, so a very large component does not skew the partitions.
    """
    forest, n_edges = materialize_with_metrics(links.select("node", "parent"))
    n_unconverged = n_edges
    while n_unconverged:
        n_partitions = math.ceil(n_edges / edges_per_task)
        reduced_edges = forest.mapInArrow(_union_find_batches, EDGE_SCHEMA)
        partitions = reduced_edges.withColumn(
            "share", pmod(xxhash64("node"), lit(n_partitions))
        ).groupBy("share")
        forest = materialize(
            partitions.applyInArrow(_union_find_partition, EDGE_SCHEMA)
        )
        if n_partitions == 1:
            break
        forest, n_edges, n_unconverged = materialize_with_metrics(
            _compress_paths(forest), count_if("unsettled")
        )
    return forest.select("node", col("parent").alias("root"))


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as ``left`` and ``right`` indices into ``nodes``, to at most one edge per index.

    Each output edge points to the node with the lowest index in its component.
    """
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    has_parent = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parents][has_parent]}
    )


def _union_find(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return spanning_edges(nodes, *np.split(indices, 2))


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a map-side union-find so that each node shuffles at most one edge per batch, regardless of its degree."""
    return map(_union_find, batches)


def _union_find_partition(links: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_union_find(links)])


def _compress_paths(forest: DataFrame) -> DataFrame:
    # A node has at most one parent from each task of the union step.
    nodes = forest.groupBy("node").agg(collect_set("parent").alias("parents"))
    edges = nodes.select(
        "node",
        explode("parents").alias("parent"),
        (size("parents") > 1).alias("forked"),
    )
    grandparents = nodes.select(
        col("node").alias("parent"), array_min("parents").alias("grandparent")
    )
    return skew_join(edges, grandparents, ["parent"], "left").select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        (col("forked") | col("grandparent").isNotNull()).alias("unsettled"),
    )
