"""Connected components of a graph represented as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), until every component is a star rooted at its smallest node. It takes at most
O(log² n) iterations regardless of graph diameter, and never increases the edge count. The small-star step
is extended to all edges that a task holds in memory, which eliminates most iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from forgelake.operators.grouping import summarize
from forgelake.storage.staging import materialize, staging

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``. Expects bigint id pairs with no self-loops."""
    src_col, dst_col = edges.columns
    num_partitions = edges.count() // edges_per_task + 1

    def contract_partitions(df: DataFrame) -> DataFrame:
        """Contract each partition. Sorting keeps chunks deterministic when a task is retried after executor loss."""
        sorted_edges = df.sortWithinPartitions("node", "parent")
        return sorted_edges.mapInArrow(
            partial(_contract_in_chunks, edges_per_task), "node bigint, parent bigint"
        )

    def small_star(df: DataFrame) -> DataFrame:
        """Connect each node's parents. Contracting first means even high-degree nodes shuffle one edge per chunk."""
        return contract_partitions(
            contract_partitions(df).repartition(num_partitions, "node")
        )

    with staging(edges.sparkSession) as stage:
        oriented = edges.selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS parent",
        )
        parent_edges = stage(small_star(oriented))
        while not _is_star_forest(parent_edges):
            parent_edges = stage(small_star(_large_star(parent_edges)))
        roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
        return materialize(parent_edges.union(roots).toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent. The join has no fan-out, so skewed keys can be split."""
    min_parents = summarize(edges, ["node AS parent"], grandparent="min(parent)")
    return edges.join(min_parents, "parent", "left").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = summarize(
        endpoints, ["id"], as_child="count_if(is_child)", in_all="count(*)"
    )
    return degrees.filter("as_child > 0 AND in_all > 1").isEmpty()


def _contract_in_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract about ``chunk_edges`` edges at a time. Carry the last node over, since its edges may span chunks."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            star_edges = _contract(chunk)
            yield star_edges[:-1]
            chunk = [star_edges[-1:]]
    if chunk:
        yield _contract(chunk)


def _contract(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges with a star forest that has the same connected components."""
    columns = [
        batch[name].to_numpy() for name in ("node", "parent") for batch in edge_batches
    ]
    ids, endpoint_indices = np.unique(np.concatenate(columns), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(ids))
    while not np.array_equal(left, right):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    is_child = root != np.arange(len(ids))
    return pa.record_batch(
        [ids[is_child], ids[root[is_child]]], names=["node", "parent"]
    )
