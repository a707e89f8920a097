"""Distributed connected components by iterative graph contraction.

Each task runs union-find on its local edges. When tasks assign a node to different roots, those roots are linked,
producing a smaller graph for the next round. Roots are chosen at random, so long paths shrink geometrically. Edges
are never grouped by node, so high-degree nodes do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from dwellfit.functions.draws import DEFAULT_SEED, draw_random_bits
from dwellfit.runtime import materialize, ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return `node` and `component` for every endpoint of the integer edges (`a`, `b`).

    The component ID is the ID of an arbitrary node in that component.
    """
    ship_package(edges.sparkSession)
    merge_fn = partial(_merge_batches, edges_per_task, depth)
    local_roots = materialize(
        edges.select("a", "b").mapInArrow(
            merge_fn, "node bigint, root bigint, priority bigint"
        )
    )
    parents = materialize(
        local_roots.groupBy("node").agg(min_by("root", "priority").alias("component"))
    )
    conflicts = local_roots.join(parents, "node").where("root != component")
    root_edges = materialize(
        conflicts.selectExpr("root AS a", "component AS b").distinct()
    )
    if not (num_edges := root_edges.count()):
        return parents
    repartitioned = root_edges.repartition(-(-num_edges // edges_per_task))
    root_components = connected_components(
        repartitioned, edges_per_task, depth + 1
    ).toDF("component", "merged")
    relabelled = parents.join(root_components, "component", "left")
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def _merge_batches(
    limit: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= limit:
            yield _trees(np.hstack(buffer), depth)
            buffer, num_edges = [], 0
    if num_edges:
        yield _trees(np.hstack(buffer), depth)


def _trees(edges: np.ndarray, depth: int) -> pa.RecordBatch:
    """Run union-find on the edges, rooting each component at its node with the lowest priority value."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    priority = draw_random_bits(nodes, DEFAULT_SEED, depth, 64)
    order = np.argsort(priority)
    a, b = np.argsort(order)[endpoints]
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return pa.record_batch(
        {
            "node": nodes[order],
            "root": nodes[order[root]],
            "priority": priority[order[root]],
        }
    )
