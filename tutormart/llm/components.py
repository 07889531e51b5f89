"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.storage.scratch import Scratch

FOREST_SCHEMA = "node long, root long"

# A task contracts its buffered edges into a forest after at least this many new edges arrive.
_MAX_PENDING_EDGES = 1_000_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has long columns ``node`` and ``root``. In each iteration, every task contracts its
    partition into a forest, then pointer jumping links each node to its grandparent, so the number
    of iterations is logarithmic in the longest path. Edges are partitioned by their larger
    endpoint, which has at most one edge per task, so a huge component's root does not cause skew.
    """
    while True:
        forest = scratch.keep(
            edges.repartition("node").mapInArrow(_contract_edges, FOREST_SCHEMA)
        )
        if _has_converged(forest):
            return forest
        parents = forest.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = forest.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def build_spanning_forest(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape (2, n) to one edge per non-root node, using O(nodes) memory."""
    pending = [np.empty((2, 0), np.int64)]
    num_new_edges = 0
    for batch in edge_batches:
        pending.append(batch)
        num_new_edges += batch.shape[1]
        if num_new_edges >= max(_MAX_PENDING_EDGES, pending[0].shape[1]):
            pending = [_link_to_roots(np.hstack(pending))]
            num_new_edges = 0
    yield pa.record_batch(
        list(_link_to_roots(np.hstack(pending))), names=["node", "root"]
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_spanning_forest(
        np.stack([batch["node"], batch["root"]]) for batch in batches
    )


def _link_to_roots(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    role_counts = endpoints.groupBy("id").agg(
        F.expr("sum(has_root) + max(is_root) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
