"""Find connected components without enumerating all pairs within a component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.operators.graph import connected_components
from tillstar.scratch import materialize

EDGE_SCHEMA = "source long, target long"


class UnionFind:
    """Vectorised union-find over ``items`` that processes an array of edges at a time."""

    def __init__(self, items: np.ndarray):
        self._nodes, self._node_of = np.unique(items, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of items indexed by ``left`` and ``right``."""
        left = self._node_of[left]
        right = self._node_of[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the component's smallest node."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        edges = {
            "source": self._nodes[non_roots],
            "target": self._nodes[self._roots[non_roots]],
        }
        return pa.record_batch(edges)


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node id in its ``component``.

    Runs in a single task if there are at most ``links_per_task`` distinct edges, and uses
    distributed graph contraction otherwise.
    """
    edges = materialize(edges.distinct())
    if edges.count() > links_per_task:
        return materialize(connected_components(edges).drop("size"))
    return materialize(
        edges.coalesce(1).mapInArrow(_resolve, "node long, component long")
    )


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack(batch.columns).ravel() for batch in batches]
    if not endpoints:
        return
    nodes = np.concatenate(endpoints)
    union_find = UnionFind(nodes)
    union_find.link(np.arange(0, len(nodes), 2), np.arange(1, len(nodes), 2))
    members, roots = union_find.links().columns
    yield pa.record_batch({"node": members, "component": roots})
    yield pa.record_batch({"node": roots.unique(), "component": roots.unique()})
