"""Connected components over 64-bit node ids, using union-find within tasks and pointer jumping across them.

Each iteration partitions the edges by node. A task then replaces each bounded batch of edges with one edge from each
node to the smallest node it is connected to in that batch. Every edge is then redirected to its root's own root, which
halves path lengths. Edges are partitioned by their larger endpoint, so the root of a huge component is not a hot key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import (
    CHUNK_BYTES,
    Batches,
    coalesce_batches,
    map_batches,
    rebatch_by_key,
)
from foreshock.llm.corpus import stored
from foreshock.operators.joins import SkewSafeLookup


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` point from a ``node`` to a smaller ``root``; both are non-null longs compared as unsigned. Duplicates are
    allowed. The edges should come from ``UnionFind.edges``, so that each node has at most one edge per batch.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node", "root")
        merged = stored(
            map_batches(
                by_node, _merge_edges, "node long, root long, is_parent boolean"
            ),
            "edges",
        )
        parents = merged.where("is_parent").select("node", "root")
        with_grandparents = SkewSafeLookup(
            parents.toDF("root", "above"), ["root"]
        ).join(merged, "left")
        if with_grandparents.where(
            ~F.col("is_parent") | F.col("above").isNotNull()
        ).isEmpty():
            return parents
        edges = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


class UnionFind:
    """Disjoint sets over the distinct unsigned ``values``. ``nodes`` holds each value's index, in the input's shape."""

    def __init__(self, values: np.ndarray):
        self._values, self.nodes = np.unique(values, return_inverse=True)
        self._parents = np.arange(len(self._values))

    def may_be_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Cheaply check whether two nodes may be in different sets. False guarantees that they are in the same set."""
        return self._parents[one] != self._parents[other]

    def unite(self, one: np.ndarray, other: np.ndarray) -> None:
        while len(one):
            one, other = self._find(one), self._find(other)
            one, other = (
                np.maximum(one, other)[one != other],
                np.minimum(one, other)[one != other],
            )
            np.minimum.at(self._parents, one, other)

    def edges(self) -> dict[str, np.ndarray]:
        """Return an edge from each non-root ``node`` to its ``root``, the set's smallest value, as signed longs."""
        non_roots = np.flatnonzero(self._parents != np.arange(len(self._parents)))
        signed_values = self._values.view(np.int64)
        return {
            "node": signed_values[non_roots],
            "root": signed_values[self._find(non_roots)],
        }

    def _find(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[nodes] = roots = parents
        return roots


def _merge_edges(batches: Batches) -> Batches:
    """Run union-find per batch. ``is_parent`` marks edges from the one batch that held their node's outgoing edges."""
    for endpoints in rebatch_by_key(
        coalesce_batches(batches, CHUNK_BYTES), "node", "root"
    ):
        union_find = UnionFind(endpoints)
        union_find.unite(*union_find.nodes)
        edges = union_find.edges()
        yield pa.record_batch(
            edges
            | {
                "is_parent": np.isin(
                    edges["node"].view(np.uint64), endpoints[0], kind="sort"
                )
            }
        )
