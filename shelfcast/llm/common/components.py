"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from shelfcast.llm.common.batches import ColumnBatch, map_batches, as_numpy
from shelfcast.session import materialize, enable_skew_split

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum ID in its component, given (`node`, `root`) long edges.

    Each iteration contracts the edges within a partition into stars, then applies pointer jumping
    to link each node to its root's root, until one star per component remains. Edges are
    partitioned by their leaf node, so a high-degree center is never shuffled to a single task.
    Each iteration is checkpointed.
    """
    while True:
        stars = materialize(
            _contract_to_stars(
                edges.filter("node != root").distinct().repartition("node")
            )
        )
        endpoints = stars.select(explode(array("node", "root")).alias("node"), "root")
        roots = endpoints.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        roots = materialize(roots)
        if roots.filter(col("root") != col("other")).isEmpty():
            return roots.drop("other")
        root_parents = roots.select(
            col("node").alias("root"), col("root").alias("above")
        )
        shortcut_edges = stars.join(enable_skew_split(root_parents), "root").select(
            "node", col("above").alias("root")
        )
        edges = _contract_to_stars(shortcut_edges)


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for in-memory nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    # Sorting keeps a node's edges together and makes the output deterministic across task retries.
    sorted_edges = edges.sortWithinPartitions("node", "root")
    return map_batches(sorted_edges, _contract_batches, "node long, root long")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _contract_edges(pa.concat_batches(buffered))


def _contract_edges(edges: pa.RecordBatch) -> ColumnBatch:
    endpoints = np.concatenate([as_numpy(edges["node"]), as_numpy(edges["root"])])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
