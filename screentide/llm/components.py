"""Connected components for the near-duplicate operators. Node ids are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screentide.llm.tasks import Batches, map_batches
from screentide.operators.graph import contract_graph, relabel_nodes
from screentide.workspace import materialize

EDGES_PER_TASK = 250_000


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest id in each node's component."""
    nodes, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _resolve_partition_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(find_local_components(*endpoints)), names=["node", "component"]
        )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in materialized (source, target) edges with a representative `component` id.

    The graph is contracted in distributed passes. Each pass shrinks it by a constant factor, so the
    final passes would do very little work. Once `links_per_task` or fewer edges remain, a single
    task resolves them instead.
    """
    label_stack = []
    while not label_stack or (edge_count := edges.count()) > links_per_task:
        representatives, edges = contract_graph(edges, seed=len(label_stack))
        label_stack.append(representatives)
    if edge_count:
        local_labels = map_batches(
            edges.coalesce(1),
            _resolve_partition_components,
            "node long, component long",
        )
        label_stack.append(materialize(local_labels))
    labels = label_stack.pop()
    while label_stack:
        labels = materialize(relabel_nodes(label_stack.pop(), "component", labels))
    return labels
