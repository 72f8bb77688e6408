"""Sparsify a graph's edges before computing connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.corpus import get_shuffle_partitions
from flowlens.llm.tasks import Batches, map_batches
from flowlens.operators.components import node_priority
from flowlens.sources.workspace import stage


def sparsify_edges(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the input, but fewer and shorter paths.

    Near-duplicates form dense clusters. Like a partial aggregation, each task replaces the components in its
    partition with star graphs, which saves most iterations of the connected components algorithm.

    Edges are range-partitioned by node. Similar fingerprints usually share their leading bits, so a cluster spans
    few partitions regardless of the partition count. Clusters larger than ``edges_per_task`` are still split.
    """
    staged = stage(edges)
    num_partitions = max(
        math.ceil(staged.count() / edges_per_task), get_shuffle_partitions(edges)
    )
    partitioned = staged.repartitionByRange(num_partitions, "a", "b")
    return map_batches(
        partitioned.select("a", "b", node_priority("a"), node_priority("b")),
        _build_star_edges,
        "a long, b long",
    )


def _build_star_edges(batches: Batches) -> Batches:
    """Connect each node to the node with the lowest priority in its component."""
    arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not arrays:
        return
    endpoints, priorities = np.concatenate(arrays, axis=1).reshape(2, -1)
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(priorities[first_indices])
    nodes, (a, b) = nodes[order], np.argsort(order)[inverse_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"a": nodes[root], "b": nodes})
