"""Connected components of the document link graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.operators.components import connected_components

LINKS_PER_TASK = 500_000


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = node_indices.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while np.any(roots[0] != roots[1]):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while np.any(parent[parent] != parent):
            parent = parent[parent]
        roots = parent[roots]
    yield pa.record_batch({"node": nodes, "lowest": nodes[parent]})


def find_linked_components(edges: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component`, the smallest id connected to it.

    The smallest id of each component is omitted from the result. Edges are first contracted within partitions of
    bounded size. This shortens paths, so the distributed contraction that merges them needs fewer iterations.
    """
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _contract_to_stars, "node long, lowest long"
    )
    return connected_components(star_edges).toDF("id", "component")
