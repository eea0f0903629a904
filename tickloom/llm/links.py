"""Map-side edge reduction, so that a task does not emit O(n^2) pairs for a dense group of n nodes."""

from collections.abc import Iterable, Iterator

import numpy as np

_EDGES_PER_BATCH = 500_000
_ARRAYS_PER_BATCH = 20_000


def batch_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small edge arrays (one column per edge) into batches of bounded size."""
    pending, num_edges = [], 0
    for edges in edge_arrays:
        if edges.size:
            pending.append(edges)
            num_edges += edges.shape[1]
        if num_edges >= _EDGES_PER_BATCH or len(pending) >= _ARRAYS_PER_BATCH:
            yield np.hstack(pending)
            pending, num_edges = [], 0
    if pending:
        yield np.hstack(pending)


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a (2, n) edge array and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots.take(roots)):
            roots = grandparents
        endpoints = roots.take(endpoints)
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes.take(roots)
