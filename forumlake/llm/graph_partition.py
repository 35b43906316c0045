"""Split a sample's neighbour graph into balanced partitions with a small edge cut.

The graph is bisected recursively, processing all partitions of a level at once. Random noise is
diffused over the edges to approximate the Fiedler vector, and each partition is split at the median
of that signal. Balanced swaps then refine the cut by moving nodes to their neighbours' side.
"""

from __future__ import annotations

import numpy as np

from forumlake.llm.hashing import positions_within_runs

_DIFFUSION_STEPS = 30
_SWAP_ROUNDS = 12


def partition_graph(
    neighbours: np.ndarray, n_levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of 2^`n_levels` partitions whose sizes differ by at most one.

    Args:
        neighbours: One row per node, containing the indices of its neighbours.
    """
    n_nodes, degree = neighbours.shape
    edges = np.stack([np.repeat(np.arange(n_nodes), degree), neighbours.ravel()])
    edges = np.concatenate([edges, edges[::-1]], axis=1)
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(n_levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        partition_ids = 2 * partition_ids + _bisect(edges, partition_ids, rng)
    return partition_ids


def _bisect(
    edges: np.ndarray, partition_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a boolean mask of the nodes assigned to the upper half of their partition."""
    n_nodes = len(partition_ids)
    sizes = np.bincount(partition_ids)
    degrees = np.bincount(edges[0], minlength=n_nodes)

    def neighbour_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], n_nodes)

    def partition_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(partition_ids, values)[partition_ids] / sizes[partition_ids]

    def is_above_median(values: np.ndarray) -> np.ndarray:
        ranks = np.empty(n_nodes, np.int64)
        ranks[np.lexsort((values, partition_ids))] = positions_within_runs(sizes)
        return ranks >= sizes[partition_ids] // 2

    signal = rng.standard_normal(n_nodes)
    for _ in range(_DIFFUSION_STEPS):
        signal = (signal + neighbour_sum(signal)) / (degrees + 1)
        signal -= partition_mean(signal)
        signal /= partition_mean(np.abs(signal)) + np.finfo(float).tiny

    is_upper = is_above_median(signal)
    for _ in range(_SWAP_ROUNDS):
        sides = np.where(is_upper, 1.0, -1.0)
        # A random bias towards the current side keeps neighbours from oscillating indefinitely.
        is_upper = is_above_median(
            neighbour_sum(sides) + sides * rng.exponential(size=n_nodes)
        )
    return is_upper
