"""Learns a space partitioning from sampled vectors (based on Dong, Indyk, Razenshteyn and Wagner, ICLR 2020)."""

import numpy as np

from orderloom.llm.batches import enumerate_groups
from orderloom.llm.fitting import optimize_adam, softmax

_ROW_BATCH_SIZE = 256


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale the points to unit length as float32. Zero vectors are unchanged."""
    return (
        points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
    ).astype(np.float32)


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's `k` nearest neighbors, including itself."""
    k = min(k, len(points))
    neighbors = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        neighbors[rows] = np.argpartition(points[rows] @ points.T, -k, axis=1)[:, -k:]
    return neighbors


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its best partition with spare capacity, favoring higher affinity when oversubscribed."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        targets = np.where(free_slots > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, targets], targets))
        demand = np.bincount(targets, minlength=len(free_slots))
        sorted_targets, ranks = enumerate_groups(demand)
        accepted = order[ranks < free_slots[sorted_targets]]
        labels[unassigned[accepted]] = targets[accepted]
        free_slots -= np.minimum(demand, free_slots)
    return labels


def partition_graph(
    points: np.ndarray,
    neighbors: np.ndarray,
    count: int,
    random: np.random.Generator,
    n_iterations: int = 15,
) -> np.ndarray:
    """Split the graph into `count` partitions with a small edge cut, each at most 5% above the mean size.

    Partitions are initialized from random seed nodes and refined by label propagation under that size limit.
    """
    nodes = np.arange(len(points))
    capacity = int(np.ceil(1.05 * len(points) / count))
    src = np.repeat(nodes, neighbors.shape[1])
    dst = neighbors.ravel()
    src, dst = np.append(src, dst), np.append(dst, src)
    labels = _assign_with_capacity(
        points @ points[random.choice(nodes, count, replace=False)].T, capacity
    )
    for _ in range(n_iterations):
        edge_counts = np.bincount(
            src * count + labels[dst], minlength=len(nodes) * count
        )
        labels = _assign_with_capacity(edge_counts.reshape(-1, count), capacity)
    return labels


class PartitionRouter:
    """A softmax classifier that predicts from a vector's direction which partitions contain its neighbors."""

    def __init__(
        self, points: np.ndarray, count: int, n_neighbors: int, steps: int, seed: int
    ) -> None:
        random, points = np.random.default_rng(seed), l2_normalize(points)
        neighbors = neighbour_graph(points, n_neighbors)
        neighbor_labels = partition_graph(points, neighbors, count, random)[neighbors]
        self.width, self.count = points.shape[1], count
        self._weights = np.zeros((self.width, count), np.float32)
        self._bias = np.zeros(count, np.float32)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = random.integers(len(points), size=_ROW_BATCH_SIZE)
            d_logits = softmax(points[batch] @ self._weights + self._bias)
            np.subtract.at(
                d_logits,
                (np.arange(len(batch))[:, None], neighbor_labels[batch]),
                1 / neighbors.shape[1],
            )
            return [points[batch].T @ d_logits / len(batch), d_logits.mean(axis=0)]

        optimize_adam(
            [self._weights, self._bias], compute_batch_gradients, steps, rate=0.2
        )

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return each vector's unnormalized log-probability for every partition."""
        return l2_normalize(points) @ self._weights.astype(np.float64) + self._bias
