"""Partitions numbers into groups with near-equal sums using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq

import numpy as np


def balance_lengths(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Return the 0-based window index assigned to each positive length.

    Each length starts as its own partial partition. The two most imbalanced partitions are merged, pairing the fullest
    window of one with the emptiest of the other, until one remains. A partial partition stores only its non-empty
    windows, in ascending load order, each as its load and a representative member.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-int(length), i, lengths[i : i + 1], np.array([i]))
        for i, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, loads, members = heapq.heappop(heap)
        _, _, other_loads, other_members = heap[0]
        overlap = max(len(loads) + len(other_loads) - n_windows, 0)
        loads = np.concatenate((loads, other_loads[overlap:]))
        if overlap:
            loads[:overlap] += other_loads[overlap - 1 :: -1]
            parents[other_members[overlap - 1 :: -1]] = members[:overlap]
        order = loads.argsort(kind="stable")
        loads = loads[order]
        members = np.concatenate((members, other_members[overlap:]))[order]
        imbalance = loads[-1] - (loads[0] if len(loads) == n_windows else 0)
        heapq.heapreplace(heap, (-int(imbalance), partition_id, loads, members))

    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def pack_into_windows(
    lengths: np.ndarray, capacity: int, max_windows: int
) -> np.ndarray:
    """Return the window index for each length. No window exceeds `capacity` unless `max_windows` is too small.

    A length equal to the capacity gets its own window. For the rest, the window count starts at its lower bound and
    grows proportionally whenever the fullest window exceeds the capacity.
    """
    is_full = lengths == capacity
    window_ids = np.cumsum(is_full) - 1
    remaining = lengths[~is_full]
    n_windows = -(-int(remaining.sum()) // capacity)
    window_limit = max_windows - int(is_full.sum())
    while True:
        assignments = balance_lengths(remaining, n_windows)
        max_load = int(np.bincount(assignments, remaining).max(initial=0))
        if max_load <= capacity or n_windows >= window_limit:
            window_ids[~is_full] = assignments + is_full.sum()
            return window_ids
        n_windows = min(-(-n_windows * max_load // capacity), window_limit)
