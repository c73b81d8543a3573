"""Vectorized hashing and lookup of unsigned 64-bit keys."""

import numpy as np

from orderloom.llm.batches import run_bounds

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each value."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    sorted_keys = np.sort(keys)
    bounds = run_bounds(sorted_keys)
    return sorted_keys[bounds[:-1]], np.diff(bounds)


class KeyIndex:
    """A hash table over distinct `keys`, sorted by hash, with a directory mapping each hash prefix to its offset."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        hashes = keys * GOLDEN_GAMMA
        prefix_bits = len(keys).bit_length() + 1
        order = np.argsort(hashes)
        self._shift = 64 - prefix_bits
        self._hashed = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        self._directory = np.zeros((1 << prefix_bits) + 1, np.int32)
        np.add.at(
            self._directory[1:], (hashes >> self._shift).view(np.int64), np.int32(1)
        )
        np.cumsum(self._directory, dtype=np.int32, out=self._directory)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the indexed keys, or -1 if it is missing."""
        hashes = keys * GOLDEN_GAMMA
        slots = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        slot_hashes = self._hashed.take(slots)
        pending = np.flatnonzero(slot_hashes < hashes)
        while len(pending):
            slots[pending] += 1
            slot_hashes[pending] = self._hashed[slots[pending]]
            pending = pending[slot_hashes[pending] < hashes[pending]]
        slots[slot_hashes != hashes] = -1
        return self._places.take(slots)
