"""Word shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010)."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import bounds_from_sizes
from orderloom.llm.hashing import GOLDEN_GAMMA, mix
from orderloom.llm.words import Words

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash signature generation.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets, with `shingle_words` words per
    shingle, is at least `threshold`. A signature keeps `bits` bits (at most 16) of each of `hashes` minimum hash
    values. For a pair exactly at the threshold, the probability that the Hamming distance between signatures exceeds
    `radius` is at most `miss_rate`; it drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    hashes: int = 128
    bits: int = 16
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "shingle_words must be positive, threshold above 0 and at most 1, and bits from 1 to 16"
            )

    @cached_property
    def radius(self) -> int:
        """The Hamming radius: the maximum number of signature values in which a candidate pair may differ."""
        p_diff = (1 - self.threshold) * (1 - 0.5**self.bits)
        radius = self.hashes + 1
        p_tail = 0.0
        while p_tail <= self.miss_rate:
            radius -= 1
            p_tail += (
                comb(self.hashes, radius)
                * p_diff**radius
                * (1 - p_diff) ** (self.hashes - radius)
            )
        return radius

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        shingle_hashes = mix(words.phrase_hashes(words.hashes(), self.shingle_words))
        counts = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        sets = []
        for start, count in zip(words.bounds.tolist(), counts.tolist()):
            shingles = np.sort(shingle_hashes[start : start + count])
            sets.append(
                np.concatenate(
                    (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
                )
            )
        return sets

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two non-empty shingle sets meets the threshold."""
        merged = np.sort(np.concatenate((left, right)), kind="stable")
        intersection_size, (numerator, denominator) = (
            int(np.count_nonzero(merged[1:] == merged[:-1])),
            self._ratio,
        )
        return denominator * intersection_size >= numerator * (
            len(merged) - intersection_size
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the signature matrix, with one row of b-bit values per shingle set."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = bounds_from_sizes(sizes)[:-1][sizes > 0]
        multipliers = (
            mix(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(sets), self.hashes), np.uint64)
        permuted = np.empty_like(shingles)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
                for factor in multipliers
            ]
        )
        return (mix(min_hashes) >> (64 - self.bits)).astype(np.uint16)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        fields = {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "signature": [signature.tobytes() for signature in self.signatures(sets)],
        }
        return pa.record_batch(fields).to_struct_array()
