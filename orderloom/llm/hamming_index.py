"""Multi-index hashing for signatures within a Hamming distance (Norouzi, Punjani and Fleet, CVPR 2012)."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import byte_matrix
from orderloom.llm.hashing import mix
from orderloom.operators.relational import lookup


class HammingIndex:
    """Buckets signatures so that any two differing in at most `radius` of their `length` values share a bucket.

    Signatures are split into enough chunks that, by the pigeonhole principle, one has at most `max_chunk_errors`
    mismatches. For each chunk, every way of excluding that many positions is enumerated, and the remaining values
    are hashed to a bucket key. A *slot* is one such combination of positions.
    """

    def __init__(self, length: int, radius: int, max_chunk_errors: int = 1) -> None:
        chunks = np.array_split(np.arange(length), radius // (max_chunk_errors + 1) + 1)
        if len(chunks[-1]) <= max_chunk_errors:
            raise ValueError(
                f"Signatures of {length} values are too short for a distance of {radius}"
            )
        slots = [
            positions
            for chunk in chunks
            for positions in combinations(chunk, len(chunk) - max_chunk_errors)
        ]
        self.radius = radius
        self._places = np.concatenate(slots)
        self._slot_starts = np.cumsum([0, *map(len, slots[:-1])])

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket key for each signature and slot."""
        hashes = mix(
            signatures.astype(np.uint64) << 32
            | np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
        )
        return np.add.reduceat(hashes[:, self._places], self._slot_starts, axis=1).view(
            np.int64
        )

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Bucket each `node` by `signature` and return `bucket`, `node` and `size` for buckets with multiple nodes."""

        def explode_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=1024):
                    keys = self.keys(byte_matrix(chunk["signature"], np.uint16))
                    yield pa.record_batch(
                        {
                            "bucket": keys.ravel(),
                            "node": np.repeat(chunk["node"], keys.shape[1]),
                        }
                    )

        bucket_entries = signatures.select("node", "signature").mapInArrow(
            explode_buckets, "bucket long, node long"
        )
        bucket_sizes = bucket_entries.groupBy("bucket").agg(F.count("*").alias("size"))
        return lookup(
            bucket_entries, bucket_sizes.filter("size > 1"), "bucket", "inner"
        )

    def within_radius(self, left_col: str, right_col: str) -> Column:
        """Return whether the Hamming distance between two signature columns is at most `radius`."""

        def compare(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (byte_matrix(left, np.uint16) != byte_matrix(right, np.uint16)).sum(
                    axis=1
                )
                <= self.radius
            )

        return F.arrow_udf(compare, "boolean")(left_col, right_col)

    def matches(
        self,
        bucket: int,
        row: int,
        candidates: np.ndarray,
        signatures: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Return the `candidates` within the radius of `row` whose first shared bucket with it is `bucket`.

        This ensures that a pair sharing multiple buckets is reported only once.
        """
        hits = candidates[
            np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
            <= self.radius
        ]
        return (
            hits[keys[row][(keys[hits] == keys[row]).argmax(axis=1)] == bucket]
            if len(hits)
            else hits
        )
