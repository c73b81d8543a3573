"""A byte-level language model using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C).

Each byte is predicted from the longest context seen in training. A context with n occurrences and q distinct
successors assigns probability c / (n + q) to a successor seen c times, and otherwise escapes with probability
q / (n + q) to the context one byte shorter, where the successors already ruled out are excluded from n. Below the
empty context, the model falls back to a uniform distribution over the bytes not yet excluded.

The context trie is stored as a table. A node's key is a leading 1 bit followed by the bytes of its path, so its parent
and suffix can be computed with bit operations. The model is static during scoring, so a context's successors are a
subset of its suffix's successors. Exclusion therefore scales all of the suffix's predictions by a single factor,
which is stored with the escape probability.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    bounds_from_sizes,
    group_sums,
    iter_text_chunks,
    text_bytes,
)
from orderloom.llm.counting import Scorer, count_keys, distinct_keys
from orderloom.llm.hashing import KeyIndex, count_unique_keys
from orderloom.sources.storage import materialize_to_parquet

ALPHABET = 256
MAX_ORDER = 6
# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY = b"\xff"

_ESCAPE = 1 << 62


def _suffix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Return the trie node key for the last `length` bytes of each key."""
    return keys & np.uint64(ALPHABET**length - 1) | np.uint64(ALPHABET**length)


def _weights(leaf_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the log10 probability of every node and every context's escape from the leaf counts."""
    marker = F.explode(
        F.lit([ALPHABET**length for length in range(1, depth + 1)]).cast("array<long>")
    )
    nodes = (
        leaf_counts.withColumn("marker", marker)
        .groupBy(F.expr("key % marker + marker AS key"), "marker")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", F.shiftright("key", 8))
    )
    nodes = materialize_to_parquet(
        nodes.withColumn(
            "mass", F.sum(F.col("count") + 1).over(Window.partitionBy("context"))
        ),
        "ppm-trie",
    )

    suffixes = nodes.selectExpr(
        "key AS suffix", "count AS suffix_count", "mass AS suffix_mass"
    )
    contexts = (
        nodes.withColumn(
            "suffix", F.expr("key % shiftright(marker, 8) + shiftright(marker, 8)")
        )
        .join(suffixes, "suffix", "left")
        .fillna({"suffix_count": 1, "suffix_mass": ALPHABET})
        .groupBy("context", "mass", "suffix_mass")
        .agg(F.count("*").alias("followers"), F.sum("suffix_count").alias("excluded"))
    )
    escapes = contexts.selectExpr(
        f"context + {_ESCAPE} AS key",
        "log10(followers / mass * suffix_mass / (suffix_mass - excluded)) AS value",
    )
    return nodes.selectExpr("key", "log10(count / mass) AS value").unionByName(escapes)


class PartialMatchModel(Scorer):
    """An unpruned PPM model trained on all `documents`, with contexts of up to `order` bytes.

    `score` is the log10 probability of a text's UTF-8 bytes plus the end-of-text symbol, and `bits_per_byte` is the
    mean code length of those symbols. With no training documents, all bytes are equally likely.
    """

    columns = "score double, bits_per_byte double"

    def __init__(self, documents: DataFrame, order: int = 4) -> None:
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        self.order = order
        self.table = materialize_to_parquet(
            _weights(count_keys(documents, self._deepest_keys), order + 1), "ppm-model"
        )

    def _deepest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf key of each symbol in its full context, and each text's bounds in that array."""
        data, bounds = text_bytes(texts, BOUNDARY * 7, BOUNDARY)
        byte_windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
        is_symbol = np.ones(len(data), bool)
        is_symbol[bounds[:-1, None] + np.arange(7)] = False
        return _suffix_keys(byte_windows, self.order + 1)[
            is_symbol[7:]
        ], bounds_from_sizes(np.diff(bounds) - 7)

    def _deepest_keys(self, texts: pa.Array) -> np.ndarray:
        return self._deepest(texts)[0]

    def wanted(self, texts: pa.Array) -> np.ndarray:
        nodes = distinct_keys(texts, self._deepest_keys)
        required_keys = []
        for length in range(self.order, -1, -1):
            required_keys += [nodes, count_unique_keys(nodes >> 8)[0] | _ESCAPE]
            nodes = count_unique_keys(_suffix_keys(nodes, length))[0]
        return np.concatenate(required_keys)

    def _log_probabilities(
        self, nodes: np.ndarray, index: KeyIndex, values: np.ndarray
    ) -> np.ndarray:
        """Compute log10 probabilities from shortest to longest context; unseen contexts add no escape penalty."""
        log_probs = np.full(len(nodes), -np.log10(ALPHABET))
        for length in range(1, self.order + 2):
            suffixes = _suffix_keys(nodes, length)
            symbol_log_probs = values[index.find(suffixes)]
            escape_log_probs = values[index.find(suffixes >> 8 | _ESCAPE)]
            log_probs = np.where(
                np.isnan(symbol_log_probs),
                log_probs + np.nan_to_num(escape_log_probs),
                symbol_log_probs,
            )
        return log_probs

    def score(
        self, texts: pa.Array, keys: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        leaf_index = KeyIndex(keys[keys >> 8 * (self.order + 1) == 1])
        log_probs = self._log_probabilities(leaf_index.keys, KeyIndex(keys), values)
        chunk_totals = [
            [
                group_sums(log_probs.take(leaf_index.find(nodes)), bounds),
                np.diff(bounds),
            ]
            for nodes, bounds in map(self._deepest, iter_text_chunks(texts, 1 << 16))
        ]
        scores, symbol_counts = np.concatenate(chunk_totals, axis=1)
        return {"score": scores, "bits_per_byte": -scores / np.log10(2) / symbol_counts}
