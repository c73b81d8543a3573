"""A smoothed unigram language model, used as a baseline for the scores of more complex models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.batches import group_sums, iter_text_chunks
from orderloom.llm.counting import Scorer, count_keys, distinct_keys
from orderloom.llm.hashing import KeyIndex
from orderloom.llm.words import Words
from orderloom.sources.storage import materialize_to_parquet

_END_TOKEN = 0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token after each text, and the per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def _token_keys(texts: pa.Array) -> np.ndarray:
    return _hash_tokens(texts)[0]


class WordFrequencies(Scorer):
    """Unigram model trained on `documents`. Tokens are ASCII-lowercased words plus one end token per text.

    `base_score` sums log10((c + s) / (N + s (V + 1))) over a text's `n_tokens` tokens, where c is the token's count,
    s is `smoothing`, N is `train_tokens` and V is the vocabulary size. `n_known` counts the in-vocabulary tokens.
    Words are identified by a 64-bit hash.
    """

    columns = "n_tokens long, n_known long, train_tokens long, base_score double"

    def __init__(self, documents: DataFrame, smoothing: float = 0.1) -> None:
        counts = materialize_to_parquet(
            count_keys(documents, _token_keys), "word-counts"
        )
        self.table = counts.selectExpr("key", "double(count) AS value")
        self.total, self.distinct = counts.selectExpr(
            "zeroifnull(sum(count))", "count(*)"
        ).first()
        self.smoothing = smoothing

    def wanted(self, texts: pa.Array) -> np.ndarray:
        return distinct_keys(texts, _token_keys)

    def score(
        self, texts: pa.Array, keys: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        counts = np.nan_to_num(values)
        key_index = KeyIndex(keys)
        log_probs = np.log10(
            (counts + self.smoothing)
            / (self.total + self.smoothing * (self.distinct + 1))
        )
        sums = []
        for tokens, bounds in map(_hash_tokens, iter_text_chunks(texts)):
            indices = key_index.find(tokens)
            sums.append(
                [
                    np.diff(bounds),
                    group_sums(counts[indices] > 0, bounds),
                    group_sums(log_probs[indices], bounds),
                ]
            )
        n_tokens, n_known, scores = np.concatenate(sums, axis=1)
        return {
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(texts), self.total, np.int64),
            "base_score": scores,
        }
