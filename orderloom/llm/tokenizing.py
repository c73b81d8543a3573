"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.batches import bounds_from_sizes, iter_text_chunks
from orderloom.llm.hashing import KeyIndex
from orderloom.llm.words import Words

MAX_REMEMBERED_WORDS = 1_000_000

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_SEPARATOR = " ~ "
_WORD_BATCH_SIZE = 1024
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the EOS token id appended to each document.

    Set `by_word` for a tokenizer that drops whitespace and never merges across it. Each distinct word is then
    tokenized once and cached, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        """Read the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """A tokenizer with a per-word cache of token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._forget()

    def _forget(self) -> None:
        self._known, self._word_ids = KeyIndex(np.empty(0, np.uint64)), pa.array(
            [], _ID_LIST_TYPE
        )

    def _tokenize(self, texts: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _tokenize_words(self, words: Sequence[str]) -> pa.Array:
        """Tokenize the words as one joined string for speed, or individually if any word produces the separator id."""
        token_ids = self._tokenize([_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        separator_indices = np.flatnonzero(np.isin(token_ids, self._separator_ids))
        if len(separator_indices) != len(words):
            return self._tokenize(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, separator_indices - np.arange(len(separator_indices))),
            np.delete(token_ids, separator_indices),
        )

    def _recall(self, words: Words) -> pa.Array:
        if len(self._word_ids) > MAX_REMEMBERED_WORDS:
            self._forget()
        hashes = words.hashes()
        cache_indices = self._known.find(hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        cache_indices[cache_misses] = len(self._word_ids) + inverse
        batches = np.array_split(
            cache_misses[first_indices], len(first_indices) // _WORD_BATCH_SIZE + 1
        )
        new_ids = [self._tokenize_words(words.spellings(batch)) for batch in batches]
        self._known = KeyIndex(np.concatenate((self._known.keys, new_hashes)))
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Each text ends with EOS; nulls count as empty."""
        token_ids, sizes = zip(
            *map(self._encode_portion, iter_text_chunks(texts, _BATCH_BYTES)),
            strict=True,
        )
        pa.default_memory_pool().release_unused()
        return np.concatenate(token_ids), np.concatenate(sizes)

    def _encode_portion(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._vocabulary.by_word:
            words = Words(texts)
            id_lists = self._recall(words)
            text_bounds = words.bounds
        else:
            id_lists = self._tokenize(texts.fill_null("").to_pylist())
            text_bounds = np.arange(len(texts) + 1)
        bounds = bounds_from_sizes(id_lists.value_lengths().to_numpy())[text_bounds]
        token_ids = np.insert(
            id_lists.flatten().to_numpy(), bounds[1:], self._vocabulary.end_id
        )
        return token_ids.astype("<u4", copy=False), np.diff(bounds) + 1


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a function that gets or creates the current Python worker's encoder.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": asdict(vocabulary)})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Vocabulary(**worker_state["vocabulary"]))
        return worker_state["encoder"]

    return get_encoder
