"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import bounds_from_sizes, enumerate_groups, text_bytes
from orderloom.llm.hashing import GOLDEN_GAMMA, mix

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The whitespace-delimited words of a batch of texts, in order.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        # Spaces separate the texts and pad the buffer so the last word can be read eight bytes at a time.
        self.data, self.byte_bounds = text_bytes(texts, b" ", b" " * 8)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        data = self.data.data
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [str(data[start:end], "utf-8", "replace") for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices, chunk_indices = enumerate_groups(extra_chunk_counts)
        word_indices = long_words[word_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix(mix(chunks) + offsets.view(np.uint64)),
            bounds_from_sizes(extra_chunk_counts)[:-1],
        )
        return mix(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def phrase_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(hashes)) + np.repeat(
            np.arange(len(self.counts)) * width, self.counts
        )
        padded = np.zeros(len(hashes) + len(self.counts) * width, np.uint64)
        padded[positions] = hashes
        ngram_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
        for offset in range(width):
            ngram_hashes ^= ngram_hashes >> 29
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[offset : offset + len(ngram_hashes)]
        return ngram_hashes[positions]
