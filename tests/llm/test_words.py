import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.batches import iter_text_chunks, align_batches_to_groups
from orderloom.llm.hashing import KeyIndex
from orderloom.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aab\0é🙂 \t\n\x0b\x0c\r\x1c\xa0", max_size=40),
    min_size=1,
    max_size=6,
)
KEYS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20))


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_on_all_bytes(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    tokens = words.spellings(np.arange(len(words.starts)))
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected)) and tokens == sum(
        expected, []
    )
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hashes_depend_on_byte_content_and_order():
    base_word = "x" * 100_000
    texts = [
        base_word,
        base_word + "y",
        "y" + base_word,
        base_word + "aaaaaaaabbbbbbbb",
        base_word + "bbbbbbbbaaaaaaaa",
    ]
    assert len(set(Words(pa.array(texts)).hashes())) == len(texts)


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 5, "d"]
    chunks = [
        chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), max_bytes=8)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2


@settings(deadline=None)
@given(KEYS, KEYS)
def test_key_index_matches_dict_lookup(indexed_keys, extra_keys):
    positions = {key: position for position, key in enumerate(set(indexed_keys))}
    actual = KeyIndex(np.array(list(positions), np.uint64)).find(
        np.array(indexed_keys + extra_keys, np.uint64)
    )
    assert actual.tolist() == [
        positions.get(key, -1) for key in indexed_keys + extra_keys
    ]


def test_groups_spanning_batches_are_merged():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3], [4])]
    groups = [
        batch["key"][rows].to_pylist()
        for batch, groups in align_batches_to_groups(batches, "key")
        for rows in groups
    ]
    assert groups == [[1], [2, 2, 2], [3, 3], [4]]
