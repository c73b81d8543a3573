import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import tokenizing
from orderloom.llm.differencing import balance_lengths, pack_into_windows
from orderloom.llm.packing import assemble_sequences, plan_packing, pack_documents
from orderloom.llm.queries import standard_vocabulary
from orderloom.sources.storage import materialize_to_parquet
from tests.llm.corpus import documents, generate_prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "a ~ b~ ~~",
    "é ́x ΟΔΟΣ İ",
    "it's\xa0we'll\x1c1,5",
    "a<|endoftext|>b",
    "　 🙂",
]


def encode_texts(vocabulary, texts):
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def test_differencing_produces_known_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_lengths(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance_lengths(lengths, 3), lengths)) == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    lengths = np.array([8, 7, 6, 5, 4])
    assert [
        pack_into_windows(lengths, capacity, 9).max() + 1 for capacity in (16, 15, 10)
    ] == [2, 3, 4]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 70), min_size=1, max_size=60),
    st.integers(1, 32),
    st.sampled_from([0, 0.1, 0.6]),
)
def test_packs_each_token_once_within_capacity_and_padding_limits(
    sizes, capacity, max_padding
):
    doc_indices, starts, lengths, windows = plan_packing(
        np.array(sizes), capacity, max_padding
    )
    tokens = [
        (doc_index, start + n)
        for doc_index, start, length in zip(doc_indices, starts, lengths)
        for n in range(length)
    ]
    assert (
        tokens
        == [(doc_index, n) for doc_index, size in enumerate(sizes) for n in range(size)]
        and lengths.min() > 0
    )
    tokens_per_window = np.bincount(windows, lengths)
    assert 0 < tokens_per_window.min() and tokens_per_window.max() <= capacity
    assert (
        len(tokens_per_window) * (1 - max_padding)
        <= np.ceil(sum(sizes) / capacity) + 1e-9
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 700)
    vocabulary = tokenizing.Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 2, by_word
    )
    encoder = tokenizing.Encoder(vocabulary)
    rng = random.Random(1)
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        *([generate_prose(rng, 900, "sz"), "\xa0 x"] for _ in range(3)),
        EDGE_CASE_TEXTS[4:],
    ):
        token_ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, sizes.cumsum()[:-1])
        ] == encode_texts(vocabulary, texts)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    vocabulary = standard_vocabulary()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randint(1, 150)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    packed_df = materialize_to_parquet(
        pack_documents(
            documents(spark, rows), vocabulary, capacity=256, lot_bytes=40_000
        ),
        "pieces",
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, padding_id=7).collect()
    }

    token_counts = Counter()
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for sequence_id, sequence_pieces in groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        token_ids, offset = np.frombuffer(sequences[sequence_id].ids, "<u4").tolist(), 0
        for piece, length in zip(
            sequence_pieces, sequences[sequence_id].piece_lengths, strict=True
        ):
            assert (piece.offset, piece.length) == (offset, length)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, piece.start + n, token_ids[offset + n])
                for n in range(length)
            )
            offset += length
        assert token_ids[offset:] == [7] * (256 - offset)
    expected = zip(rows, encode_texts(vocabulary, [text for _, text in rows]))
    assert token_counts == Counter(
        (row[0], len(token_ids), n, token)
        for row, token_ids in expected
        for n, token in enumerate(token_ids)
    )
    assert token_counts.total() > 0.98 * 256 * len(sequences)
