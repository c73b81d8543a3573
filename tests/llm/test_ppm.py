import random
from collections import Counter, defaultdict
from math import log10

import pyarrow as pa
import pytest

from orderloom.llm import counting
from orderloom.llm.ppm import PartialMatchModel
from orderloom.llm.word_frequencies import WordFrequencies
from orderloom.llm.words import Words
from tests.llm.corpus import documents, generate_prose, split_words


def contexts(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [
        (padded[position - order : position], padded[position])
        for position in range(order, len(padded))
    ]


class ReferencePpmModel:
    """Reference prediction by partial matching (PPM) model that scores one symbol at a time with an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, symbol), count in Counter(
            pair for text in texts for pair in contexts(text, order)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    def probability(self, context, symbol):
        escape_prob, excluded = 1, set()
        for symbol_counts in filter(
            None, (self.followers[context[start:]] for start in range(self.order + 1))
        ):
            denominator = sum(
                count for other, count in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / denominator
            escape_prob, excluded = (
                escape_prob * len(symbol_counts) / denominator,
                excluded | symbol_counts.keys(),
            )
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        pair_counts = Counter(contexts(text, self.order))
        return sum(
            count * log10(self.probability(*pair))
            for pair, count in pair_counts.items()
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpmModel(["abracadabra", "abba"], 2)
    for context in (b"ab", b"zb", b"zz"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(1)
    train_texts = [
        None,
        "",
        "A\0b",
        generate_prose(rng, 8000),
        *(generate_prose(rng, 30, lang) for lang in ["ka", "sz"] * 30),
    ]
    train_texts += train_texts[5:8]
    texts = dict(
        enumerate(
            [
                *train_texts,
                generate_prose(rng, 50),
                generate_prose(rng, 50, "el"),
                "KA\tKi ŚĆ 🙂",
            ]
        )
    ) | {None: "no id"}
    train_df = documents(spark, list(enumerate(train_texts)))
    scorers = WordFrequencies(train_df), PartialMatchModel(train_df, order)
    scored_df = counting.score_documents(
        documents(spark, [*texts.items(), (5, texts[5])]), *scorers, block_bytes=20_000
    )
    scored_rows = scored_df.collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter([*texts, 5])

    model = ReferencePpmModel(train_texts, order)
    word_counts = Counter(
        word for text in train_texts for word in [*split_words(text, True), ""]
    )
    for row in scored_rows:
        token_counts = [
            word_counts[word] for word in [*split_words(texts[row.doc_id], True), ""]
        ]
        unigram_log_prob = sum(
            log10((count + 0.1) / (word_counts.total() + 0.1 * (len(word_counts) + 1)))
            for count in token_counts
        )
        expected = (
            len(token_counts),
            sum(map(bool, token_counts)),
            word_counts.total(),
            unigram_log_prob,
            model.score(texts[row.doc_id]),
        )
        assert row[1:6] == pytest.approx(expected, rel=1e-9)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert bits_per_byte[len(train_texts)] < 4 < 8 < bits_per_byte[len(train_texts) + 1]
    assert (
        "ReusedExchange" in scored_df._jdf.queryExecution().executedPlan().toString()
    ), "the texts are shuffled once"


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    empty_df = documents(spark, [])
    scorers = WordFrequencies(empty_df), PartialMatchModel(empty_df)
    (row,) = counting.score_documents(
        documents(spark, [(1, "a b")]), *scorers
    ).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, -4 * log10(256), 8))
    assert counting.score_documents(empty_df, *scorers).collect() == []


def test_heavily_duplicated_rows_are_scored_once_and_all_returned(spark, monkeypatch):
    class BlockSizeScorer(WordFrequencies):
        columns = "block_rows long"

        def score(self, texts, keys, values):
            return {"block_rows": [len(texts)] * len(texts)}

    monkeypatch.setattr(counting, "_COPIES_AT_ONCE", 100)
    rows = (
        [(None, "the same")] * 1001
        + [(1, None)] * 300
        + [(2, "twice")] * 2
        + [(3, "long " * 1000), (1, "other")]
    )
    input_df = documents(spark, rows)
    scored_rows = counting.score_documents(
        input_df, BlockSizeScorer(input_df), block_bytes=2000
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(row.block_rows for row in scored_rows) <= 6


def test_distinct_keys_are_preserved_when_task_buffer_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(counting, "MAX_KEYS_HELD", 10)
    monkeypatch.setattr(counting, "_SORTED_BYTES", 20)
    texts = pa.array([f"w{n} w{n + 1} common" for n in range(100)])
    assert (
        len(counting.distinct_keys(texts, lambda batch: Words(batch).hashes())) == 102
    )
