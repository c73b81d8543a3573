import random
from collections import Counter, defaultdict

import pytest

from orderloom.llm.mixing import SourceMix
from orderloom.llm.queries import standard_mix
from tests.llm.corpus import documents, generate_prose, split_words
from tests.samples import create_dataframe, collect_sorted_tuples


def redistribute_capped_shares(sizes, weights, total_budget, max_epochs):
    """Cap sources at their epoch limit and redistribute the remaining budget by weight until none exceeds its limit."""
    capped = {}
    while True:
        budget_per_weight = (total_budget - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        over_limit = {
            name: max_epochs * size
            for name, size in sizes.items()
            if budget_per_weight * weights[name] > max_epochs * size
        }
        if over_limit == capped:
            return {
                name: capped.get(name, budget_per_weight * weights[name])
                for name in sizes
            }
        capped = over_limit


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["a"] * 300 + ["B"] * 10 + ["é"] * 150 + ["c"] * 95 + [None] * 120
    doc_rows = [
        (n, f" {generate_prose(rng, rng.randint(1, 40))}\n", None, source)
        for n, source in enumerate(sources)
    ]
    return [
        *doc_rows,
        (900, None, None, ""),
        (901, " ", None, "a"),
        (None, generate_prose(rng, 5000), None, "a"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return standard_mix(documents(spark, rows))


def test_allocation_matches_each_source_budget(mix, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_capped_shares(
        sizes, {"": 3, "B": 1, "a": 2, "c": 3, "é": 1, None: 2}, 1.5 * sizes.total(), 2
    )
    for row in mix.allocation().collect():
        rows_by_source[row.source].append(row)

    assert (
        sum(map(len, rows_by_source.values())) == len(rows)
        and targets["B"] == 2 * sizes["B"]
    )
    for source, source_rows in rows_by_source.items():
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        epochs_per_doc = [row.taken / row.size for row in source_rows if row.size] or [
            0
        ]
        assert (
            max(epochs_per_doc) <= min(2, min(epochs_per_doc) + 1)
            and sum(epochs % 1 > 0 for epochs in epochs_per_doc) <= 1
        )


def test_mixed_document_word_counts_match_allocation(mix, rows):
    texts = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    for row in mix.documents().collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.epoch in (0, 1)
            and row.key == "extra"
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        dict(collect_sorted_tuples(mix.allocation(), "doc_id", "taken"))
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    assert collect_sorted_tuples(
        standard_mix(documents(spark, rows[::-1], partitions=5)).allocation()
    ) == collect_sorted_tuples(mix.allocation())


def test_duplicate_rows_are_truncated_equally_and_unweighted_source_is_excluded(spark):
    input_df = documents(
        spark, [*[(1, "a b c d", None, "x")] * 2, (2, "a b c d", None, "y")]
    )
    mix = SourceMix(
        input_df,
        create_dataframe(
            spark, "source string, weight double", [("x", 1), ("unused", 5)]
        ),
        share=0.5,
    )
    assert collect_sorted_tuples(mix.allocation(), "doc_id", "target", "taken") == [
        (1, 6, 3),
        (1, 6, 3),
        (2, 0, 0),
    ]
    assert collect_sorted_tuples(mix.documents(), "text") == [("a b c",)] * 2
