import random

import numpy as np
import pytest

from orderloom.llm.labellers import ABSTAIN, fit_label_model
from orderloom.llm.quality import train_quality_model
from tests.llm.corpus import documents, generate_prose
from tests.samples import collect_by_key, collect_sorted_tuples

# Functions that deliberately corrupt a text to produce low-quality examples.
TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word}#%*" for word in words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(words[1:2] * len(words)),
)


def generate_corpus(seed, num_docs):
    """Generate (doc_id, text) rows in which every fifth text is corrupted."""
    rng = random.Random(seed)
    texts = (generate_prose(rng, rng.randint(40, 150)) for _ in range(num_docs))
    return [
        (n, text if n % 5 else TEXT_CORRUPTORS[n // 5 % 4](text.split()))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, [*generate_corpus(1, 400), (None, None), (7, "")]),
        sample_size=300,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        [label_model.accuracy_on_good, label_model.accuracy_on_bad],
        accuracies,
        atol=0.03,
    )
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == (true_labels[:, 0] > 0)).mean() > (
        majority_preds == (true_labels[:, 0] > 0)
    ).mean()


def test_classifies_unseen_texts_correctly(spark, model):
    scored_df = model.score(documents(spark, generate_corpus(2, 200)))
    assert (
        sum(
            keep == (doc_id % 5 > 0)
            for doc_id, keep in collect_sorted_tuples(scored_df, "doc_id", "keep")
        )
        >= 198
    )


def test_preserves_edge_case_rows_and_scores_long_text_as_a_whole(spark, model):
    clean_text = generate_prose(random.Random(3), 2000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, clean_text + " BUY!!! $$$" * 100_000),
    ]
    scored_df = model.score(documents(spark, rows))
    actual = collect_sorted_tuples(scored_df, "doc_id", "keep", "score", "key")
    assert [row[:2] for row in actual] == [
        (None, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (4, False),
    ]
    assert (
        actual[1][2:] == actual[2][2:] == (0, "extra")
        and scored_df.columns.count("score") == 1
    )


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = train_quality_model(documents(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert (
        collect_by_key(untrained_model.score(documents(spark, [(1, "a b")])), "doc_id")[
            1
        ].score
        == 0.5
    )
