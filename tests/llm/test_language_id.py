import random

import numpy as np
import pytest

from orderloom.llm.byte_network import ByteNetwork
from orderloom.llm.language_id import train_language_model
from tests.llm.corpus import SYLLABLES, documents, generate_prose
from tests.samples import collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    """Train a language classifier on an imbalanced corpus where one language accounts for 90% of the documents."""
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 40, lang), lang)
        for n, lang in enumerate(["ka"] * 360 + ["sz", "el"] * 20)
    ]
    invalid_rows = [(900, None, "xx"), (901, "123", "yy"), (902, "ka ki", None)]
    return train_language_model(
        documents(spark, rows + invalid_rows), sample_size=90, steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 2, 4, rng)
    windows = rng.integers(0, 5, (6, 9))
    labels = np.arange(6) % 3
    vars(network).update(
        {
            name: value.astype(float)
            for name, value in vars(network).items()
            if name != "span"
        }
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        step = (
            1e-7
            * rng.standard_normal(weight.shape)
            * (network.taps if weight is network.filters else 1)
        )
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    rows = [
        (n, generate_prose(rng, rng.randint(3, 60), lang), "ka")
        for n, lang in enumerate(languages)
    ]
    predictions = collect_sorted_tuples(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ("el", "ka", "sz")
    assert sum(lang == languages[n] for n, lang, _ in predictions) >= 118 and all(
        0 < row[2] <= 1 for row in predictions
    )


def test_preserves_edge_case_rows_and_classifies_long_text_as_a_whole(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_prose(rng, 5000, 'ka')} {generate_prose(rng, 60_000, 'el')}"
    rows = [
        (None, "wie prz"),
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, long_text),
        (5, "kaki"),
        (5, "kaki"),
    ]
    predictions = collect_sorted_tuples(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred", "score", "row"
    )
    assert [row[1] for row in predictions] == [
        "sz",
        "und",
        "und",
        "und",
        "el",
        "ka",
        "ka",
    ]
    assert {row[2:] for row in predictions[1:4]} == {(0, "extra")}


def test_language_is_undetermined_without_training_labels(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        untrained_model.identify(documents(spark, [(1, "kaki")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.identify(documents(spark, [])).collect() == []
