"""Cheap, overlapping labelling functions for text quality, and a label model that estimates their accuracies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import group_sums
from orderloom.llm.fitting import sigmoid
from orderloom.llm.words import Words

GOOD, ABSTAIN, BAD = 1, 0, -1

SYMBOL, LOWER, UPPER, DIGIT, STOP, SPACE = range(6)


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a character class. Non-ASCII bytes are mostly parts of letters, so they count as lowercase."""
    byte_classes = np.where(np.arange(256) < 128, SYMBOL, LOWER).astype(np.uint8)
    for byte_class, chars in (
        (LOWER, ascii_lowercase),
        (UPPER, ascii_uppercase),
        (DIGIT, digits),
        (STOP, ".,;:?!"),
        (SPACE, whitespace),
    ):
        byte_classes[list(chars.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class WordFeatures:
    """Features of a batch of texts for the labellers and the scorer, as arrays with one entry per word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        self.first, self.second = (
            _BYTE_CLASSES[words.data[words.starts + offset]] for offset in (0, 1)
        )
        self.next_to_last, self.last = (
            _BYTE_CLASSES[words.data[words.ends + offset]] for offset in (-2, -1)
        )
        self._owners = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)

    @cached_property
    def repeats_previous(self) -> np.ndarray:
        """Whether each word equals the previous word."""
        return np.diff(self.hashes + self._owners, prepend=np.uint64(0)) == 0

    @cached_property
    def repeats_phrase(self) -> np.ndarray:
        """Whether the trigram starting at each word occurs earlier in the same text."""
        trigrams = pa.array(self.words.phrase_hashes(self.hashes, 3) + self._owners)
        running_max_index = np.maximum.accumulate(
            trigrams.dictionary_encode().indices.to_numpy()
        )
        return np.diff(running_max_index, prepend=-1) == 0

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word values for each text, or 0 for a text without words."""
        return group_sums(values, self.words.bounds) / np.maximum(self.words.counts, 1)


@dataclass(frozen=True)
class Labeller:
    """Labels a text by the fraction of words `fault` flags, abstaining between the thresholds and on short texts."""

    name: str
    fault: Callable[[WordFeatures], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 1

    def votes(self, features: WordFeatures) -> np.ndarray:
        fault_rate = features.mean(self.fault(features))
        conditions = [
            features.words.counts < self.min_words,
            fault_rate > self.bad_above,
            fault_rate < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def _is_plain(word: WordFeatures) -> np.ndarray:
    return (word.first == LOWER) & (word.last == LOWER) & ~word.repeats_previous


def _ends_clause(word: WordFeatures) -> np.ndarray:
    return (word.last == STOP) & (word.next_to_last != STOP) & ~word.repeats_previous


LABELLERS = (
    Labeller("symbols", lambda word: word.last == SYMBOL, 0.1, 0.3, 2),
    Labeller(
        "odd_endings",
        lambda word: (word.last != LOWER) & ~_ends_clause(word),
        0.2,
        0.35,
        2,
    ),
    Labeller(
        "non_words",
        lambda word: (word.first != LOWER) & (word.first != UPPER),
        0.15,
        0.35,
        3,
    ),
    Labeller(
        "shouting",
        lambda word: (word.first == UPPER) & (word.second == UPPER),
        0.1,
        0.5,
        2,
    ),
    Labeller("few_plain_words", lambda word: ~_is_plain(word), 0.5, 0.65, 20),
    Labeller(
        "no_function_words",
        lambda word: ~_is_plain(word) | (word.lengths > 3),
        0.9,
        0.98,
        30,
    ),
    Labeller("no_sentences", lambda word: ~_ends_clause(word), 0.96, 0.985, 30),
    Labeller("stutter", lambda word: word.repeats_previous, 0.1, 0.4, 4),
    Labeller("repeated_phrases", lambda word: word.repeats_phrase, 0.3, 0.65, 10),
)


def apply_labellers(
    labellers: Sequence[Labeller], features: WordFeatures
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.stack([labeller.votes(features) for labeller in labellers], axis=1)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labeller's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good given its votes, ignoring labellers no better than chance."""
        good_weights = np.maximum(
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)), 0
        )
        bad_weights = np.maximum(
            np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good)), 0
        )
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Estimate labeller accuracies from vote pattern counts, without ground-truth labels.

    Uses the expectation-maximisation algorithm of Dawid and Skene (1979). A text is initially labelled bad if any
    labeller votes bad, and every estimate is smoothed with a prior of three successes in four trials.
    """

    def estimate_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + 3) / (trials + 4)

    def m_step(posterior: np.ndarray) -> LabelModel:
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        has_vote = patterns != ABSTAIN
        return LabelModel(
            float(estimate_rate(good_counts.sum(), counts.sum())),
            estimate_rate(good_counts @ (patterns == GOOD), good_counts @ has_vote),
            estimate_rate(bad_counts @ (patterns == BAD), bad_counts @ has_vote),
        )

    model = m_step(1.0 - (patterns == BAD).any(axis=1))
    for _ in range(iterations):
        model = m_step(model.posterior(patterns))
    return model
