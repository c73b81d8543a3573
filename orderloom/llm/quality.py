"""Scores text quality using weak supervision instead of manual labels.

Heuristic labellers vote on every document, and expectation-maximisation estimates each labeller's accuracy from their
agreement. The resulting probabilities are soft labels for a linear classifier over hashed words and word shapes, which
also scores texts on which the heuristics abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.batches import bounds_from_sizes, group_sums, map_text_chunks
from orderloom.llm.fitting import optimize_adam, sigmoid
from orderloom.llm.frames import bounded_sample, uniform, with_fields
from orderloom.llm.hashing import mix
from orderloom.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordFeatures,
    apply_labellers,
    fit_label_model,
)

_EXAMPLE_SCHEMA = "target double, slots array<int>, shares array<float>"


def _hash_features(features: WordFeatures, num_buckets: int) -> np.ndarray:
    """Return each word's hash bucket for every feature type: the word itself, shape, prefix, suffix and repetition."""
    prefix = features.first * 8 + features.second
    suffix = features.next_to_last * 8 + features.last
    shape = (np.minimum(features.lengths, 12) * 64 + prefix) * 64 + suffix
    repetition = features.repeats_previous * 2 + features.repeats_phrase
    feature_codes = [
        code.astype(np.uint64) * 4 + kind
        for kind, code in enumerate((shape, prefix, suffix, repetition))
    ]
    return np.stack([features.hashes, *map(mix, feature_codes)]).view(np.int64) & (
        num_buckets - 1
    )


@dataclass(frozen=True)
class QualityModel:
    """The estimated labeller accuracies and the linear classifier trained on their combined votes."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the full `text` is high quality, and `keep` (`score >= threshold`).

        Text that is null or has no words scores 0. All rows are returned, including duplicates, without a shuffle.
        Existing `score` and `keep` columns are overwritten.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            features = WordFeatures(texts)
            mean_weights = features.mean(
                self.weights[_hash_features(features, len(self.weights))].sum(axis=0)
            )
            scores = np.where(
                features.words.counts > 0, sigmoid(self.bias + mean_weights), 0.0
            )
            return pa.StructArray.from_arrays(
                [scores, scores >= threshold], ["score", "keep"]
            )

        return with_fields(
            documents, map_text_chunks(score_texts, "score double, keep boolean")
        )


def _fit_corpus_label_model(
    documents: DataFrame, labellers: Sequence[Labeller]
) -> tuple[LabelModel, int]:
    """Return the fitted label model and the document count. Only counts per vote pattern are collected."""

    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = apply_labellers(labellers, WordFeatures(texts))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(labellers), votes.ravel()
        )

    pattern_counts = sorted(
        documents.select(
            map_text_chunks(compute_votes, "array<tinyint>").alias("votes")
        )
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts])
    return fit_label_model(patterns, counts), int(counts.sum())


def _fit_scorer(
    examples: pa.StructArray, num_buckets: int, steps: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression on soft labels and return its weights and bias."""
    sizes = examples.field("slots").value_lengths().to_numpy()
    targets = examples.field("target").to_numpy()
    active_buckets, feature_indices = np.unique(
        examples.field("slots").flatten().to_numpy(), return_inverse=True
    )
    feature_values = examples.field("shares").flatten().to_numpy()
    bounds = bounds_from_sizes(sizes)
    active_weights = np.zeros(len(active_buckets))
    bias = np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            sigmoid(
                bias
                + group_sums(active_weights[feature_indices] * feature_values, bounds)
            )
            - targets
        ) / max(len(targets), 1)
        weight_gradients = np.bincount(
            feature_indices,
            np.repeat(errors, sizes) * feature_values,
            len(active_buckets),
        )
        return [
            weight_gradients + l2_penalty * active_weights,
            errors.sum(keepdims=True),
        ]

    optimize_adam([active_weights, bias], compute_gradients, steps, rate=0.5)
    weights = np.zeros(num_buckets, np.float32)
    weights[active_buckets] = active_weights
    return weights, float(bias[0])


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 5000,
    hash_bits: int = 17,
    steps: int = 100,
    l2_penalty: float = 2e-5,
) -> QualityModel:
    """Estimate labeller accuracies on all `documents`, then fit the classifier on at most `sample_size` of them.

    The sample is collected as hashed features, so even a very long text has at most 2^`hash_bits` entries. With no
    training documents, the model scores 0.5 for every text that contains words.
    """
    texts = documents.select("doc_id", "text")
    num_buckets = 1 << hash_bits
    label_model, doc_count = _fit_corpus_label_model(texts, labellers)

    def build_examples(texts: pa.Array) -> pa.Array:
        features = WordFeatures(texts)
        doc_indices = np.repeat(np.arange(len(texts)), features.words.counts)
        doc_bucket_keys, counts = np.unique(
            doc_indices * num_buckets + _hash_features(features, num_buckets),
            return_counts=True,
        )
        doc_indices, buckets = np.divmod(doc_bucket_keys, num_buckets)
        bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        fields = {
            "target": label_model.posterior(apply_labellers(labellers, features)),
            "slots": pa.ListArray.from_arrays(bounds, buckets.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(
                bounds, (counts / features.words.counts[doc_indices]).astype(np.float32)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    sample = bounded_sample(
        texts,
        sample_size,
        uniform("doc_id", "text"),
        doc_count,
        map_text_chunks(build_examples, _EXAMPLE_SCHEMA),
    )
    return QualityModel(
        label_model, *_fit_scorer(sample, num_buckets, steps, l2_penalty)
    )
