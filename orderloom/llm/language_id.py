"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    bounds_from_sizes,
    enumerate_groups,
    group_sums,
    map_text_chunks,
    text_bytes,
)
from orderloom.llm.byte_network import PADDING, ByteNetwork
from orderloom.llm.frames import uniform, with_fields

UNDETERMINED = "und"
WINDOW_BYTES = 68
FILTER_WIDTHS = (1, 2, 3, 5)
LETTER = r"\p{L}"

_EXCERPT_CHARS = 256


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding byte windows and their bounds per text. Windows overlap to cover every filter position."""
    stride = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
    data, bounds = text_bytes(texts, b" ", b" " + bytes([PADDING]) * WINDOW_BYTES)
    window_counts = -((WINDOW_BYTES + 1 - np.diff(bounds)) // stride)
    text_idx, window_idx = enumerate_groups(window_counts)
    return sliding_window_view(data, WINDOW_BYTES)[
        bounds[text_idx] + window_idx * stride
    ], bounds_from_sizes(window_counts)


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and a network of a few thousand weights, which is serialized with each task."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def _predict(self, texts: pa.Array) -> pa.Array:
        windows, bounds = _build_byte_windows(texts)
        # Bytes below "A" (digits, punctuation and padding) carry little language signal, so they add no weight.
        window_weights = (windows >= ord("A")).sum(axis=1, keepdims=True) + 1e-6
        scores = group_sums(
            self.network.probabilities(windows) * window_weights, bounds
        )
        languages = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, scores.max(axis=1) / scores.sum(axis=1)], ["lang_pred", "score"]
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, its probability averaged over the whole text, without a shuffle.

        Only the `text` column is used. The prediction is `und` with score 0 if the text is null or has no letters, or
        if the model had no training data. Ties go to the language that sorts first. All rows are preserved, including
        duplicates, and existing `lang_pred` and `score` columns are overwritten.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        has_letter = F.col("text").rlike(LETTER)
        return with_fields(
            documents, map_text_chunks(self._predict, "lang_pred string, score double")
        ).withColumns(
            {
                "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            }
        )


def train_language_model(
    labelled: DataFrame,
    sample_size: int = 8000,
    steps: int = 400,
    filters_per_width: int = 12,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identifier on rows with a non-null `lang` and a `text` containing a letter.

    The network is fitted on at most `sample_size` documents, stratified equally by language so that rare languages are
    represented. Each contributes an excerpt at a random offset. The sample does not depend on the partitioning.
    """
    eligible = labelled.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    lang_counts = dict(
        eligible.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(sample_size)
    )
    if not lang_counts:
        return LanguageModel((), None)

    # Approximate each document's rank in a random ordering within its language.
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    rank = uniform(F.lit(seed), "doc_id", "text") * lang_count
    offset = uniform("doc_id", F.lit(seed)) * F.greatest(
        F.length("text") - _EXCERPT_CHARS, F.lit(0)
    )
    sample = (
        eligible.filter(rank <= sample_size / len(lang_counts) + 20)
        .select(
            rank.alias("turn"),
            "lang",
            F.substring("text", offset.cast("int") + 1, _EXCERPT_CHARS).alias("text"),
        )
        .orderBy("turn", "lang")
        .take(sample_size)
    )
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel((), None)

    windows, bounds = _build_byte_windows(pa.array([row.text for row in sample]))
    labels = np.repeat([languages.index(row.lang) for row in sample], np.diff(bounds))
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        len(languages), FILTER_WIDTHS, filters_per_width, dimensions=8, random=rng
    )
    network.fit(windows, labels, steps, rng)
    return LanguageModel(languages, network)
