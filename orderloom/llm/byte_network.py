"""A convolutional network that classifies fixed-length byte windows (based on Kim, EMNLP 2014)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.fitting import optimize_adam, softmax

PADDING = 0

_WINDOW_BATCH_SIZE = 64


class ByteNetwork:
    """A byte-level CNN with embeddings, filters of several widths, global max pooling, ReLU and a softmax output.

    Narrow filters are zero-padded to the maximum width, so all widths share one matrix multiplication.
    """

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        dimensions: int,
        random: np.random.Generator,
    ) -> None:
        self.span = max(widths)
        filter_widths = np.repeat(widths, filters_per_width)
        self.taps = np.repeat(np.arange(self.span), dimensions)[:, None] < filter_widths
        self.embedding = random.standard_normal((256, dimensions), np.float32)
        self.filters = random.standard_normal(self.taps.shape, np.float32) * self.taps
        self.filters /= np.sqrt(filter_widths * dimensions)
        self.filter_bias = np.zeros(len(filter_widths), np.float32)
        self.output = 0.05 * random.standard_normal(
            (len(filter_widths), n_classes), np.float32
        )
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings, and activations indexed by (position, window, filter)."""
        patches = sliding_window_view(windows.T, self.span, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (
            patches,
            embedded,
            (embedded @ self.filters).reshape(*patches.shape[:2], -1),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            rows = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[rows] = self._convolve(windows[rows])[2].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in `weights`."""
        patches, embedded, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)[None]
        features, d_logits = self._classify(
            np.take_along_axis(activations, max_positions, 0)[0]
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        d_pooled = (d_logits @ self.output.T) * (features > 0)
        d_activations = np.zeros_like(activations)
        np.put_along_axis(d_activations, max_positions, d_pooled[None], 0)
        d_activations = d_activations.reshape(len(embedded), -1)
        d_embed = (d_activations @ self.filters.T).reshape(patches.size, -1)
        byte_ids = patches.ravel().astype(np.intp)
        return [
            np.stack(
                [np.bincount(byte_ids, component, 256) for component in d_embed.T],
                axis=1,
            ),
            (embedded.T @ d_activations) * self.taps,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train on labeled windows. A quarter of the sampled windows are truncated to simulate the end of a text."""
        length = windows.shape[1]

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = random.integers(len(windows), size=_WINDOW_BATCH_SIZE)
            ends = np.where(
                random.random(len(batch)) < 0.25,
                random.integers(self.span, length, len(batch)),
                length,
            )
            return self.gradients(
                np.where(np.arange(length) < ends[:, None], windows[batch], PADDING),
                labels[batch],
            )

        optimize_adam(self.weights, compute_batch_gradients, steps, rate=0.03)
