"""A convolutional network that classifies fixed-length windows of bytes.

Based on Kim, "Convolutional neural networks for sentence classification" (2014): byte embeddings, filters of
several widths, global max pooling, and a softmax.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablecontext.llm.descent import Adam

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# With this stride, windows overlap just enough to apply each filter once at every byte position.
STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1

# Filters are stored as columns of one matrix, with narrower filters zero-padded to the maximum width.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[
    :, None
] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, ordered by position and then window."""
        ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(
            1, 0, 2
        )
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return ngrams, inputs, (inputs @ self.filters).reshape(STRIDE, len(windows), -1)

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, batch_size: int = 64) -> np.ndarray:
        """Return the class probabilities for each window, using batches small enough to fit in the CPU cache."""
        batches = np.split(windows, range(batch_size, len(windows), batch_size))
        return np.concatenate(
            [self._classify(self._convolve(batch)[2])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter array."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(
            grad_feature_maps,
            feature_maps.argmax(axis=0)[None],
            grad_pooled[None],
            axis=0,
        )
        grad_feature_maps = grad_feature_maps.reshape(len(inputs), -1)
        grad_inputs = (grad_feature_maps @ self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        byte_ids = ngrams.ravel()
        grad_embedding = np.stack(
            [np.bincount(byte_ids, column, 256) for column in grad_inputs.T], axis=1
        )
        grad_filters = inputs.T @ grad_feature_maps * _FILTER_MASK
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    batch_size: int = 64,
    seed: int = 42,
) -> ByteNetwork:
    """Train a network on byte windows with zero-based class labels."""
    rng = np.random.default_rng(seed)
    n_filters = _FILTER_MASK.shape[1]
    n_classes = labels.max() + 1
    initial_parameters = [
        rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    ]
    network = ByteNetwork(*[values.astype(np.float32) for values in initial_parameters])
    optimizer = Adam(network, 0.02, n_steps)
    for batch in rng.integers(len(windows), size=(n_steps, batch_size)):
        optimizer.step(network.gradients(windows[batch], labels[batch]))
    return network
