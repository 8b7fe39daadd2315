"""A small byte-level convolutional network (based on Kim, 2014), implemented in NumPy.

Bytes in a fixed-length window are embedded, convolved with filters of several widths and max-pooled.
A softmax layer converts the pooled features into class probabilities.
"""

from dataclasses import astuple, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
# Distance between window starts. Windows overlap just enough for the widest filter to cover each position once.
STRIDE = 128
WINDOW_BYTES = STRIDE + max(FILTER_WIDTHS) - 1
PADDING = 256

_PATCH_SIZE = max(FILTER_WIDTHS) * EMBEDDING_SIZE
# All filters share one weight matrix; rows beyond a filter's width are masked to zero.
_FILTER_MASK = np.arange(_PATCH_SIZE)[:, None] < EMBEDDING_SIZE * np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_BATCH_SIZE, _LEARNING_RATE = 64, 0.02


def build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one window per start offset, taking `sizes` bytes from `data` and right-padding with `PADDING`."""
    positions = np.arange(WINDOW_BYTES)
    return np.where(
        positions < sizes[:, None],
        data.take(starts[:, None] + positions, mode="clip"),
        np.int16(PADDING),
    )


@dataclass(frozen=True)
class ByteNetwork:
    """The network's parameters."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._responses(self._patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = self._patches(windows)
        responses = self._responses(patches)
        features, error = self._classify(responses.max(axis=0))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        d_features = error @ self.output.T * (features > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        max_pos = responses.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_pos, window_idx], d_features)
            * _FILTER_MASK
        )
        tokens = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1)[
            window_idx, max_pos
        ].ravel()
        d_tokens = (d_features[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embeddings = np.column_stack(
            [np.bincount(tokens, column, PADDING + 1) for column in d_tokens.T]
        )
        return ByteNetwork(
            d_embeddings,
            d_filters,
            d_features.sum(axis=0),
            features.T @ error,
            error.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in the widest filter's receptive field, for each position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _PATCH_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, _PATCH_SIZE) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network with Adam and class-balanced sampling. Labels must be contiguous integers starting at 0."""
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    parameters = astuple(_init_network(len(class_sizes), rng))
    network = ByteNetwork(*parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (steps, _BATCH_SIZE),
        p=1 / (class_sizes[labels] * len(class_sizes)),
    )
    for step, batch in enumerate(batches, start=1):
        # Truncate about a third of the windows to simulate short texts and the ends of long ones.
        sizes = rng.integers(8, 3 * WINDOW_BYTES, (_BATCH_SIZE, 1))
        truncated = np.where(np.arange(WINDOW_BYTES) < sizes, windows[batch], PADDING)
        gradients = astuple(network.gradients(truncated, labels[batch]))
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(n_classes: int, rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    n_filters = _FILTER_MASK.shape[1]
    return ByteNetwork(
        embeddings=sample_normal(0.3, PADDING + 1, EMBEDDING_SIZE),
        filters=sample_normal(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        filter_bias=np.zeros(n_filters, np.float32),
        output=sample_normal(0.1, n_filters, n_classes),
        output_bias=np.zeros(n_classes, np.float32),
    )
