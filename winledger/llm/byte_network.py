"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk goes through a byte embedding, a 1D convolution and max
pooling. A hidden layer maps the pooled features to the chunk's logit, and the sigmoid of the mean logit is the
text's probability. The hidden layer also receives a repetition feature: the fraction of filters that reach the same
maximum in both halves of the chunk. It is 1 for repetitive text, a pattern that the pooled features alone could
only learn word by word.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from winledger.llm.arrays import (
    get_lengths,
    concat_ranges,
    lengths_to_offsets,
    row_sums,
)

CHUNK_BYTES = 144
_MIN_OVERLAP = 16
# Pads texts that are shorter than a chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_EMBEDDING_SIZE = 8
_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_HIDDEN_UNITS = 32
# Gives the single repetition feature as much initial influence as all the pooled features combined.
_REPETITION_SCALE = 8

_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_SAMPLED_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def split_overlapping_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced byte chunks covering each text, one per row, and each text's row offsets."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = get_lengths(padded)
    steps = -((CHUNK_BYTES - lengths) // (CHUNK_BYTES - _MIN_OVERLAP))
    text_idx = np.repeat(np.arange(len(texts)), steps + 1)
    starts = (
        concat_ranges(0, steps + 1)
        * (lengths - CHUNK_BYTES)[text_idx]
        // np.maximum(steps, 1)[text_idx]
    )
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[lengths_to_offsets(lengths)[text_idx] + starts], lengths_to_offsets(
        steps + 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """The model weights. All intermediate arrays have the batch (chunk) dimension last."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def untrained(rng: np.random.Generator, prior_logit: float) -> "ByteNetwork":
        """Initialize a network with random filters that outputs ``prior_logit`` for every text."""
        fan_in = _KERNEL_SIZE * _EMBEDDING_SIZE
        pooled_weights = rng.normal(
            0, _NUM_FILTERS**-0.5, (_HIDDEN_UNITS, _NUM_FILTERS)
        )
        repetition_weights = rng.normal(0, _NUM_FILTERS**-0.5, (_HIDDEN_UNITS, 1))
        weights = (
            rng.normal(0, 0.5, (_EMBEDDING_SIZE, 256)),
            rng.normal(0, fan_in**-0.5, (_NUM_FILTERS, fan_in)),
            # The pooled features are all positive, so zero-center their weights to keep units from starting saturated.
            np.hstack(
                [
                    pooled_weights - pooled_weights.mean(axis=1, keepdims=True),
                    repetition_weights,
                ]
            ),
            np.zeros((_HIDDEN_UNITS, 1)),
            np.zeros(_HIDDEN_UNITS),
            np.array([prior_logit]),
        )
        return ByteNetwork(*(layer.astype(np.float32) for layer in weights))

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return sliding windows over the byte embeddings, as a view of shape (half, position, window, chunk)."""
        embedded = (
            self.embedding.take(chunks.T, axis=1)
            .swapaxes(0, 1)
            .reshape(-1, len(chunks))
        )
        windows = sliding_window_view(embedded, self.filters.shape[1], axis=0)[
            ::_EMBEDDING_SIZE
        ].swapaxes(1, 2)
        return windows.reshape(2, -1, *windows.shape[1:])

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the features, hidden activations and logits from the maximum of each half and filter."""
        repetition = np.isclose(*pooled).mean(axis=0, dtype=pooled.dtype)
        features = np.vstack([pooled.max(axis=0), _REPETITION_SCALE * repetition])
        activations = np.tanh(self.hidden @ features + self.hidden_bias)
        return features, activations, self.output @ activations + self.output_bias

    def _chunk_log_odds(self, chunks: np.ndarray) -> np.ndarray:
        pooled = np.full(
            (2, len(self.filters), len(chunks)), -np.inf, self.filters.dtype
        )
        for running_max, half in zip(pooled, self._windows(chunks)):
            for window in half:
                np.maximum(running_max, self.filters @ window, out=running_max)
        return self._head(pooled)[-1]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, offsets = split_overlapping_chunks(texts)
        batches = np.split(
            chunks, range(_INFERENCE_BATCH_SIZE, len(chunks), _INFERENCE_BATCH_SIZE)
        )
        logits = np.concatenate(
            [self._chunk_log_odds(batch) for batch in batches], dtype=float
        )
        return _sigmoid(row_sums(logits, offsets) / np.diff(offsets))

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy, given the same number of consecutive chunks per label."""
        conv_out = self.filters @ self._windows(chunks)
        max_positions = conv_out.reshape(-1, *conv_out.shape[2:]).argmax(axis=0)
        features, activations, logits = self._head(conv_out.max(axis=1))
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

        grad_logits = (
            np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        ).astype(activations.dtype)
        grad_hidden = np.outer(self.output, grad_logits) * (1 - activations**2)
        grad_pooled = self.hidden[:, :_NUM_FILTERS].T @ grad_hidden
        # Gradients only flow through each filter's argmax window. Accumulate them by filter, kernel offset and byte.
        kernel_offsets = np.arange(_KERNEL_SIZE)
        window_bytes = chunks[
            np.arange(len(chunks))[:, None], max_positions[..., None] + kernel_offsets
        ]
        bins = (
            np.arange(_NUM_FILTERS)[:, None, None] * _KERNEL_SIZE + kernel_offsets
        ) * 256 + window_bytes
        grad_sums = np.bincount(
            bins.ravel(),
            np.repeat(grad_pooled, _KERNEL_SIZE),
            _NUM_FILTERS * _KERNEL_SIZE * 256,
        )
        grad_sums = grad_sums.reshape(-1, 256)
        return ByteNetwork(
            embedding=self.filters.reshape(-1, _EMBEDDING_SIZE).T @ grad_sums,
            filters=(grad_sums @ self.embedding.T).reshape(self.filters.shape),
            hidden=grad_hidden @ features.T,
            hidden_bias=grad_hidden.sum(axis=1, keepdims=True),
            output=activations @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def fit_network(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on mini-batches of random chunks from randomly sampled texts. Labels must be in [0, 1]."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(
        rng, np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=(_TRAIN_BATCH_SIZE, 1))
        chunk_idx = rng.integers(
            offsets[text_idx],
            offsets[text_idx + 1],
            (_TRAIN_BATCH_SIZE, _SAMPLED_CHUNKS_PER_TEXT),
        )
        gradients = network.gradient(
            chunks[chunk_idx.ravel()], labels[text_idx.ravel()]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            update = (
                m
                / (1 - _MEAN_DECAY**step)
                / (np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
