"""A small byte-level convolutional text classifier, implemented in NumPy.

Bytes are embedded and convolved with learned filters. Each filter is max-pooled over chunks that overlap by
50% and cover the whole text. A hidden layer is applied to each chunk, and the mean over all chunks gives one
probability. Adjacent chunks share a half-chunk, so the convolution runs once per half-chunk.

A linear filter cannot test two byte sequences for equality. Each byte therefore has one fixed feature alongside
its embedding, a *repeat flag*: whether the n-gram starting at that byte also occurred shortly before.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from casegraph.llm.batches import sizes_to_offsets, concat_ranges

HALF_BYTES = 32
KERNEL_SIZE = 5
EMBEDDING_SIZE, FILTERS, HIDDEN_UNITS = 7, 48, 32
ECHO_BYTES, ECHO_REACH = 6, 24
PADDING_ID = 256

_SYMBOLS = PADDING_ID + 1
_CHANNELS = EMBEDDING_SIZE + 1
_REPEAT_INPUT = np.repeat(np.float32([0, 2]), _SYMBOLS)[:, None]
_SPAN = HALF_BYTES + KERNEL_SIZE - 1
_WINDOW_INDICES = np.arange(HALF_BYTES)[:, None] + np.arange(KERNEL_SIZE)
_HALVES_AT_ONCE, _ECHOES_AT_ONCE = 96, 1 << 14


class Texts:
    """Concatenated texts, indexed by half-chunk. Every text, even an empty one, has at least one chunk (two halves)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._codes = np.append(
            data + _find_repeated_ngrams(data, offsets) * np.int16(_SYMBOLS),
            np.int16(PADDING_ID),
        )
        self._bounds = offsets
        self.halves = np.maximum(2, -(-np.diff(offsets) // HALF_BYTES))

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Texts":
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets([len(text) for text in texts]),
        )

    def windows(self, text_idx: np.ndarray, half_idx: np.ndarray) -> np.ndarray:
        """Return windows of byte and repeat-flag codes, shaped ``(HALF_BYTES, n_half_chunks, KERNEL_SIZE)``."""
        positions = (
            self._bounds[text_idx] + half_idx * HALF_BYTES + np.arange(_SPAN)[:, None]
        )
        spans = self._codes.take(
            np.where(positions < self._bounds[text_idx + 1], positions, -1)
        )
        return spans[_WINDOW_INDICES].transpose(0, 2, 1)


class ByteNetwork(NamedTuple):
    """The model weights. Gradients and optimizer moments have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""

        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = KERNEL_SIZE * _CHANNELS
        layers = init_weights(_SYMBOLS, EMBEDDING_SIZE, 0.5), init_weights(
            fan_in, FILTERS, fan_in**-0.5
        )
        zeros = (np.zeros(size, np.float32) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1))
        return cls(*layers, init_weights(FILTERS, HIDDEN_UNITS, FILTERS**-0.5), *zeros)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict a probability per text. Half-chunks are batched, so activation memory is independent of length."""
        text_idx = np.repeat(np.arange(len(texts.halves)), texts.halves)
        half_idx = concat_ranges(0, texts.halves)
        logits = np.zeros(len(text_idx))
        for start in range(0, len(text_idx) - 1, _HALVES_AT_ONCE):
            batch = slice(start, start + _HALVES_AT_ONCE + 1)
            pooled = self._convolve(texts.windows(text_idx[batch], half_idx[batch]))[
                1
            ].max(axis=0)
            logits[start + 1 : batch.stop] = (
                self._read_chunks(np.maximum(pooled[:-1], pooled[1:])) @ self.output
            )
        logits[half_idx == 0] = (
            0  # Discard chunks that span the boundary between two texts.
        )
        return _sigmoid(
            np.bincount(text_idx, logits) / (texts.halves - 1) + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean cross-entropy loss.

        ``windows`` must contain both halves of each chunk, and the same number of chunks for each entry of ``labels``.
        """
        windows = windows.reshape(HALF_BYTES, -1, 2, KERNEL_SIZE).swapaxes(1, 2)
        windows = windows.reshape(2 * HALF_BYTES, -1, KERNEL_SIZE)
        inputs, activations = self._convolve(windows)
        pooled = activations.max(axis=0)
        hidden = self._read_chunks(pooled)
        means = hidden.reshape(len(labels), -1, HIDDEN_UNITS).mean(axis=1)

        grad_logits = (
            (_sigmoid(means @ self.output + self.output_bias) - labels) / len(labels)
        ).astype(means.dtype)
        chunks_per_text = len(hidden) // len(labels)
        grad_hidden = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (hidden > 0)
        )
        is_max = activations == pooled
        grad_pooled = grad_hidden @ self.hidden.T / is_max.sum(axis=0, dtype=np.uint8)
        grad_activations = (is_max * grad_pooled).reshape(-1, FILTERS)
        grad_embedded = (grad_activations @ self.filters.T).reshape(-1, _CHANNELS)[
            :, :EMBEDDING_SIZE
        ]
        symbols = (windows.ravel() % _SYMBOLS).astype(np.intp)
        return ByteNetwork(
            np.stack(
                [np.bincount(symbols, column, _SYMBOLS) for column in grad_embedded.T],
                axis=1,
            ),
            inputs.T @ grad_activations,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ means,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lookup_table = np.hstack([np.vstack([self.embedding] * 2), _REPEAT_INPUT])
        inputs = lookup_table.take(windows, axis=0).reshape(-1, KERNEL_SIZE * _CHANNELS)
        return inputs, (inputs @ self.filters).reshape(*windows.shape[:2], FILTERS)

    def _read_chunks(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train_network(
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    seed: int,
    texts_per_class: int = 16,
    chunks_per_text: int = 6,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on class-balanced batches. Return an untrained network if either class is missing.

    Each step samples ``texts_per_class`` texts from each class, and estimates each text's mean from
    ``chunks_per_text`` chunks sampled uniformly across it.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, texts_per_class) for indices in class_indices]
        )
        text_idx = np.repeat(batch, chunks_per_text)
        half_idx = rng.integers(texts.halves[text_idx] - 1)[:, None] + np.arange(2)
        gradients = network.gradients(
            texts.windows(np.repeat(text_idx, 2), half_idx.ravel()), labels[batch]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _find_repeated_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag positions whose ``ECHO_BYTES``-byte n-gram also starts up to ``ECHO_REACH`` bytes earlier in its text."""
    is_repeat = np.zeros(len(data), bool)
    for start, end in zip(offsets, offsets[1:]):
        for batch_start in range(start, end - ECHO_BYTES, _ECHOES_AT_ONCE):
            padded = data[
                batch_start : min(
                    end, batch_start + _ECHOES_AT_ONCE + ECHO_REACH + ECHO_BYTES
                )
            ].tobytes() + bytes(8)
            n_positions = len(padded) - 8 - ECHO_BYTES + 1
            ngrams = np.ndarray(n_positions, "<u8", padded, strides=1) << np.uint64(
                64 - 8 * ECHO_BYTES
            )
            batch_flags = is_repeat[batch_start : batch_start + n_positions]
            for lag in range(1, ECHO_REACH + 1):
                batch_flags[lag:] |= ngrams[lag:] == ngrams[:-lag]
    return is_repeat


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
