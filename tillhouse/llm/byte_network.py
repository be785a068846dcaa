"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks, which are encoded by a convolution, max pooling and a
hidden layer. The activations are then mean- and max-pooled across chunks to predict a single
probability. The mean captures the text's overall content, and the max its most unusual part.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.texts import (
    run_offsets,
    run_indices,
    positions_in_runs,
    to_utf8_buffer,
)

CHUNK_BYTES = 256
OVERLAP_BYTES = 16

# Padding value for texts shorter than one chunk.
_PADDING = 256

# Sized so that the convolution output for one batch fits in the CPU cache.
_CHUNKS_PER_BATCH = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network architecture and for training with Adam."""

    filters: int = 32
    width: int = 4
    hidden: int = 16
    steps: int = 600
    batch_texts: int = 16
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class Chunks(NamedTuple):
    """Chunked texts: one row of byte values per chunk, and the number of chunks per text."""

    values: np.ndarray
    per_text: np.ndarray


class Network(NamedTuple):
    """Model weights. ``filters[i, b]`` holds the weights for byte ``b`` at kernel position ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = [
            self._responses(values).max(axis=0)
            for values in _split_into_batches(chunks.values)
        ]
        return self._combine(np.concatenate(pooled), chunks.per_text)[-1]

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        pooled, max_indices = [], []
        for values in _split_into_batches(chunks.values):
            conv_output = self._responses(values)
            pooled.append(conv_output.max(axis=0))
            max_indices.append((conv_output == pooled[-1]).argmax(axis=0))
        pooled = np.concatenate(pooled)
        max_indices = np.concatenate(max_indices)
        activations, text_features, probabilities = self._combine(
            pooled, chunks.per_text
        )

        grad_logits = (probabilities - labels) / len(labels)
        text_idx = run_indices(chunks.per_text)
        starts = run_offsets(chunks.per_text)[:-1]
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, self.output), 2)
        is_max = activations == np.hsplit(text_features, 2)[1][text_idx]
        grad_max = grad_max / np.add.reduceat(is_max, starts, dtype=np.int64)
        grad_hidden = (grad_mean / chunks.per_text[:, None])[text_idx] + grad_max[
            text_idx
        ] * is_max
        grad_hidden *= activations > 0
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()

        # Only the window selected by max pooling contributes to a filter's gradient.
        grad_filters = np.zeros_like(self.filters)
        for pos, grad_slice in enumerate(grad_filters):
            selected_bytes = np.take_along_axis(
                chunks.values, max_indices + pos, axis=1
            ).astype(np.int64)
            flat_indices = selected_bytes * grad_slice.shape[1] + np.arange(
                grad_slice.shape[1]
            )
            grad_slice.flat = np.bincount(
                flat_indices.ravel(), grad_pooled, grad_slice.size
            )
        return Network(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            text_features.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, values: np.ndarray) -> np.ndarray:
        """Convolve one-hot bytes as a sum of lookups. The output shape is (window, chunk, filter)."""
        bytes_by_pos = np.ascontiguousarray(values.T, np.intp)
        num_windows = CHUNK_BYTES - len(self.filters) + 1
        conv_output = self.filters[0].take(bytes_by_pos[:num_windows], axis=0)
        for pos in range(1, len(self.filters)):
            conv_output += self.filters[pos].take(
                bytes_by_pos[pos : pos + num_windows], axis=0
            )
        return conv_output

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        starts = run_offsets(chunk_counts)[:-1]
        mean = np.add.reduceat(activations, starts) / chunk_counts[:, None]
        text_features = np.hstack([mean, np.maximum.reduceat(activations, starts)])
        logits = text_features @ self.output + self.output_bias
        return activations, text_features, np.exp(-np.logaddexp(0, -logits))


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split each text into overlapping chunks.

    The last chunk is aligned to the end of the text, so only texts shorter than a chunk are padded.
    """
    data, offsets = to_utf8_buffer(texts)
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_start // stride) + 1
    text_idx = run_indices(chunk_counts)
    starts = offsets[text_idx] + np.minimum(
        positions_in_runs(chunk_counts) * stride, last_start[text_idx]
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    values = windows[starts].astype(np.int16)
    values[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING
    return Chunks(values, chunk_counts)


def init_network(config: TrainingConfig, labels: np.ndarray) -> Network:
    """Initialize a network with random filters that predicts the smoothed prior of label 1."""
    if config.width > OVERLAP_BYTES + 1:
        raise ValueError(
            "Filters wider than the overlap would miss bytes between two chunks"
        )
    rng = np.random.default_rng(config.seed)
    filters = rng.normal(0, 0.05, (config.width, _PADDING + 1, config.filters))
    hidden = rng.normal(0, np.sqrt(2 / config.filters), (config.filters, config.hidden))
    odds = (np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)
    return Network(
        filters.astype(np.float32),
        hidden - hidden.mean(axis=0),
        np.full(config.hidden, 0.1),
        np.zeros(2 * config.hidden),
        np.log([odds]),
    )


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Network:
    """Train a network on full texts. Deterministic given the same examples in the same order."""
    network = init_network(config, labels)
    if len(set(labels)) < 2:
        return network
    network.filters[:] *= _byte_init_scales(texts)[:, None]
    rng = np.random.default_rng(config.seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(texts), size=config.batch_texts)
        gradients = network.gradient(
            split_into_chunks(texts.take(batch_indices)), labels[batch_indices]
        )
        lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, gradients, first_moments, second_moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4
            decay = config.weight_decay * weights if weights.ndim > 1 else 0
            weights -= lr * (exp_avg / (1 - 0.9**step) / denominator + decay)
    return network


def _byte_init_scales(texts: pa.Array) -> np.ndarray:
    """Return a scale factor for each byte value's initial weights, larger for rare bytes.

    Only windows selected by max pooling receive gradients. Without this scaling, windows
    containing a rare byte would never be selected.
    """
    counts = np.bincount(to_utf8_buffer(texts)[0], minlength=_PADDING + 1)
    rarity = np.sqrt(0.01 * counts.sum() / counts.clip(min=1))
    return np.where(counts > 0, rarity.clip(1, 3), 1)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_CHUNKS_PER_BATCH, len(values), _CHUNKS_PER_BATCH))
