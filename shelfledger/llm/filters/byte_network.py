"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. The chunk logits are then averaged to give one probability per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfledger.llm.batches import get_string_buffers, expand_group_indices

CHUNK_BYTES = 128

_CHUNK_STRIDE = 120
_FILTER_WIDTH = 5
_PADDING_ID = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 24
_CHUNKS_IN_CPU_CACHE = 24
_CHUNKS_PER_BATCH = 4096
_TEXTS_PER_BATCH = 32
_LEARNING_RATE = 0.02
# An untrained network gives every text a pass probability of 0.88.
_INITIAL_LOG_ODDS = 2.0


@dataclass
class ByteNetwork:
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "ByteNetwork":
        """Create a network with random filters and zero output weights, so its prediction is constant."""
        rng = np.random.default_rng(seed)
        fan_in = _FILTER_WIDTH * _EMBEDDING
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN))
        weights = (
            rng.normal(0, 0.3, (_PADDING_ID + 1, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            hidden - hidden.mean(axis=0),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.full(1, _INITIAL_LOG_ODDS),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @classmethod
    def fit(
        cls, chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "ByteNetwork":
        """Minimise log loss with Adam. ``chunks`` is the ``sample_chunks_evenly`` output for the labelled texts."""
        network = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_TEXTS_PER_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = vars(
                network.gradient(chunks[batch_indices], labels[batch_indices])
            ).values()
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text. An empty text is scored as one chunk of padding."""
        content, offsets = get_string_buffers(texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = -(-last_starts // _CHUNK_STRIDE) + 1
        text_indices, chunk_indices = expand_group_indices(chunk_counts)
        starts = offsets[text_indices] + np.minimum(
            chunk_indices * _CHUNK_STRIDE, last_starts[text_indices]
        )
        views = _chunk_views(content)
        logit_sums = np.zeros(len(texts))
        for batch_start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled = self._pooled(
                _gather_chunks(
                    views, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
                )
            )
            logit_sums += np.bincount(
                text_indices[batch_slice],
                self._judged(pooled) @ self.output,
                len(texts),
            )
        return _sigmoid(logit_sums / chunk_counts + self.output_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Max pooling backpropagates only through the argmax window."""
        num_texts, per_text, _ = chunks.shape
        windows = sliding_window_view(
            chunks.reshape(-1, CHUNK_BYTES), _FILTER_WIDTH, axis=1
        )
        embedded = self.embedding.take(windows, axis=0).reshape(*windows.shape[:2], -1)
        argmax_indices = np.arange(len(windows))[:, None], (
            self.filters.T @ embedded.transpose(0, 2, 1)
        ).argmax(axis=2)
        pooled = np.einsum("cfw,wf->cf", embedded[argmax_indices], self.filters)
        activations = self._judged(pooled)
        logits = (activations @ self.output).reshape(num_texts, per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = ((_sigmoid(logits) - labels) / num_texts).astype(
            activations.dtype
        )
        grad_chunk_logits = np.repeat(grad_logits / per_text, per_text)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        byte_ids = windows[argmax_indices].ravel().astype(np.intp)
        return ByteNetwork(
            embedding=np.column_stack(
                [
                    np.bincount(byte_ids, column, _PADDING_ID + 1)
                    for column in grad_embedded.T
                ]
            ),
            filters=np.einsum("cfw,cf->wf", embedded[argmax_indices], grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and max-pool each filter's responses over each chunk."""
        windows = sliding_window_view(chunks.T.astype(np.intp), _FILTER_WIDTH, axis=0)
        pooled = []
        for start in range(0, len(chunks), _CHUNKS_IN_CPU_CACHE):
            embedded = self.embedding.take(
                windows[:, start : start + _CHUNKS_IN_CPU_CACHE], axis=0
            )
            responses = embedded.reshape(-1, len(self.filters)) @ self.filters
            pooled.append(responses.reshape(len(windows), -1, _FILTERS).max(axis=0))
        return np.concatenate(pooled)

    def _judged(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def sample_chunks_evenly(texts: pa.Array, per_text: int) -> np.ndarray:
    """Sample ``per_text`` evenly spaced chunks from each text to form a fixed-size training example."""
    content, offsets = get_string_buffers(texts)
    lengths = np.diff(offsets)[:, None]
    centres = lengths * (2 * np.arange(per_text) + 1) // (2 * per_text)
    starts = offsets[:-1, None] + np.maximum(
        np.minimum(centres - CHUNK_BYTES // 2, lengths - CHUNK_BYTES), 0
    )
    chunks = _gather_chunks(
        _chunk_views(content), starts.ravel(), np.repeat(offsets[1:], per_text)
    )
    return chunks.reshape(len(texts), per_text, CHUNK_BYTES)


def _chunk_views(content: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES)


def _gather_chunks(
    views: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    chunks = views[starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= (text_ends - starts)[:, None]] = _PADDING_ID
    return chunks


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
