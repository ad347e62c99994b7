"""A small byte-level convolutional network and its training loop.

Each chunk of bytes passes through an embedding, a 1D convolution and global max pooling. A hidden layer maps the pooled
features to the chunk's logit, and a document's logit is the mean over its chunks. Convolution filters cannot detect
repeated substrings, so one input channel flags positions whose bytes also occurred shortly before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadledger.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    sigmoid,
)

CHUNK_BYTES = 192
FILTER_BYTES = 6
CHUNKS_PER_SAMPLE = 2

# This byte never occurs in valid UTF-8, so it is safe for padding short texts.
_PADDING = 0xFF
_EMBEDDING_DIM = 8
_REPEAT_LOOKBACK_BYTES = 24
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
_BATCH_CHUNKS = 32
_BATCH_DOCUMENTS = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.2
_DROPOUT = 0.2


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly spaced chunks, returning the chunks and the chunk count per text.

    Chunks overlap so that the filters cover every window of the text. An empty text yields one chunk of padding.
    """
    data, lengths = flatten_binary_array(texts)
    max_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-max_start // (CHUNK_BYTES - FILTER_BYTES + 1))
    doc = lengths_to_segment_ids(counts)
    starts = (
        lengths_to_offsets(lengths)[doc]
        + ranges(0, counts) * max_start[doc] // np.maximum(counts - 1, 1)[doc]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[doc] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[doc[short_idx], None],
        chunks[short_idx],
        _PADDING,
    )
    return chunks, counts


def _repeat_flags(chunks: np.ndarray) -> np.ndarray:
    """Flag positions whose byte 4-gram also starts within the lookback window in the same chunk."""
    padded = np.pad(chunks.T, ((0, 3), (0, 0))).astype(np.uint32, order="C")
    ngrams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    is_repeat = np.zeros(ngrams.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    return is_repeat.T & (chunks != _PADDING)


class ByteNetwork(NamedTuple):
    """The network's weights, or a gradient of the same shape."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _patches(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0)
        embedded[:, :, 0] += _repeat_flags(chunks)
        windows = sliding_window_view(
            embedded.reshape(len(chunks), -1), len(self.filters), axis=1
        )
        return np.ascontiguousarray(windows[:, ::_EMBEDDING_DIM])

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = split_into_chunks(texts)
        pooled = np.empty((len(chunks), _NUM_FILTERS), self.filters.dtype)
        for start in range(0, len(chunks), _BATCH_CHUNKS):
            batch = slice(start, start + _BATCH_CHUNKS)
            pooled[batch] = (self._patches(chunks[batch]) @ self.filters).max(axis=1)
        logits = (
            self._hidden_layer(pooled + self.filter_bias) @ self.output
            + self.output_bias
        )
        return sigmoid(
            np.bincount(lengths_to_segment_ids(counts), logits, len(texts)) / counts
        )

    def gradient(
        self,
        chunks: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> ByteNetwork:
        """Compute the gradient of the mean log loss.

        Each label must have the same number of ``chunks``. ``dropout_mask`` is applied to the pooled filter outputs.
        """
        patches = self._patches(chunks)
        rows = np.arange(len(chunks))[:, None]
        feature_maps = self.filters.T @ patches.transpose(0, 2, 1)
        max_idx = feature_maps.argmax(axis=2)
        pooled = (
            feature_maps[rows, np.arange(_NUM_FILTERS), max_idx] + self.filter_bias
        ) * dropout_mask
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output + self.output_bias).reshape(len(labels), -1)

        grad_logits = (
            np.repeat(sigmoid(logits.mean(axis=1)) - labels, logits.shape[1])
            / logits.size
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T) * dropout_mask
        # Max pooling passes the gradient only to each filter's argmax patch.
        argmax_bytes = (
            sliding_window_view(chunks, FILTER_BYTES, axis=1)[rows, max_idx]
            .ravel()
            .astype(np.intp)
        )
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(argmax_bytes, grad, len(self.embedding))
                    for grad in grad_patches.T
                ]
            ),
            np.einsum("cfp,cf->pf", patches[rows, max_idx], grad_pooled),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialise a network with random weights and a zero output layer, so that every text scores 0.5."""
    patch_dim = FILTER_BYTES * _EMBEDDING_DIM
    weights = (
        rng.normal(0, 0.3, (256, _EMBEDDING_DIM)),
        rng.normal(0, patch_dim**-0.5, (patch_dim, _NUM_FILTERS)),
        np.full(_NUM_FILTERS, -0.7),
        rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_DIM)),
        np.zeros(_HIDDEN_DIM),
        np.zeros(_HIDDEN_DIM),
        np.zeros(1),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def sample_batches(labels: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """Sample a class-balanced batch of example indices per training step, or no batches if either class is missing."""
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    shape = steps if all(map(len, class_indices)) else 0, _BATCH_DOCUMENTS // 2
    return np.hstack([rng.choice(indices, shape) for indices in class_indices])


def train_network(
    batches: np.ndarray, chunks: np.ndarray, labels: np.ndarray, seed: int
) -> ByteNetwork:
    """Train with AdamW on the sampled ``batches``, given ``CHUNKS_PER_SAMPLE`` ``chunks`` per sample, in sample order.

    The output bias is corrected for the class prior at the end, so with no training steps every text scores the
    smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    moments = [np.zeros((2, *param.shape)) for param in network]
    chunks_by_step = chunks.reshape(
        len(batches), _BATCH_DOCUMENTS * CHUNKS_PER_SAMPLE, CHUNK_BYTES
    )
    for step, (doc_idx, batch) in enumerate(zip(batches, chunks_by_step), 1):
        mask = (rng.random((len(batch), _NUM_FILTERS)) > _DROPOUT) / np.float32(
            1 - _DROPOUT
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / len(batches)))
        for param, grad, moment in zip(
            network,
            network.gradient(batch, labels[doc_idx].astype("f4"), mask),
            moments,
        ):
            moment[0] += 0.1 * (grad - moment[0])
            moment[1] += 0.01 * (grad**2 - moment[1])
            grad_rms = np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-6
            param -= learning_rate * (
                moment[0] / (1 - 0.9**step) / grad_rms + _WEIGHT_DECAY * param
            )
    network.output_bias[:] += np.log(
        (np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)
    )
    return network
