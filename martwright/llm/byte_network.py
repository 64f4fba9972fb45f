"""NumPy implementation of a small byte-level convolutional text classifier and its training loop.

    bytes -> embedding -> convolution -> max pool per chunk -> hidden layer -> mean pool -> logit

The hidden layer is applied per chunk, so it can distinguish a chunk that lacks the usual features
from one that contains unusual ones. Mean pooling makes the score independent of text length.

A linear filter cannot test two bytes for equality, and would have to learn repetition separately
for each word. Bytes that repeat a recent sequence are therefore replaced with one marker symbol.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.batches import offsets

CHUNK_BYTES = 128
FILTER_WIDTH = 8
EMBEDDING_SIZE = 8
NUM_FILTERS = 32
HIDDEN_UNITS = 32
# Chunks overlap by the filter width, so every filter window lies entirely within some chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_WIDTH
# Two byte values that never occur in UTF-8. The first pads texts that are shorter than a chunk.
PADDING = b"\xff"
REPEAT_MARKER = 0xFE
REPEAT_WINDOW_BYTES = 24

TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT = 3
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05
# Sized so that the feature maps of one batch fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split ``text`` into overlapping chunks, one per row, with the last aligned to its end."""
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING), np.uint8)
    last_start = len(padded) - CHUNK_BYTES
    starts = np.minimum(
        np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start
    )
    return sliding_window_view(padded, CHUNK_BYTES)[starts]


def predict_probabilities(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks, text_offsets = _prepare_inputs([split_into_chunks(text) for text in texts])
    batches = np.split(chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE))
    pooled = np.concatenate(
        [_convolve(weights, batch).max(axis=0) for batch in batches]
    )
    chunk_logits = (_hidden_activations(weights, pooled) @ weights.output).astype(
        np.float64
    )
    return _sigmoid(
        np.add.reduceat(chunk_logits, text_offsets[:-1]) / np.diff(text_offsets)
        + weights.output_bias
    )


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train the network with AdamW. Each example is a subset of :func:`split_into_chunks` output.

    Mini-batches are class-balanced, and the prior log-odds are added to the output bias at the
    end. If either class has no examples, the network predicts the prior for every text.
    """
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    prior_log_odds = np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
    if not all(map(len, class_indices)):
        return weights._replace(
            output=0 * weights.output, output_bias=np.float32([prior_log_odds])
        )
    chunks, text_offsets = _prepare_inputs(examples)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        text_ids = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        chunk_ids = rng.integers(
            text_offsets[text_ids],
            text_offsets[text_ids + 1],
            (CHUNKS_PER_TEXT, len(text_ids)),
        ).T
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / steps) + 0.02)
        grads = compute_gradients(weights, chunks[chunk_ids], labels[text_ids])
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    return weights._replace(
        output_bias=weights.output_bias + np.float32(prior_log_odds)
    )


def initialize_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    filter_size = FILTER_WIDTH * EMBEDDING_SIZE
    return Weights(
        embedding=sample_normal(256, EMBEDDING_SIZE, fan_in=EMBEDDING_SIZE),
        filters=sample_normal(filter_size, NUM_FILTERS, fan_in=filter_size),
        hidden=sample_normal(NUM_FILTERS, HIDDEN_UNITS, fan_in=NUM_FILTERS),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=sample_normal(HIDDEN_UNITS, fan_in=HIDDEN_UNITS),
        output_bias=np.zeros(1, np.float32),
    )


def compute_gradients(
    weights: Weights, batch: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean log loss for a batch of texts with equal chunk counts."""
    batch_size, chunks_per_text, _ = batch.shape
    chunks = batch.reshape(-1, CHUNK_BYTES)
    feature_maps = _convolve(weights, chunks)
    pooled = feature_maps.max(axis=0)
    hidden = _hidden_activations(weights, pooled)
    logits = (hidden @ weights.output).reshape(batch_size, chunks_per_text).mean(
        axis=1
    ) + weights.output_bias
    grad_chunk_logits = np.repeat(
        (_sigmoid(logits) - labels) / len(chunks), chunks_per_text
    ).astype(pooled.dtype)
    grad_hidden = np.outer(grad_chunk_logits, weights.output) * (hidden > 0)
    grad_pooled = grad_hidden @ weights.hidden.T

    # Max pooling propagates the gradient only to the window with each filter's highest activation.
    max_positions = feature_maps.argmax(axis=0)
    window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    windows = weights.embedding[window_bytes].reshape(len(chunks), NUM_FILTERS, -1)
    grad_embedded = (grad_pooled[:, :, None] * weights.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    return Weights(
        embedding=np.stack(
            [np.bincount(window_bytes.ravel(), grad, 256) for grad in grad_embedded.T],
            axis=1,
        ),
        filters=np.einsum("cfw,cf->wf", windows, grad_pooled),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_chunk_logits,
        output_bias=grad_chunk_logits.sum(keepdims=True),
    )


def _prepare_inputs(
    chunked_texts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated chunks and each text's row offset.

    ``REPEAT_MARKER`` replaces the last byte of any 4-gram repeated within ``REPEAT_WINDOW_BYTES``.
    """
    chunks = np.concatenate(chunked_texts)
    ngrams = np.ascontiguousarray(
        sliding_window_view(chunks, 4, axis=1).view(np.uint32)[:, :, 0]
    )
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in range(1, REPEAT_WINDOW_BYTES + 1):
        is_repeat[:, distance:] |= ngrams[:, distance:] == ngrams[:, :-distance]
    chunks[:, 3:][is_repeat & (chunks[:, 3:] != PADDING[0])] = REPEAT_MARKER
    return chunks, offsets([len(text_chunks) for text_chunks in chunked_texts])


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the feature maps, with shape (position, chunk, filter)."""
    embedded = weights.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    return windows.transpose(1, 0, 2) @ weights.filters


def _hidden_activations(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
