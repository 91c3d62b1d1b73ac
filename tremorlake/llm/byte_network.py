"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through a
byte embedding, a 1D convolution, global max pooling and a hidden layer to produce a logit. The
text's probability is the sigmoid of the mean chunk logit, which avoids a bias from text length.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tremorlake.llm.learning import Adam, Weights, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 6

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32
# This byte never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
_PAD_BYTE = b"\xff"
_CHUNKS_PER_BATCH = 24
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE = 0.01


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split `text` into one row per chunk, with enough overlap to cover every filter window."""
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, _PAD_BYTE), np.uint8)
    last_start = len(padded) - CHUNK_BYTES
    stride = CHUNK_BYTES - FILTER_BYTES + 1
    return sliding_window_view(padded, CHUNK_BYTES)[
        np.append(np.arange(0, last_start, stride), last_start)
    ]


def probability(weights: Weights, text: bytes) -> float:
    """Predict the probability that `text` has label 1."""
    chunks, logit_sum = split_into_chunks(text), 0.0
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        _, activations = _convolve(weights, chunks[start : start + _CHUNKS_PER_BATCH])
        _, logits = _forward_head(weights, activations.max(axis=0))
        logit_sum += float(logits.sum())
    return float(sigmoid(logit_sum / len(chunks)))


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights. The untrained network predicts 0.5 for every text."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    weights = {
        "embedding": rng.normal(0, 0.5, (256, _EMBEDDING)),
        "filters": init_layer(FILTER_BYTES * _EMBEDDING, _FILTERS),
        "hidden": init_layer(_FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train a network with mini-batch Adam. Each example holds the chunks of one text."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not len(examples):
        return weights
    counts = np.array(list(map(len, examples)))
    chunks = np.concatenate(examples)
    offsets = np.cumsum(counts) - counts
    optimiser = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        text_ids = rng.integers(len(examples), size=(_TEXTS_PER_STEP, 1))
        chunk_ids = offsets[text_ids] + rng.integers(
            counts[text_ids], size=(len(text_ids), _CHUNKS_PER_TEXT)
        )
        optimiser.step(
            compute_gradients(weights, chunks[chunk_ids], labels[text_ids.ravel()])
        )
    return weights


def compute_gradients(
    weights: Weights, texts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss. All `texts` must have the same number of chunks."""
    chunks = texts.reshape(-1, CHUNK_BYTES)
    patches, activations = _convolve(weights, chunks)
    pooled = activations.max(axis=0)
    hidden, logits = _forward_head(weights, pooled)
    errors = sigmoid(logits.reshape(len(texts), -1).mean(axis=1)) - labels

    d_logits = np.repeat(errors / len(chunks), texts.shape[1]).astype(hidden.dtype)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    d_pooled = d_hidden @ weights["hidden"].T
    # Max pooling propagates the gradient only to each filter's argmax position.
    argmax = (activations == pooled).argmax(axis=0)
    rows = np.arange(len(chunks))[:, None]
    byte_ids = (
        sliding_window_view(chunks, FILTER_BYTES, axis=1)[rows, argmax]
        .ravel()
        .astype(np.intp)
    )
    d_embedded = (d_pooled[:, :, None] * weights["filters"].T).reshape(-1, _EMBEDDING)
    return {
        "embedding": np.column_stack(
            [np.bincount(byte_ids, grad, 256) for grad in d_embedded.T]
        ),
        "filters": np.einsum("cfi,cf->if", patches[argmax, rows], d_pooled),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and filter activations, both indexed by (position, chunk)."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    patches = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    patches = np.ascontiguousarray(patches.swapaxes(0, 1))
    activations = patches.reshape(-1, patches.shape[-1]) @ weights["filters"]
    return patches, activations.reshape(len(patches), len(chunks), -1)


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden-layer activations and the logit for each chunk."""
    hidden = np.maximum(0, pooled @ weights["hidden"] + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]
