"""A small convolutional network over the bytes of a text, as it runs inside a task.

    bytes -> overlapping chunks -> filters -> max over each chunk -> hidden layer
          -> mean and max over all chunks -> one probability

Cutting into chunks bounds the memory for a text of any length, and lets the network tell one odd
line in a long text from a text that is odd throughout.
"""

from collections.abc import Iterable, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WIDTH, FILTERS, HIDDEN = 6, 32, 16

# Neighbouring chunks share more than a filter's width, so every run of WIDTH bytes lies whole in one of them.
CHUNK, OVERLAP = 256, 16

# The symbol before and after a text; 0 to 255 are its bytes.
PADDING = 256

# So many chunks are convolved at a time, which keeps their activations in the processor's cache.
CHUNKS_PER_BATCH = 16


class Layers(NamedTuple):
    """Views of one flat vector of weights."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


LAYER_SHAPES = (
    (WIDTH, PADDING + 1, FILTERS),
    (FILTERS, HIDDEN),
    (HIDDEN,),
    (2 * HIDDEN,),
    (1,),
)
LAYER_SIZES = tuple(map(prod, LAYER_SHAPES))


def unflatten_weights(weights: np.ndarray) -> Layers:
    return Layers(
        *map(np.reshape, np.split(weights, np.cumsum(LAYER_SIZES)[:-1]), LAYER_SHAPES)
    )


def init_weights(seed: int) -> np.ndarray:
    """Random filters whose maxima over a chunk of prose lie near 0, and an output layer that scores every text 0.5."""
    weights = np.zeros(sum(LAYER_SIZES))
    random = np.random.default_rng(seed)
    layers = unflatten_weights(weights)
    layers.filters[:] = random.normal(-0.2, 0.2, layers.filters.shape)
    layers.hidden[:] = random.normal(0, FILTERS**-0.5, layers.hidden.shape)
    return weights


def chunks_of(text: bytes) -> np.ndarray:
    """Rows of CHUNK symbols that cover the padded text. The last ends with the text, and so may overlap more."""
    symbols = np.full(max(len(text) + 2, CHUNK), PADDING, np.uint16)
    symbols[1 : len(text) + 1] = np.frombuffer(text, np.uint8)
    last = len(symbols) - CHUNK
    return sliding_window_view(symbols, CHUNK)[
        np.append(np.arange(0, last, CHUNK - OVERLAP), last)
    ]


def _conv_activations(filters: np.ndarray, chunks: np.ndarray) -> Iterable[np.ndarray]:
    """The convolution as arrays [position, chunk, filter], for a few chunks at a time."""
    taps = filters.astype(np.float32)
    positions = CHUNK - WIDTH + 1
    for start in range(0, len(chunks), CHUNKS_PER_BATCH):
        symbols = np.ascontiguousarray(
            chunks[start : start + CHUNKS_PER_BATCH].T, np.intp
        )
        total = taps[0].take(symbols[:positions], axis=0)
        for tap in range(1, WIDTH):
            total += taps[tap].take(symbols[tap : tap + positions], axis=0)
        yield total


class _ClassifierHead:
    """The layers above the max-pooled chunks of some texts, of which each has `counts` chunks."""

    def __init__(self, layers: Layers, pooled: np.ndarray, counts: np.ndarray):
        starts = counts.cumsum() - counts
        self.hidden = np.tanh(pooled @ layers.hidden + layers.hidden_bias)
        self.peaks = np.maximum.reduceat(self.hidden, starts)
        self.features = np.hstack(
            [np.add.reduceat(self.hidden, starts) / counts[:, None], self.peaks]
        )
        self.probabilities = np.exp(
            -np.logaddexp(0, -(self.features @ layers.output + layers.output_bias))
        )


def _stack_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    chunks = list(map(chunks_of, texts))
    return np.concatenate(chunks), np.array(list(map(len, chunks)))


def probabilities(weights: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """For each of one or more texts, the probability of label 1."""
    layers, (chunks, counts) = unflatten_weights(weights), _stack_chunks(texts)
    pooled = np.concatenate(
        [some.max(axis=0) for some in _conv_activations(layers.filters, chunks)]
    )
    return _ClassifierHead(layers, pooled, counts).probabilities


def compute_gradient(
    weights: np.ndarray, texts: Sequence[bytes], labels: np.ndarray
) -> np.ndarray:
    """The gradient of the mean cross-entropy. It reaches a filter only where that won a chunk's maximum."""
    layers, (chunks, counts) = unflatten_weights(weights), _stack_chunks(texts)
    places = np.concatenate(
        [some.argmax(axis=0) for some in _conv_activations(layers.filters, chunks)]
    )
    winners = [np.take_along_axis(chunks, places + tap, axis=1) for tap in range(WIDTH)]
    pooled = sum(
        np.take_along_axis(tap, symbols, axis=0)
        for tap, symbols in zip(layers.filters, winners)
    )
    head = _ClassifierHead(layers, pooled, counts)

    error = (head.probabilities - labels) / len(texts)
    at_peak = head.hidden == head.peaks.repeat(counts, axis=0)
    peak_share = at_peak / np.add.reduceat(
        at_peak, counts.cumsum() - counts, dtype=int
    ).repeat(counts, axis=0)
    pull = (
        layers.output[:HIDDEN] / counts.repeat(counts)[:, None]
        + layers.output[HIDDEN:] * peak_share
    )
    at_hidden = error.repeat(counts)[:, None] * pull * (1 - head.hidden**2)
    at_pooled = at_hidden @ layers.hidden.T

    slopes = unflatten_weights(flat := np.zeros_like(weights))
    slopes.output[:], slopes.output_bias[:] = error @ head.features, error.sum()
    slopes.hidden[:], slopes.hidden_bias[:] = pooled.T @ at_hidden, at_hidden.sum(
        axis=0
    )
    for tap, symbols in zip(slopes.filters, winners):
        np.add.at(
            tap.ravel(),
            (symbols * FILTERS + np.arange(FILTERS)).ravel(),
            at_pooled.ravel(),
        )
    return flat


def run_adam_steps(
    weights: np.ndarray,
    batches: Iterable[tuple[Sequence[bytes], np.ndarray]],
    rate: float,
) -> np.ndarray:
    """The weights after one step of Adam per batch of (texts, labels)."""
    mean = np.zeros_like(weights)
    square = np.zeros_like(weights)
    for step, (texts, labels) in enumerate(batches, 1):
        slope = compute_gradient(weights, texts, labels)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - rate * mean / (1 - 0.9**step) / (
            np.sqrt(square / (1 - 0.999**step)) + 1e-4
        )
    return weights
