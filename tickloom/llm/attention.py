"""A single-layer causal self-attention language model in NumPy, small enough to train on a full corpus.

The hidden state at each position is the token embedding plus the output of one causal attention head. With a
single head, the key projection is folded into the query projection. Positions are encoded with a learned relative
position bias. The output layer is a class-based hierarchical softmax that predicts a frequency class and then a
token within it (Goodman, Classes for Fast Maximum Entropy Training). It is exact and costs O(sqrt(V)) instead of
O(V) for a vocabulary of size V.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
)

_PADDING = -1
# Weights are scaled to produce base-2 logits because exp2 is cheaper than exp.
_BITS_PER_NAT = 1 / math.log(2)
_LOGIT_LIMIT = np.float32(25 * _BITS_PER_NAT)
_WINDOWS_PER_BATCH = 1024
# Process each batch in slices small enough to fit in the CPU cache.
_WINDOWS_PER_SLICE, _TARGETS_PER_SLICE = 96, 2048


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: embedding size (`width`), context length (`window`) and step between windows (`stride`)."""

    width: int = 12
    window: int = 32
    stride: int = 24

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must lie between 1 and the window")

    @property
    def overlap(self) -> int:
        """Number of leading positions in a window that provide context but are not scored."""
        return self.window - self.stride


class _LayerViews(NamedTuple):
    """Per-layer views into a flat weight or gradient vector.

    `output` has one row per class followed by one row per symbol. Its last column is the bias.
    """

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


class _ForwardCache(NamedTuple):
    """Hidden states of the scored positions, plus the activations needed for the backward pass.

    `own` holds the embeddings at the scored positions and `read` holds the attention context vectors.
    The attention weights are the unnormalized `odds` multiplied by `scale`.
    """

    inputs: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    odds: np.ndarray
    scale: np.ndarray
    read: np.ndarray
    states: np.ndarray


class AttentionModel:
    """Attention language model initialized from the corpus count of each token id.

    The last id is the end-of-text token, which also left-pads each text. Ids are mapped to symbols by descending
    frequency. Unseen ids share the last symbol and split its probability. The untrained model approximates the
    unigram distribution.
    """

    def __init__(self, counts: np.ndarray, shape: ModelShape, seed: int):
        self.shape = shape
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self._symbol_of = np.full(len(counts), len(seen_ids), np.int32)
        self._symbol_of[seen_ids] = np.arange(len(seen_ids))
        self._share = np.append(
            np.ones(len(seen_ids)), 1 / max(1, len(counts) - len(seen_ids))
        )

        frequencies = np.append(counts[seen_ids], 1) / (counts.sum() + 1)
        # Bin by cumulative square-root frequency so that both softmax levels cost about the same.
        cumulative_mass = np.cumsum(np.sqrt(frequencies)) - np.sqrt(frequencies)
        self._class_bounds = np.append(
            find_run_starts(cumulative_mass.astype(int)), len(frequencies)
        )
        self._class_of = sizes_to_row_indices(np.diff(self._class_bounds)).astype(
            np.uint16
        )

        num_symbols = len(frequencies)
        num_classes = len(self._class_bounds) - 1
        width = shape.width
        self._layer_shapes = [
            (num_symbols, width),
            (width, width),
            (width, width),
            (shape.window,),
        ]
        self._layer_shapes += [(num_classes + num_symbols, width + 1)]
        self._layer_bounds = sizes_to_offsets(
            [np.prod(dimensions) for dimensions in self._layer_shapes]
        )
        self._embedding_cells = np.arange(num_symbols * width).reshape(
            num_symbols, width
        )
        self._distances = np.arange(shape.overlap, shape.window)[:, None] - np.arange(
            shape.window
        )

        self.weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._layer_bounds[-1])
            .astype(np.float32)
        )
        layers = self._layers(self.weights)
        layers.distance_bias[:] = -np.log(np.maximum(1, np.arange(shape.window)))
        class_frequencies = np.add.reduceat(frequencies, self._class_bounds[:-1])
        layers.output[:, -1] = np.log(
            np.append(
                class_frequencies, frequencies / class_frequencies[self._class_of]
            )
        )

    def windows(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of `window + 1` symbols and the text index of each window.

        A window's targets are its last `stride` symbols. Each token is a target in exactly one window, and
        windows never cross text boundaries.
        """
        stride = self.shape.stride
        prefix_len = self.shape.overlap + 1
        window_counts = -(-sizes // stride)
        offsets = sizes_to_offsets(prefix_len + window_counts * stride)
        padded = np.full(offsets[-1] + prefix_len + stride, _PADDING, np.int32)
        padded[concat_ranges(offsets[:-1], np.full(len(sizes), prefix_len))] = (
            self._symbol_of[-1]
        )
        padded[concat_ranges(offsets[:-1] + prefix_len, sizes)] = self._symbol_of.take(
            ids
        )
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        return sliding_window_view(padded, prefix_len + stride)[
            starts
        ], sizes_to_row_indices(window_counts)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, or zero for padding."""
        layers = self._layers(self.weights)
        positions, targets = self._targets(windows)
        states = _gather_output_inputs(self._attend(layers, windows), positions)
        output = layers.output * _BITS_PER_NAT
        probs = self._share.take(targets)
        for columns, output_rows, target_indices in self._choices(targets):
            exp_logits = _clipped_exp2(output[output_rows] @ states[:, columns])
            probs[columns] *= exp_logits.take(target_indices) / np.add.reduce(
                exp_logits
            )
        result = np.zeros((len(windows), self.shape.stride))
        result.ravel()[positions] = np.log(probs)
        return result

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given concatenated `ids` and per-text lengths in `sizes`."""
        windows, text_indices = self.windows(ids, sizes)
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
        log_probs = np.concatenate(
            [self.log_probabilities(batch).sum(axis=1) for batch in batches]
        )
        return np.bincount(text_indices, log_probs, len(sizes)) / np.log(10)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the targets' mean negative log-likelihood with respect to `weights`."""
        gradient = np.zeros_like(self.weights)
        layers = self._layers(self.weights)
        grads = self._layers(gradient)
        positions, targets = self._targets(windows)
        caches = list(self._attend(layers, windows))
        states = _gather_output_inputs(caches, positions)
        output = layers.output * _BITS_PER_NAT

        # The extra last row stays zero and supplies the gradient for padding positions.
        d_targets = np.zeros((len(positions) + 1, self.shape.width), gradient.dtype)
        for columns, output_rows, target_indices in self._choices(targets):
            d_logits = _clipped_exp2(output[output_rows] @ states[:, columns])
            d_logits *= 1 / np.add.reduce(d_logits)
            d_logits.ravel()[target_indices] -= 1
            grads.output[output_rows] += d_logits @ states[:, columns].T
            d_targets[columns] += d_logits.T @ layers.output[output_rows, :-1]
        grad_rows = np.full((len(windows), self.shape.stride), len(positions))
        grad_rows.ravel()[positions] = np.arange(len(positions))

        for cache, rows in zip(caches, _make_slices(len(windows), _WINDOWS_PER_SLICE)):
            self._attend_backward(
                layers,
                grads,
                windows[rows],
                cache,
                d_targets.take(grad_rows[rows].ravel(), axis=0),
            )
        gradient /= len(positions)
        return gradient

    def _layers(self, flat: np.ndarray) -> _LayerViews:
        layer_specs = zip(pairwise(self._layer_bounds), self._layer_shapes)
        return _LayerViews(
            *(
                flat[start:stop].reshape(dimensions)
                for (start, stop), dimensions in layer_specs
            )
        )

    def _targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-padding targets' indices among scored positions and their symbols, sorted by class."""
        symbols = windows[:, -self.shape.stride :].ravel()
        positions = np.flatnonzero(symbols != _PADDING)
        positions = positions.take(
            np.argsort(self._class_of.take(symbols.take(positions)), kind="stable")
        )
        return positions, symbols.take(positions)

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """For each softmax, yield its slice of targets, its `output` rows and the flat indices of the target logits."""
        classes = self._class_of.take(targets).astype(np.intp)
        positions = np.arange(len(targets))
        num_classes = len(self._class_bounds) - 1
        for columns in _make_slices(len(targets), _TARGETS_PER_SLICE):
            slice_classes = classes[columns]
            yield columns, slice(num_classes), slice_classes * len(
                slice_classes
            ) + positions[: len(slice_classes)]

        sizes = np.bincount(classes, minlength=num_classes)
        offsets = sizes_to_offsets(sizes)
        indices = (
            targets * sizes.take(classes)
            + positions
            - (self._class_bounds[:-1] * sizes + offsets[:-1]).take(classes)
        )
        for (start, stop), row_bounds in zip(
            pairwise(offsets.tolist()), pairwise(self._class_bounds + num_classes)
        ):
            if start < stop:
                yield slice(start, stop), slice(*row_bounds), indices[start:stop]

    def _attend(
        self, layers: _LayerViews, windows: np.ndarray
    ) -> Iterator[_ForwardCache]:
        """Run the causal attention forward pass, yielding one cache per slice of windows."""
        width = self.shape.width
        window = self.shape.window
        stride = self.shape.stride
        causal_mask = self._distances >= 0
        position_weights = np.exp(layers.distance_bias)[self._distances] * causal_mask
        query = layers.query * _BITS_PER_NAT
        ones = np.ones(window, position_weights.dtype)
        for rows in _make_slices(len(windows), _WINDOWS_PER_SLICE):
            inputs = layers.embedding.take(windows[rows, :-1], axis=0)
            keys = inputs.transpose(0, 2, 1).copy()
            query_inputs = inputs[:, -stride:].reshape(-1, width)
            queries = (query_inputs @ query).reshape(-1, stride, width)
            exp_logits = _clipped_exp2(queries @ keys)
            exp_logits *= position_weights
            scale = np.repeat(
                1 / (exp_logits.reshape(-1, window) @ ones), width
            ).reshape(query_inputs.shape)
            context = (exp_logits @ inputs).reshape(query_inputs.shape) * scale
            yield _ForwardCache(
                inputs,
                keys,
                query_inputs,
                queries,
                exp_logits,
                scale,
                context,
                query_inputs + context @ layers.value,
            )

    def _attend_backward(
        self,
        layers: _LayerViews,
        grads: _LayerViews,
        windows: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
    ) -> None:
        inputs, keys, query_inputs, queries, exp_logits, scale, context, _ = cache
        grads.value[:] += context.T @ d_states
        d_context = (d_states @ layers.value.T.copy() * scale).reshape(queries.shape)

        d_logits = d_context @ keys
        d_logits -= (d_context * context.reshape(queries.shape)) @ np.ones(
            keys.shape[1:], keys.dtype
        )
        d_logits *= exp_logits
        distances = np.maximum(self._distances, 0).ravel()
        grads.distance_bias[:] += np.bincount(
            distances, np.add.reduce(d_logits).ravel(), self.shape.window
        )

        d_queries = (d_logits @ inputs).reshape(query_inputs.shape)
        grads.query[:] += query_inputs.T @ d_queries
        d_inputs = exp_logits.transpose(0, 2, 1) @ d_context
        d_inputs += d_logits.transpose(0, 2, 1) @ (queries * (1 / _BITS_PER_NAT))
        d_inputs[:, -self.shape.stride :] += (
            d_states + d_queries @ layers.query.T.copy()
        ).reshape(queries.shape)
        flat_indices = self._embedding_cells.take(windows[:, :-1], axis=0)
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_inputs.ravel())


def _make_slices(length: int, step: int) -> list[slice]:
    return [slice(start, min(start + step, length)) for start in range(0, length, step)]


def _gather_output_inputs(
    caches: Iterable[_ForwardCache], positions: np.ndarray
) -> np.ndarray:
    """Gather the hidden states at `positions` as columns, with a final row of ones for the bias."""
    states = np.concatenate([cache.states for cache in caches])
    inputs = np.ones((states.shape[1] + 1, len(positions)), states.dtype)
    for columns in _make_slices(len(positions), _TARGETS_PER_SLICE):
        inputs[:-1, columns] = states.take(positions[columns], axis=0).T
    return inputs


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    """Compute exp2 in place, clipping the logits so that softmax cannot overflow or underflow to zero."""
    return np.exp2(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


class Adam:
    """Adam optimizer (Kingma and Ba) that updates a weight vector in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
    # Added to every gradient so that the moment estimates of unused weights never decay to slow subnormal floats.
    _FLOOR = 1e-12

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update to the weights."""
        self.steps += 1
        gradient = gradient + self._FLOOR
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        learning_rate *= (1 - self._SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self.steps
        )
        self._weights -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-6)
