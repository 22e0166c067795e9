"""NumPy routines for training and scoring a hashed maximum-entropy language model on one batch of tokens.

A softmax over the full vocabulary is too slow, so it is factored by classes (Goodman, 2001): a word's probability is
that of its class times that of the word within the class. Classes are hierarchical, so no softmax has more than
``FANOUT`` outcomes. Each (context feature, class) pair hashes to one row of weights for that class's outcomes.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
END_SYMBOL = 0
# Lookback offsets of each feature's context tokens: a bigram, a trigram and two skip features.
_CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
_MINIBATCH_TOKENS = 4096
# A row's learning rate is 1 / (prior precision + curvature * visit count).
_PRIOR_PRECISION, _CURVATURE = 25.0, 0.25
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ClassTree(NamedTuple):
    """A hierarchical softmax tree: the position of each symbol and class, and each class's log priors.

    Positions are encoded as ``parent_class * FANOUT + outcome``, and class 0 is the root. With zero weights, the log
    priors (``log_shares``) give every symbol its relative frequency.
    """

    of_symbol: np.ndarray
    of_class: np.ndarray
    log_shares: np.ndarray


def build_huffman_tree(counts: np.ndarray) -> ClassTree:
    """Build a Huffman tree over two or more symbols, minimizing the average number of softmaxes per token."""
    n_symbols = len(counts)
    n_classes = -(-(n_symbols - 1) // (FANOUT - 1))
    padding = n_classes * (FANOUT - 1) + 1 - n_symbols
    positions = np.zeros(n_symbols + n_classes + 1, np.int64)
    outcome_counts = np.zeros((n_classes, FANOUT))
    heap = [*zip(counts.tolist(), range(n_symbols), strict=True), *[(0, -1)] * padding]
    heapq.heapify(heap)
    for class_id in reversed(range(n_classes)):
        child_counts, children = zip(
            *(heapq.heappop(heap) for _ in range(FANOUT)), strict=True
        )
        positions[list(children)] = range(class_id * FANOUT, (class_id + 1) * FANOUT)
        outcome_counts[class_id] = child_counts
        heapq.heappush(heap, (sum(child_counts), n_symbols + class_id))
    with np.errstate(divide="ignore"):
        log_priors = np.log(
            outcome_counts / outcome_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
    return ClassTree(positions[:n_symbols], positions[n_symbols:-1], log_priors)


def build_context_windows(symbols: np.ndarray) -> np.ndarray:
    """Return one column per token with its symbol and preceding context, padded with ``END_SYMBOL`` at text starts."""
    windows, within_text = [symbols], True
    for offset in range(1, max(map(max, _CONTEXT_OFFSETS)) + 1):
        windows.append(np.roll(symbols, offset) * within_text)
        within_text = windows[-1] != END_SYMBOL
    return np.stack(windows)


def log_probabilities(
    tree: ClassTree, weights: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each token.

    ``symbols`` holds either whole texts, each terminated by ``END_SYMBOL``, or context windows for any of their tokens.
    """
    results = []
    for token_indices, positions, rows in _iter_minibatches(
        tree, symbols, len(weights)
    ):
        logits = _compute_logits(tree, weights, positions, rows)
        target_log_probs = logits.take(_target_indices(positions))
        target_log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0))
        results.append(np.bincount(token_indices, target_log_probs))
    return np.concatenate(results)


def descend(
    tree: ClassTree, weights: np.ndarray, visits: np.ndarray, symbols: np.ndarray
) -> None:
    """Run gradient descent on the log loss of ``symbols``, updating ``weights`` and per-row ``visits`` in place."""
    # View weight pairs as complex numbers to scatter-add two at once. The views also replace the dtype objects of
    # unpickled arrays, which make NumPy's scatter-add ten times slower.
    weight_pairs = weights.view(np.complex64).T
    visits = visits.view(np.float32)
    for _, positions, rows in _iter_minibatches(tree, symbols, len(weights)):
        errors = _compute_logits(tree, weights, positions, rows)
        errors /= -np.exp(errors, out=errors).sum(axis=0)
        errors.reshape(-1)[_target_indices(positions)] += 1
        error_pairs = np.stack([errors[::2], errors[1::2]], axis=2).reshape(
            FANOUT // 2, -1
        )
        ones = np.ones(len(positions), np.float32)
        updates = errors.reshape(error_pairs.shape)
        for feature_rows in rows:
            np.add.at(visits, feature_rows, ones)
            row_precision = precision(visits.take(feature_rows))
            np.divide(
                error_pairs,
                np.stack([row_precision, row_precision], axis=1).ravel(),
                out=updates,
            )
            for weight_pair, update in zip(
                weight_pairs, updates.view(np.complex64), strict=True
            ):
                np.add.at(weight_pair, feature_rows, update)


def precision(visits: np.ndarray) -> np.ndarray:
    """Return the precision (inverse variance) of a row's weights, given its visit count."""
    return _PRIOR_PRECISION + _CURVATURE * visits


def _target_indices(positions: np.ndarray) -> np.ndarray:
    """Return the index of each softmax's target outcome in the flattened logits."""
    return (positions & FANOUT - 1) * len(positions) + np.arange(len(positions))


def _iter_minibatches(
    tree: ClassTree, symbols: np.ndarray, n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the token index, target position and per-feature weight rows of every softmax, one minibatch at a time."""
    windows = build_context_windows(symbols) if symbols.ndim == 1 else symbols
    for start in range(0, windows.shape[1], _MINIBATCH_TOKENS):
        minibatch = windows[:, start : start + _MINIBATCH_TOKENS]
        positions = [tree.of_symbol.take(minibatch[0])]
        token_indices = [np.arange(len(positions[0]))]
        while (is_nested := positions[-1] >= FANOUT).any():
            token_indices.append(token_indices[-1].compress(is_nested))
            positions.append(
                tree.of_class.take(positions[-1].compress(is_nested) // FANOUT)
            )
        token_indices = np.concatenate(token_indices)
        positions = np.concatenate(positions)
        hashes = _hash_contexts(minibatch).take(token_indices, axis=1)
        hashes += (positions // FANOUT).view(np.uint64) * _HASH_MULTIPLIER
        hashes >>= 65 - n_rows.bit_length()
        yield token_indices, positions, hashes.view(np.int64)


def _hash_contexts(windows: np.ndarray) -> np.ndarray:
    """Return one context hash per feature and token."""
    context_symbols = windows.astype(np.uint64)
    hashes = np.empty((len(_CONTEXT_OFFSETS), windows.shape[1]), np.uint64)
    for feature_index, (feature_hashes, offsets) in enumerate(
        zip(hashes, _CONTEXT_OFFSETS, strict=True)
    ):
        feature_hashes[:] = feature_index + 1 << 32
        for offset in offsets:
            feature_hashes += context_symbols[offset]
            feature_hashes *= _HASH_MULTIPLIER
            feature_hashes ^= feature_hashes >> 29
            feature_hashes *= _HASH_MULTIPLIER
    return hashes


def _compute_logits(
    tree: ClassTree, weights: np.ndarray, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return one column of logits per softmax, shifted to a maximum of zero for numerical stability."""
    logits = tree.log_shares.take(positions // FANOUT, axis=0)
    for feature_rows in rows:
        logits += weights.take(feature_rows, axis=0)
    logits = np.ascontiguousarray(logits.T)
    logits -= logits.max(axis=0)
    return logits
