"""Word shingling, min-max hash signatures and exact Jaccard comparison for a batch of texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import xxhash

from ordermart.llm.batches import lengths_to_offsets, split_words

_SHINGLES_PER_CHUNK = 2048


def iter_shingle_sets(
    texts: Sequence[bytes], shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as 64-bit hashes that are stable across batches."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes, offsets = _build_shingles(
        word_hashes[encoded.indices.to_numpy()], offsets, shingle_size, _combine_hashes
    )
    return (_distinct(hashes[start:end]) for start, end in pairwise(offsets))


def compute_min_max_signatures(
    texts: Sequence[bytes], shingle_size: int, permutations: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and its minimum and maximum shingle hash under each permutation.

    Two sets have the same minimum with probability equal to their Jaccard similarity, and likewise for the maximum.
    Each permutation therefore gives two estimates, which are also slightly negatively correlated (Ji et al., 2013).
    """
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(permutations, 1), dtype=np.uint32
        )
        | 1
    )
    sizes = np.zeros(len(texts), np.int64)
    signatures = np.tile(
        np.array([2**32 - 1, 0], np.uint32), (len(texts), permutations, 1)
    )
    for text_id, hashes in enumerate(iter_shingle_sets(texts, shingle_size)):
        hashes32 = hashes.astype(np.uint32)
        sizes[text_id], (min_hashes, max_hashes) = len(hashes32), signatures[text_id].T
        for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
            permuted = multipliers * hashes32[start : start + _SHINGLES_PER_CHUNK]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return sizes, signatures


def merge_similar(
    texts: Sequence[bytes], labels: np.ndarray, shingle_size: int, min_percent: int
) -> np.ndarray:
    """Merge the zero-based cluster ``labels`` of texts whose exact Jaccard similarity is at least ``min_percent``.

    Every text must contain a word. Texts are compared against all others one at a time, until all pending texts share
    a label. Further comparisons could not change the result, so a group of duplicates needs few iterations.
    """
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    ids, offsets = _build_shingles(word_ids, offsets, shingle_size, _assign_pair_ids)
    text_ids, ids = np.divmod(
        _distinct(np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | ids), 2**32
    )
    sizes = np.bincount(text_ids)
    doc_freqs = np.bincount(ids)
    offsets = lengths_to_offsets(sizes)

    # A text's overlap is bounded by the number of its shingles that occur in other texts. Prune texts whose bound
    # cannot reach the threshold even against the smallest candidate.
    max_overlap = np.bincount(text_ids, doc_freqs[ids] > 1)
    pending = 100 * max_overlap >= min_percent * sizes
    pending &= 100 * max_overlap >= min_percent * (
        sizes + sizes.min(where=pending, initial=sizes.max()) - max_overlap
    )
    while pending.any():
        candidates = np.flatnonzero(
            pending & (labels != np.bincount(labels[pending]).argmax())
        )
        if not len(candidates):
            break
        current = candidates[0]
        pending[current] = False
        shingle_mask = np.zeros(len(doc_freqs), np.int32)
        shingle_mask[ids[offsets[current] : offsets[current + 1]]] = 1
        overlap = np.add.reduceat(
            shingle_mask.take(ids), offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        is_similar = 100 * overlap >= min_percent * (sizes + sizes[current] - overlap)
        labels = np.where(
            np.bincount(labels, is_similar)[labels] > 0, labels[current], labels
        )
    return labels


def _build_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    shingle_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one value per shingle and each text's offsets into them. Short texts are zero-padded to one shingle."""
    lengths = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size - 1), 0)
    counts = np.minimum(lengths, np.maximum(lengths - shingle_size + 1, 1))
    shingle_offsets = lengths_to_offsets(counts)
    shifts = (
        offsets[:-1]
        + np.arange(len(lengths)) * (shingle_size - 1)
        - shingle_offsets[:-1]
    )
    starts = np.arange(shingle_offsets[-1]) + np.repeat(shifts, counts)
    values = padded[starts]
    for step in range(1, shingle_size):
        values = combine(values, padded[starts + step])
    return values, shingle_offsets


def _combine_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (hashes * 0x9E3779B97F4A7C15 ^ words) * 0xBF58476D1CE4E5B9
    return mixed ^ mixed >> 32


def _assign_pair_ids(ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.unique(ids << 32 | words, return_inverse=True)[1]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
