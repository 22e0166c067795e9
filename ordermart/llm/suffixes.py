"""Suffix arrays and FM-indexes over the integer symbols of a single corpus partition."""

import numpy as np

from ordermart.llm.batches import lengths_to_offsets


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of the suffix at each position.

    With a ``depth`` of two or more, only the first ``depth`` symbols are compared and equal prefixes share a rank.
    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(symbols)
    depth = depth or size + 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    prefix_length = 1
    while len(tied) and prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + step, mode="clip")
        sort_order = np.argsort(keys)
        starts = suffix_array[tied] = starts[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length += step
    return suffix_array, ranks[:size]


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        word = indices >> 6
        return self._ones_before[word + 1] - np.bitwise_count(
            self._words[word] >> (indices & 63).astype(np.uint64)
        )

    def descend(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``indices`` to the next wavelet matrix level, where zeros precede ones, branching on ``bits``."""
        ranks = self.rank(indices)
        return np.where(bits, self.zeros + ranks, indices - ranks)


class FMIndex:
    """A full-text index over positive integer symbols with batched phrase search (Ferragina and Manzini, 2000).

    The Burrows-Wheeler transform is stored as a wavelet matrix, least significant bit first. This puts the leaves in
    symbol order, so descending from a row gives the LF mapping: the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array, _ = sort_suffixes(text)
        sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._sampled = _RankBitVector(sampled)
        self._samples = suffix_array.compress(sampled)
        self._levels = []
        bwt = text[suffix_array - 1]
        for bit in range(int(text.max()).bit_length()):
            is_set = (bwt & 1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows matching each phrase ``symbols[end - length : end]``.

        Uses backward search. Symbol 0 represents an out-of-vocabulary symbol and never matches.
        """
        ranges = np.tile([[0], [self._size]], len(ends))
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            query_symbols = symbols[ends[active] - match_length]
            rows = ranges[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, query_symbols >> bit & 1)
            rows = ranges[:, active] = rows * (query_symbols > 0)
            active = active[(rows[0] < rows[1]) & (match_length < lengths[active])]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each suffix array row by following the LF mapping back to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return starts
