"""Executor-side helpers for splitting Arrow batches by size and tokenizing text."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_PATTERN = rb"[\x09-\x0D]"
# The arrays derived from a text use about twenty times its size in memory.
BATCH_BYTES = 4 * 2**20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``max_bytes`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of ASCII-lowercased words and the offsets that delimit each text in it.

    Words are split on spaces and on any byte matching the ``separators`` pattern.
    """
    translation_table = re.sub(separators, b" ", bytes(range(256)).lower())
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
