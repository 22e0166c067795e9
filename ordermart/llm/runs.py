"""Count how many of a host's pages contain each token n-gram, with the pages split into groups across tasks.

Each group counts its n-grams with a suffix array, and the counts are then summed by 64-bit hash. Most n-grams occur
only once, so groups first exchange short hash prefixes and send full hashes only for prefixes seen in multiple groups.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm.batches import lengths_to_offsets
from ordermart.llm.suffixes import sort_suffixes

GROUP_KEYS = ("host", "groups", "group")
# Each row holds one group's hashes and page counts for one range partition (``part``) of the hash space.
HASH_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(["groups", "group", "part", "size"], pa.int64()),
        "tally": pa.binary(),
    }
)
# A host's partition count is chosen so that each partition holds about this many groups' worth of hashes.
_GROUPS_PER_PART = 4
# Base prefix length. One bit is added each time the host's group count doubles, to keep the collision rate constant.
_PREFIX_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """A group's n-grams: a hash and page count per distinct n-gram, and a start and n-gram index per occurrence."""

    hashes: np.ndarray
    pages: np.ndarray
    starts: np.ndarray
    run_of: np.ndarray


def find_ngrams(tokens: pa.Array, page_ids: np.ndarray, ngram_size: int) -> Runs:
    """Find all n-grams that do not cross a page boundary, including those that occur only once."""
    encoded = tokens.dictionary_encode()
    suffix_array, ranks = sort_suffixes(encoded.indices.to_numpy(), depth=ngram_size)
    starts = suffix_array[
        suffix_array + ngram_size
        <= np.cumsum(np.bincount(page_ids))[page_ids[suffix_array]]
    ]
    is_first = np.diff(ranks[starts], prepend=0) != 0
    ngram_ids = np.cumsum(is_first) - 1
    first_starts = starts[is_first]
    ngram_page_pairs = np.sort(ngram_ids << 32 | page_ids[starts])
    page_counts = np.bincount(
        ngram_page_pairs[np.diff(ngram_page_pairs, prepend=-1) != 0] >> 32
    )
    return Runs(
        _hash_ngrams(encoded, ngram_size)[first_starts], page_counts, starts, ngram_ids
    )


def _hash_ngrams(encoded: pa.DictionaryArray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token position."""
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    token_hashes = word_hashes.take(encoded.indices.to_numpy())
    num_ngrams = max(len(encoded) - ngram_size + 1, 0)
    hashes, shifted = np.zeros((2, num_ngrams), np.uint64)
    for offset in range(ngram_size):
        hashes += token_hashes[offset : offset + num_ngrams]
        hashes ^= np.right_shift(hashes, 29, out=shifted)
        hashes *= _HASH_MULTIPLIER
    return hashes


def collect_hash_prefixes(
    key: tuple[pa.Scalar, ...], tokens: pa.Array, ngram_size: int
) -> pa.Table:
    """Return a group's distinct n-gram hash prefixes. Only presence matters at this stage, so every count is 1."""
    shift = _prefix_shift(key)
    prefixes = np.sort(_hash_ngrams(tokens.dictionary_encode(), ngram_size) >> shift)
    distinct = np.append(prefixes[:1], prefixes[1:][prefixes[1:] != prefixes[:-1]])
    return _partition_hash_counts(
        key, distinct, np.ones(len(distinct), np.uint64), shift
    )


def tally(
    key: tuple[pa.Scalar, ...], ngrams: Runs, shared_prefixes: pa.Table
) -> pa.Table:
    """Return the hashes and page counts of a group's n-grams whose hash prefix is in ``shared_prefixes``."""
    indices = np.flatnonzero(
        _lookup_page_counts(shared_prefixes, ngrams.hashes >> _prefix_shift(key))
    )
    indices = indices[np.argsort(ngrams.hashes[indices])]
    return _partition_hash_counts(key, ngrams.hashes[indices], ngrams.pages[indices], 0)


def _prefix_shift(key: tuple[pa.Scalar, ...]) -> int:
    return 64 - _PREFIX_BITS - key[GROUP_KEYS.index("groups")].as_py().bit_length()


def _partition_hash_counts(
    key: tuple[pa.Scalar, ...], hashes: np.ndarray, counts: np.ndarray, shift: int
) -> pa.Table:
    """Range-partition sorted hashes, already right-shifted by ``shift`` bits, into ``HASH_COUNTS_SCHEMA`` rows."""
    host, num_groups, group = (scalar.as_py() for scalar in key)
    num_partitions = -(-num_groups // _GROUPS_PER_PART)
    boundaries = (
        np.arange(1, num_partitions, dtype=np.uint64) * ((2**64 - 1) // num_partitions)
        >> shift
    )
    rows = [
        {
            "host": host,
            "groups": num_groups,
            "group": group,
            "part": part,
            **_encode_hash_counts(hashes[start:end], counts[start:end]),
        }
        for part, (start, end) in enumerate(
            pairwise([0, *np.searchsorted(hashes, boundaries), len(hashes)])
        )
        if start < end
    ]
    return pa.Table.from_pylist(rows, HASH_COUNTS_SCHEMA)


def add_up(tallies: pa.Table) -> pa.Table:
    """Replace one partition's per-group counts with host totals, keeping only hashes found in multiple groups."""
    hashes, counts = _decode_hash_counts(tallies)
    hash_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(hash_ids, counts).astype(np.int64)[hash_ids]
    rows = []
    offsets = lengths_to_offsets(tallies["size"].to_numpy())
    for row, (start, end) in zip(
        tallies.drop_columns("tally").to_pylist(), pairwise(offsets), strict=True
    ):
        if len(
            shared_indices := start
            + np.flatnonzero(totals[start:end] > counts[start:end])
        ):
            rows.append(
                row
                | _encode_hash_counts(hashes[shared_indices], totals[shared_indices])
            )
    return pa.Table.from_pylist(rows, HASH_COUNTS_SCHEMA)


def count_host_pages(ngrams: Runs, totals: pa.Table) -> np.ndarray:
    """Return the host-wide page count for each n-gram occurrence.

    An n-gram missing from ``totals`` occurs in only one group, so its local count is used.
    """
    return np.maximum(ngrams.pages, _lookup_page_counts(totals, ngrams.hashes))[
        ngrams.run_of
    ]


def _lookup_page_counts(tallies: pa.Table, query_hashes: np.ndarray) -> np.ndarray:
    """Look up each query hash's page count in one group's ``tallies``, defaulting to 0."""
    result = np.zeros(len(query_hashes), np.int64)
    if not len(tallies):
        return result
    hashes, counts = _decode_hash_counts(tallies.sort_by("part"))
    # Most lookups miss, so prefilter with a bitmap of the low bits, which is much cheaper than a binary search.
    bitmap = np.zeros(2 ** (len(hashes).bit_length() + 4), bool)
    bitmap[(hashes & len(bitmap) - 1).view(np.int64)] = True
    candidates = np.flatnonzero(
        bitmap.take((query_hashes & len(bitmap) - 1).view(np.int64))
    )
    positions = np.searchsorted(hashes[:-1], query_hashes[candidates])
    result[candidates] = counts[positions] * (
        hashes[positions] == query_hashes[candidates]
    )
    return result


def _encode_hash_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> dict[str, int | bytes]:
    """Compress sorted hashes and their counts, using delta encoding and a byte shuffle to group leading zeros."""
    values = np.concatenate(
        [np.diff(hashes, prepend=np.uint64(0)), counts.astype(np.uint64)]
    ).astype("<u8")
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.copy().tobytes()
    return {
        "size": len(hashes),
        "tally": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _decode_hash_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = [], []
    for size, compressed in zip(
        tallies["size"].to_pylist(), tallies["tally"].to_pylist(), strict=True
    ):
        byte_planes = np.frombuffer(
            pa.decompress(compressed, 16 * size, "zstd"), np.uint8
        )
        values = np.stack(byte_planes.reshape(8, -1), axis=1).view("<u8").ravel()
        hashes.append(np.cumsum(values[:size]))
        counts.append(values[size:].astype(np.int64))
    return np.concatenate(hashes), np.concatenate(counts)
