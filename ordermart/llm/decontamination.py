"""Finding and cutting out passages of benchmark items, through an FM-index of each shard of the corpus."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    BATCH_BYTES,
    split_batches_by_size,
    ranges_to_mask,
    split_words,
)
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.llm.suffixes import FMIndex
from ordermart.operators.joins import lookup
from ordermart.operators.sets import union_all
from ordermart.session import materialize

# Every non-alphanumeric ASCII character is a word separator.
_PUNCTUATION = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATORS = f"[{_PUNCTUATION}]".encode()
_WORD = re.compile(f"[^{_PUNCTUATION}]+")
_END_OF_TEXT, _FIRST_WORD = 1, 2
_SEED_WORDS = 5
_NO_HITS = np.empty((0, 2), np.int64), frozenset()


class _BenchmarkWindows(NamedTuple):
    """Benchmark n-gram windows to search for, each stored as an end offset into ``words`` and a length.

    Adjacent windows share a seed, a short n-gram contained in all of them. If a shard lacks the seed, they are pruned.
    """

    words: pa.DictionaryArray
    ends: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    seed_of: np.ndarray
    seed_ends: np.ndarray
    seed_lengths: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = 8 * 2**20,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Search each document's ``text`` for n-grams of ``window_words`` words from a benchmark (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation, and items shorter than a window are matched in full. Each task indexes
    its own partition, ``shard_bytes`` at a time, without shuffling the corpus. The benchmark is broadcast in blocks of
    about ``block_bytes``. Each additional block requires another corpus scan, which materializes only its hits.
    These hits are joined into the final scan, which shuffles the corpus if they are too large to broadcast.

    Returns, for each row, ``n_words``, the matched word count ``n_hit``, the sorted matching ``item_ids``, the merged
    ``spans`` (half-open word and code point offsets), ``clean_text`` with those spans removed, and a ``contaminated``
    flag, set if the row has hits covering at least ``min_hit_percent`` percent of its words.

    Null and empty texts have no words and are returned unchanged; null and empty items match nothing. Long texts are
    indexed in full. Items with a null ID match but are omitted from ``item_ids``, which is deduplicated. Documents
    with null or duplicate IDs are searched normally. An empty benchmark produces no hits. Only the ``carry`` columns
    are passed through.
    """
    corpus_df = docs_df.select(
        pack_columns(carry),
        F.make_valid_utf8(F.col("text").cast("string")).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array()
        .cast("array<struct<start_word: long, end_word: long, start: long, end: long>>")
        .alias("spans"),
        F.lit(None).cast("string").alias("clean_text"),
    )

    def search_block(df: DataFrame, block_df: DataFrame) -> DataFrame:
        # Broadcast a plain tuple, because broadcasts pickle classes by reference rather than by value.
        windows = docs_df.sparkSession.sparkContext.broadcast(
            tuple(_build_benchmark_windows(block_df.toArrow(), window_words))
        )
        return df.mapInArrow(
            partial(_search_batches, windows=windows, shard_bytes=shard_bytes),
            df.schema,
        )

    *prior_block_dfs, last_block_df = _blocks(benchmark_df, block_bytes)
    prior_hit_dfs = [
        materialize(_extract_hits(search_block(corpus_df, block_df)))
        for block_df in prior_block_dfs
    ]
    corpus_df = search_block(
        (
            _merge_block_hits(corpus_df, union_all(prior_hit_dfs))
            if prior_hit_dfs
            else corpus_df
        ),
        last_block_df,
    )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    clean_text = F.coalesce("clean_text", F.col("text").cast("string")).alias(
        "clean_text"
    )
    result_df = corpus_df.select(
        PASSTHROUGH_COLUMN,
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        clean_text,
    )
    return unpack_columns(result_df.withColumn("contaminated", is_contaminated))


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    num_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items_df.filter(block_id == i).distinct() for i in range(num_blocks)]


def _extract_hits(searched_df: DataFrame) -> DataFrame:
    """Return the item IDs and spans of each distinct matched text, keyed by its SHA-256 ``digest``."""
    hits_df = searched_df.filter(F.size("spans") > 0).select(
        F.sha2("text", 256).alias("digest"), "item_ids", "spans"
    )
    return hits_df.distinct()


def _merge_block_hits(corpus_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Join hits from earlier benchmark blocks onto the corpus. ``hits_df`` has one row per text and block."""
    array_cols = ("item_ids", "spans")
    merged_hits_df = materialize(
        hits_df.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
        )
    )
    joined_df = lookup(
        corpus_df.drop(*array_cols).withColumn("digest", F.sha2("text", 256)),
        merged_hits_df,
        ["digest"],
    )
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    ).select(corpus_df.columns)


def _build_benchmark_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words, offsets = split_words(items["text"].to_pylist(), _SEPARATORS)
    word_counts = np.diff(offsets)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), word_counts)
    ends = np.arange(1, len(words) + 1, dtype=np.int32)
    lengths = np.minimum(word_counts, window_words).astype(np.int32)[item_indices]
    is_complete = ends - lengths >= offsets[item_indices]
    ends = ends[is_complete]
    lengths = lengths[is_complete]
    item_ids = pa.DictionaryArray.from_arrays(
        item_indices[is_complete], items["item_id"].combine_chunks()
    )

    # Align seed ends to multiples of the largest stride that still leaves a full seed inside every window.
    seed_lengths = np.minimum(lengths, _SEED_WORDS)
    seeds = np.stack([ends - ends % (lengths - seed_lengths + 1), seed_lengths])
    is_new_seed = np.diff(seeds[0], prepend=0) != 0
    seed_indices = np.cumsum(is_new_seed, dtype=np.int32) - 1
    return _BenchmarkWindows(
        words.dictionary_encode(),
        ends,
        lengths,
        item_ids,
        seed_indices,
        *seeds[:, is_new_seed],
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], windows: Broadcast, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard for one benchmark block and merge its hits with those from earlier blocks."""
    for shard in split_batches_by_size(batches, shard_bytes):
        texts = shard["text"].fill_null(b"").to_pylist()
        words, offsets = split_words(texts, _SEPARATORS)
        item_ids, spans, clean_texts = (
            shard[name].to_pylist() for name in ("item_ids", "spans", "clean_text")
        )
        hits_by_doc = {
            doc_idx: _NO_HITS
            for doc_idx, prior_spans in enumerate(spans)
            if prior_spans
        }
        hits_by_doc.update(
            _find_occurrences(
                words.dictionary_encode(), offsets, _BenchmarkWindows(*windows.value)
            )
        )
        for doc_idx, (hits, matched_ids) in hits_by_doc.items():
            text = texts[doc_idx].decode()
            item_ids[doc_idx] = sorted(matched_ids.union(item_ids[doc_idx]) - {None})
            spans[doc_idx] = _merge_hit_spans(
                text,
                np.vstack(
                    [
                        hits,
                        *(
                            [span["start_word"], span["end_word"]]
                            for span in spans[doc_idx]
                        ),
                    ]
                ),
            )
            boundaries = [
                0,
                *(span[field] for span in spans[doc_idx] for field in ("start", "end")),
                len(text),
            ]
            clean_texts[doc_idx] = "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        columns = [
            shard[PASSTHROUGH_COLUMN],
            shard["text"],
            np.diff(offsets),
            item_ids,
            spans,
            clean_texts,
        ]
        yield pa.record_batch(columns, schema=shard.schema)


def _find_occurrences(
    words: pa.DictionaryArray, offsets: np.ndarray, windows: _BenchmarkWindows
) -> Iterator[tuple[int, tuple[np.ndarray, set[str | None]]]]:
    """Yield the index of each matching document in a shard, with its matched word ranges and benchmark item IDs."""
    index = FMIndex(
        np.insert(words.indices.to_numpy() + _FIRST_WORD, offsets[1:], _END_OF_TEXT)
    )
    word_to_symbol = (
        pc.add(pc.index_in(windows.words.dictionary, words.dictionary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    symbols = word_to_symbol[windows.words.indices.to_numpy()]
    range_starts, range_ends = index.search(
        symbols, windows.seed_ends, windows.seed_lengths
    )
    candidates = np.flatnonzero((range_starts < range_ends)[windows.seed_of])
    lengths = windows.lengths[candidates]
    item_ids = windows.item_ids.take(candidates)
    range_starts, range_ends = index.search(symbols, windows.ends[candidates], lengths)
    matches = np.flatnonzero(range_starts < range_ends)
    if not len(matches):
        return

    # Deduplicate n-grams shared by several items so that each is located only once.
    item_ids_by_ngram = defaultdict(set)
    for window_idx, item_id in zip(
        matches, item_ids.take(matches).to_pylist(), strict=True
    ):
        item_ids_by_ngram[
            range_starts[window_idx], range_ends[window_idx], lengths[window_idx]
        ].add(item_id)
    range_starts, range_ends, lengths = np.array(list(item_ids_by_ngram)).T
    hit_starts = index.locate(
        np.concatenate(list(map(np.arange, range_starts, range_ends)))
    )
    sort_order = np.argsort(hit_starts)
    hit_starts = hit_starts[sort_order]
    ngram_indices = np.repeat(
        np.arange(len(item_ids_by_ngram)), range_ends - range_starts
    )[sort_order]

    doc_starts = offsets + np.arange(len(offsets))
    item_id_sets = list(item_ids_by_ngram.values())
    hits = np.column_stack([hit_starts, hit_starts + lengths[ngram_indices]])
    for doc_idx, (low, high) in enumerate(
        pairwise(np.searchsorted(hit_starts, doc_starts))
    ):
        if low < high:
            matched_ids = set().union(
                *(
                    item_id_sets[ngram_idx]
                    for ngram_idx in np.unique(ngram_indices[low:high])
                )
            )
            yield doc_idx, (hits[low:high] - doc_starts[doc_idx], matched_ids)


def _merge_hit_spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    boundaries = np.flatnonzero(
        np.diff(ranges_to_mask(len(word_spans), *hits.T), prepend=False, append=False)
    )
    return [
        {
            "start_word": start,
            "end_word": end,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in boundaries.reshape(-1, 2).tolist()
    ]
