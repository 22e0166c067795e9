"""Tests for suffix arrays, the FM-index and decontamination, checked against brute-force search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import queries
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.suffixes import FMIndex, sort_suffixes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    lower,
    prose,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, fetch_sql_rows

SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 70]), max_size=150)


def make_benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def brute_force_contamination(docs, items, window_words):
    def tokenize(text):
        return extract_words(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words, 0) + bool(words)):
            ids_by_ngram[tuple(words[start : start + window_words])].add(item_id)
    ngram_lengths = set(map(len, ids_by_ngram))
    for doc_id, words in ((doc[0], tokenize(doc[1])) for doc in docs):
        hit_positions, item_ids = set(), set()
        for start, end in (
            (start, start + length)
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        ):
            if matched_ids := ids_by_ngram.get(tuple(words[start:end])):
                hit_positions.update(range(start, end))
                item_ids.update(matched_ids)
        ids_csv = ",".join(sorted(map(str, item_ids - {None})))
        yield doc_id, len(words), len(hit_positions), ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def summarize_contamination(df):
    return df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )


@settings(deadline=None, database=None)
@given(SYMBOLS, st.sampled_from([None, 2, 3, 7]))
def test_suffixes_are_sorted_and_equal_prefixes_share_rank(symbols, depth):
    suffix_array, ranks = sort_suffixes(np.array(symbols, int), depth)
    prefixes = [symbols[start:][:depth] for start in range(len(symbols))]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert list(ranks) == [sorted(prefixes).index(prefix) + 1 for prefix in prefixes]


@settings(deadline=None, database=None)
@given(SYMBOLS, st.lists(st.sampled_from([1, 2, 3, 70]), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, phrase):
    index = FMIndex(np.array(symbols, int), sample_every=5)
    length = np.array([len(phrase)])
    range_start, range_end = index.search(
        np.array([symbol * (symbol in symbols) for symbol in phrase]), length, length
    )[:, 0]
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "block_bytes": 100}], ids=["whole", "in pieces"]
)
def test_contamination_matches_brute_force_search(spark, sizes):
    rng = random.Random(0)
    tokens = ["a", "A", "b", "c", "é", "É", "7", " "]

    def make_text(num_words):
        return "".join(
            rng.choice(tokens) + rng.choice([" ", " ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    docs = [(doc_id, make_text(rng.randrange(80))) for doc_id in range(150)]
    items = [
        (item_id, make_text(rng.randint(2, 9))) for item_id in [*range(5, 17), 5, None]
    ] + [(1, None), (2, "?!")]
    result_df = find_contamination(
        make_documents(spark, docs),
        make_benchmark(spark, items),
        window_words=4,
        **sizes,
    )
    assert_rows_equal(
        summarize_contamination(result_df), brute_force_contamination(docs, items, 4)
    )


@pytest.mark.parametrize("window_words", [6, 13])
def test_finds_single_ngram_at_any_offset_for_any_item_length(spark, window_words):
    items = [(length, prose(length, length)) for length in range(1, 32)]
    tokenized_items = [text.split() for _, text in items]
    ngrams = (
        words[start : start + window_words]
        for words in tokenized_items
        for start in range(len(words))
    )
    docs = [
        (doc_id, " ".join(["before", *ngram, "after"]))
        for doc_id, ngram in enumerate(ngrams)
    ]
    result_df = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items), window_words
    )
    assert_rows_equal(
        summarize_contamination(result_df),
        brute_force_contamination(docs, items, window_words),
    )


def test_merges_hits_across_blocks_for_duplicate_and_edge_case_rows(spark):
    items = [
        (n, " ".join(prose("repeated").split()[10 * n : 10 * n + 15])) for n in range(6)
    ]
    docs_df = make_documents(spark, EDGE_CASE_ROWS, clashing=True)
    benchmark_df = make_benchmark(spark, items)
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=200)
    assert_rows_equal(
        summarize_contamination(result_df),
        brute_force_contamination(EDGE_CASE_ROWS, items, 13),
    )
    assert result_df.exceptAll(find_contamination(docs_df, benchmark_df)).isEmpty()


def test_removes_overlapping_and_adjacent_hits_as_one_span(spark):
    benchmark_df = make_benchmark(spark, [(1, "one two three four"), (2, "five six")])
    docs_df = make_documents(
        spark,
        [
            (1, "\U0001f600 One, two three FOUR; five six stays one two three."),
            (2, "three four"),
        ],
    )
    result_df = find_contamination(docs_df, benchmark_df, window_words=3)
    spans_expr = "string(transform(spans, span -> array(span.start, span.end)))"
    expected = [("\U0001f600  stays .", "[[2, 31], [38, 51]]"), ("three four", "[]")]
    assert_rows_equal(result_df.selectExpr("clean_text", spans_expr), expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "items", [[(1, LONG_TEXT[-200:])], []], ids=["an item", "no items"]
)
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_searches_full_text_of_every_row(spark, rows, items):
    result_df = find_contamination(
        make_documents(spark, rows, clashing=True), make_benchmark(spark, items)
    )
    assert_rows_equal(
        summarize_contamination(result_df), brute_force_contamination(rows, items, 13)
    )


def test_contamination_query_hashes_matched_item_ids(spark, data_root):
    docs, items = (
        fetch_sql_rows(data_root / "sf0.01", f"FROM {table}")
        for table in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(extract_words(ids_csv, r"\d+")),
            hashlib.sha256(ids_csv.encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids_csv, contaminated in brute_force_contamination(docs, items, 13)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, str(data_root / "sf0.01")), expected
    )
