"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import near_duplicates, queries
from ordermart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ordermart.llm.shingles import merge_similar, compute_min_max_signatures
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    lower,
    prose,
    extract_words,
)
from tests.support import assert_rows_equal, make_df, fetch_sql_rows


def brute_force_near_duplicates(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = extract_words(lower(text))
        starts = range(max(len(words) - shingle_size, 0) + bool(words))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    texts = [
        " ".join(f"w{pair}-{n}" for n in word_ids)
        for pair in range(400)
        for word_ids in (range(6), range(2, 8))
    ]
    sizes, signatures = compute_min_max_signatures(
        [text.encode() for text in texts], 1, permutations=100, seed=0
    )
    matches = signatures[::2] == signatures[1::2]
    assert set(sizes) == {6}
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert np.corrcoef(matches.reshape(-1, 2).T)[0, 1] < -0.1


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), max_size=4), st.sets(st.integers(10, 13))),
        min_size=1,
    )
)
def test_candidate_pruning_does_not_miss_similar_pairs(edits):
    texts = [
        " ".join(map(str, {*range(10)} - removed | added)) for removed, added in edits
    ]
    labels = merge_similar(
        [text.encode() for text in texts], np.arange(len(texts)), 1, 80
    ).tolist()
    assert list(map(labels.index, labels)) == [
        row[2] for row in brute_force_near_duplicates(enumerate(texts), 1)
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2), SimilarityConfig(2, block_bytes=20_000)],
    ids=["five", "two", "small blocks"],
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(0)
    chain = [prose("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [
        apply_random_edits(rng, prose("cloud", 60), rng.randrange(7))
        for _ in range(150)
    ]
    short_texts = [
        "a",
        "A",
        "a b",
        "a\tB",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a a a a a a",
        "a a a a a a a",
        "",
        None,
    ]
    texts = [*chain, *variants, *short_texts, *map(prose, range(30))]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        make_documents(spark, docs), similarity
    ).drop("digest")
    assert_rows_equal(
        groups_df, brute_force_near_duplicates(docs, similarity.shingle_words)
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_links = near_duplicates._links

    def spy_links(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    # With a short suffix, the shared passage alone meets the similarity threshold.
    suffixes = [
        *(prose(n, 40) for n in range(300)),
        *(f"{prose(n, 40)} again" for n in range(20)),
        "one",
        "or two",
    ]
    docs = [(n, f"{prose('passage')} {suffix}") for n, suffix in enumerate(suffixes)]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, docs), SimilarityConfig(block_bytes=4000)
    ).drop("digest")
    assert_rows_equal(groups_df, brute_force_near_duplicates(docs, 5))
    assert sum(row_counts) < 3 * len(docs)


def test_finds_link_at_threshold_when_largest_component_is_pruned(spark):
    words = [f"w{n}" for n in range(10)]
    texts = [
        prose("largest"),
        " ".join(words[1:]),
        " ".join(words[:-1]),
        " ".join([*words[:7], "x", "y"]),
    ]
    members_df = make_df(
        spark,
        "pivot long, node long, weight long",
        [(0, 0, 999), (0, 1, 1), (0, 2, 1), (0, 3, 500)],
    )
    nodes_df = make_df(
        spark,
        "node long, text binary",
        [(node, text.encode()) for node, text in enumerate(texts)],
    )
    components_df = make_df(spark, "node long, component long", [])
    assert_rows_equal(
        near_duplicates._resolve_remaining_links(
            members_df, components_df, nodes_df, SimilarityConfig(1, block_bytes=100)
        ),
        [(2, 1)],
    )


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    extra_rows = [
        (9, LONG_TEXT[100:]),
        (10, LONG_TEXT[: len(LONG_TEXT) // 2]),
        (None, prose("same id")),
    ]
    docs = make_documents(spark, EDGE_CASE_ROWS + extra_rows, clashing=True)
    dropped_df = (
        find_near_duplicate_groups(docs)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_rows_equal(dropped_df, [(6, 6), (7, 6), (9, 5), (None, 6)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, None, 1, 2, 3, 4, 5, 6, 6, 8, 10)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents(spark, [])), [])


def test_query_groups_by_two_word_shingles(spark, data_root):
    docs = fetch_sql_rows(data_root / "sf0.01", "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.near_duplicates(spark, str(data_root / "sf0.01")),
        brute_force_near_duplicates(docs, 2),
    )
