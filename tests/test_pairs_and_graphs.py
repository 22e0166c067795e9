"""Tests for frequent pairs, connected components and PageRank against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators.graphs import connected_components, page_rank
from ordermart.operators.pairs import find_frequent_pairs
from tests.support import assert_rows_equal, make_df, collect_rows


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force(spark, min_baskets, block_size):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 25, 12, 7, *(rng.randint(1, 4) for _ in range(80))]
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows_equal(
        find_frequent_pairs(basket_items_df, min_baskets, block_size), expected
    )


def test_frequent_pairs_count_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(100_000).select(
        F.explode(F.lit([-1, -2])).alias("basket"), F.col("id").alias("item")
    )
    basket_items_df = large_baskets_df.union(
        make_df(spark, "basket int, item long", [(1, 5), (1, 6), (2, 7), (2, -7)])
    )
    assert_rows_equal(find_frequent_pairs(basket_items_df, min_baskets=3), [(5, 6, 3)])


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = random.Random(0).sample(range(60), 60)
    star = [(299, leaf) for leaf in range(200, 299)]
    ring = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges_df = make_df(
        spark, "a int, b int", [*pairwise(chain), *star, *ring, (400, 400), (None, 401)]
    )
    components = {0: range(1, 60), 200: range(201, 300), 300: [301, 302]}
    assert_rows_equal(
        connected_components(edges_df),
        [(node, root) for root, nodes in components.items() for node in nodes],
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (0, 3, 7), (2, 3, 2), (4, 5, 4)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(6, 1 / 6)
    for _ in range(7):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=0))

    ranked = sorted(
        collect_rows(
            page_rank(make_df(spark, "a int, b int, weight long", edges), iterations=7)
        )
    )
    assert [degree for _, degree, _ in ranked] == [3, 1, 2, 2, 1, 1]
    assert [score for _, _, score in ranked] == pytest.approx(expected)
