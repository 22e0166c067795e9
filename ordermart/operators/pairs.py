"""Compute exact item co-occurrence counts without enumerating every pair in very large baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.operators.ranking import top_n_per_group
from ordermart.session import materialize

BLOCK_SIZE = 100


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in at least ``min_baskets`` baskets, with the count as ``baskets``.

    ``basket_items`` must have distinct (``basket``, ``item``) rows. It is read several times, so materialize it first.

    Items below the minimum support are first pruned from large baskets. The remaining items go through
    prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): up to ``min_baskets - 1`` of each item's large
    baskets, largest first, form its suffix. A frequent pair must co-occur in a basket outside both suffixes,
    so only those baskets generate candidate pairs, and suffix baskets are only probed for the candidates.
    The rest of each large basket is split into blocks, so no task handles more than two blocks at a time.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > block_size))
    if large_baskets.isEmpty():
        pair_counts = _count_pairs(
            _pairs_within_blocks(basket_items.groupBy("basket").agg(_sorted_items()))
        )
    else:
        pair_counts = _count_with_large_baskets(
            basket_items, large_baskets, min_baskets, block_size
        )
    return pair_counts.filter(F.col("baskets") >= min_baskets)


def _count_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    large_basket_items = materialize(
        lookup(
            basket_items.join(large_baskets, "basket"),
            frequent_items,
            ["item"],
            "inner",
        )
    )
    suffixes = top_n_per_group(
        large_basket_items, ["item"], [F.desc("size"), F.asc("basket")], min_baskets - 1
    )
    small_baskets = (
        basket_items.join(large_baskets, "basket", "left_anti")
        .groupBy("basket")
        .agg(_sorted_items())
    )
    blocks = _blocks(
        large_basket_items.join(suffixes, ["basket", "item"], "left_anti"), block_size
    )
    candidates = materialize(
        _count_pairs(
            _pairs_within_blocks(small_baskets)
            .union(_pairs_within_blocks(blocks))
            .union(_pairs_across_blocks(blocks))
        )
    )

    suffix_by_item = suffixes.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    probes = candidates
    for side in "ab":
        probes = lookup(probes, suffix_by_item.toDF(side, f"aside_{side}"), [side])
    uncounted_baskets = F.array_union(
        *(F.coalesce(f"aside_{side}", F.array()) for side in "ab")
    )
    probes = probes.filter(F.col("baskets") + F.size(uncounted_baskets) >= min_baskets)
    probes = probes.select("a", "b", F.explode(uncounted_baskets).alias("basket"))
    for side in "ab":
        probes = probes.join(
            large_basket_items.select("basket", F.col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )
    suffix_matches = probes.select("a", "b", F.lit(1).alias("baskets"))
    return (
        candidates.unionByName(suffix_matches)
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each basket's items into blocks of about ``block_size`` items."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block")
    return (
        lookup(basket_items, block_counts, ["basket"], "inner")
        .groupBy("basket", "blocks", block)
        .agg(_sorted_items())
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("index", "a"))
    return exploded.select(
        "a", F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias("b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs that span two blocks of a basket, using a separate join key for each block pair."""
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    replicated = blocks.select("basket", "block", partner, "items")
    lower = replicated.filter(F.col("block") < F.col("partner")).toDF(
        "basket", "low", "high", "low_items"
    )
    upper = replicated.filter(F.col("block") > F.col("partner")).toDF(
        "basket", "high", "low", "high_items"
    )
    return (
        lower.join(upper.hint("shuffle_hash"), ["basket", "low", "high"])
        .select(F.explode("low_items").alias("one"), "high_items")
        .select("one", F.explode("high_items").alias("other"))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
    )
