"""Near-duplicate detection: min-max LSH generates candidates, and exact Jaccard similarity verifies them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.batches import split_batches_by_size, lengths_to_offsets
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.llm.shingles import (
    merge_similar,
    compute_min_max_signatures,
    iter_shingle_sets,
)
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import lookup
from ordermart.session import materialize

# Broadcast key tables of up to this many rows (about 40 MB in memory) to avoid shuffling the texts.
_MAX_BROADCAST_KEYS = 500_000
# Added to each text's byte size to get its weight. This also bounds the number of texts per block.
_TEXT_OVERHEAD = 1024
# One in this many nodes is replicated to a second block, to connect duplicates across a neighbourhood's blocks.
_NODES_PER_BRIDGE = 16
# Above this many blocks outside the largest component, counting shingles is cheaper than comparing all block pairs.
_SKEW_THRESHOLD_BLOCKS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their shingle sets (``shingle_words`` consecutive words, with A-Z lowercased) have a Jaccard
    similarity of at least ``min_percent``. Each band holds the min and max hashes of ``band_permutations``
    permutations. With the defaults, a pair exactly at the threshold shares no band with probability 1 in 190,000.
    A task compares at most about twice ``block_bytes`` of text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_permutations: int = 3
    seed: int = 0
    block_bytes: int = 2 * 2**20


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each connected component of the similarity graph is identified by its smallest id and has exactly one kept row.

    Identical texts map to one node. LSH buckets with the same smallest node (the pivot) form that node's neighbourhood,
    which covers every candidate pair without enumerating pairs. Texts are compared in blocks of bounded size. The
    first pass assigns each node to a single neighbourhood and merges nearly all duplicates. The second pass resolves
    neighbourhoods that still contain multiple components, comparing the largest one, whatever its size, only with the
    nodes outside it. If there are many such nodes, e.g. because of a common passage, texts with too few shared
    shingles to match are pruned first.

    A text shorter than a shingle counts as one shingle. Null and wordless texts have no shingles and form singleton
    components; long texts are not truncated. Only one row is kept per id and text, unless the text has no words.
    Null ids sort last. Empty input returns an empty result. Other columns are ignored.
    """
    rows = docs.select(
        "doc_id", _text_digest(), text_or_empty().cast("binary").alias("text")
    )
    schema = StructType(
        [
            *rows.schema[:2],
            *StructType.fromDDL("weight long, n_shingles long, buckets array<long>"),
        ]
    )
    hashed_docs = rows.mapInArrow(
        partial(_compute_lsh_buckets, similarity=similarity), schema
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("row", F.monotonically_increasing_id())
    )
    nodes = materialize(
        hashed_docs.filter("n_shingles > 0")
        .groupBy("digest", "weight")
        .agg(F.min("row").alias("node"))
    )

    members = materialize(
        lookup(
            _build_candidate_neighbourhoods(hashed_docs, nodes),
            nodes.drop("digest"),
            ["node"],
            "inner",
        )
    )
    candidate_nodes = _broadcast_if_small(
        nodes.drop("weight").join(members, "node", "left_semi")
    )
    texts = materialize(
        lookup(rows, candidate_nodes, ["digest"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = connected_components(
        _links(_build_first_pass_tiles(members, similarity), texts, similarity)
    )
    components = _resolve_remaining_links(members, components, texts, similarity)

    with_components = lookup(
        hashed_docs.drop("buckets"),
        _with_component(nodes.drop("weight"), components),
        ["digest"],
    )
    labelled = materialize(
        with_components.withColumn("component", F.coalesce("component", "row"))
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "row")
    grouped = lookup(
        labelled,
        labelled.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    )
    is_kept = (F.col("row") == F.col("first.row")).alias("kept")
    return grouped.select(
        "doc_id",
        "digest",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups`` with all columns, deduplicated by id and text."""
    kept_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    keyed = docs.select(
        pack_columns(docs.columns), F.struct("doc_id", _text_digest()).alias("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_columns(
        keyed.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(kept_keys, "key", "left_semi")
        .select(PASSTHROUGH_COLUMN)
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its weight, shingle count and one LSH bucket per band."""
    bands = similarity.bands
    band_width = similarity.band_permutations
    multipliers = np.random.default_rng(similarity.seed + 1).integers(
        2**64, size=(bands, 2 * band_width), dtype=np.uint64
    )
    for batch in split_batches_by_size(batches):
        texts = batch["text"].to_pylist()
        shingle_counts, signatures = compute_min_max_signatures(
            texts, similarity.shingle_words, bands * band_width, similarity.seed
        )
        buckets = (
            (signatures.reshape(len(texts), bands, -1) * multipliers)
            .sum(axis=2)
            .view(np.int64)
        )
        lsh_columns = {
            "weight": [len(text) + _TEXT_OVERHEAD for text in texts],
            "n_shingles": shingle_counts,
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * bands, buckets.ravel()
            ),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": batch["digest"], **lsh_columns}
        )


def _build_candidate_neighbourhoods(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (smallest node, possibly itself) of every bucket it shares."""
    node_buckets = signed.select(F.col("row").alias("node"), "buckets").join(
        nodes, "node", "left_semi"
    )
    entries = node_buckets.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return (
        lookup(entries, buckets.filter("size > 1"), ["bucket"], "inner")
        .select("pivot", "node")
        .distinct()
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), count)


def _build_first_pass_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group nodes by smallest pivot, with one ``tile`` per block. Bridge nodes connect the tiles in a binary tree."""
    assignments = (
        members.filter("node > pivot")
        .groupBy("node", "weight")
        .agg(F.min("pivot").alias("pivot"))
    )
    pivots = members.filter("node = pivot").join(
        assignments.select("pivot").distinct(), "pivot"
    )
    all_assignments = materialize(assignments.unionByName(pivots))
    block_counts = all_assignments.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / similarity.block_bytes).alias("blocks")
    )
    block_id = _block_id("blocks")
    is_bridge = (block_id > 0) & (F.xxhash64("node") % _NODES_PER_BRIDGE == 0)
    tile = F.explode(
        F.when(is_bridge, F.array(block_id, F.floor(block_id / 2))).otherwise(
            F.array(block_id)
        )
    )
    with_block_counts = lookup(all_assignments, block_counts, ["pivot"], "inner")
    return with_block_counts.select(
        "pivot", tile.alias("tile"), "node", F.col("node").alias("component")
    )


def _resolve_remaining_links(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add the edges missing from ``components``. Skewed neighbourhoods run last, once most of their edges are known."""

    def merge_components(
        current_components: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        return connected_components(
            current_components.union(
                _links(
                    _build_second_pass_tiles(candidates, similarity), texts, similarity
                )
            )
        )

    unresolved = _find_unresolved_members(members, components)
    non_core_weights = (
        unresolved.filter("component != pivot")
        .groupBy("pivot")
        .agg(F.sum("weight").alias("weight"))
    )
    skewed_pivots = materialize(
        non_core_weights.filter(
            F.col("weight") > _SKEW_THRESHOLD_BLOCKS * similarity.block_bytes
        )
    )
    components = merge_components(
        components, unresolved.join(skewed_pivots, "pivot", "left_anti")
    )
    if skewed_pivots.isEmpty():
        return components
    skewed_members = _find_unresolved_members(
        unresolved.drop("component").join(skewed_pivots, "pivot", "left_semi"),
        components,
    )
    return merge_components(
        components, _prune_candidates(skewed_members, texts, similarity)
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that contain multiple components, each with its ``component``.

    Neighbourhoods with the same largest component overlap heavily, so they are merged with that component as pivot.
    """
    members = materialize(_with_component(members, components))
    weights = members.groupBy("pivot", "component").agg(F.sum("weight").alias("weight"))
    largest_component = F.max(F.struct("weight", "component")).component.alias("core")
    unresolved_pivots = (
        weights.groupBy("pivot")
        .agg(largest_component, F.count("*").alias("components"))
        .filter("components > 1")
    )
    merged = lookup(members, unresolved_pivots, ["pivot"], "inner").selectExpr(
        "core AS pivot", "node", "component", "weight"
    )
    return materialize(merged.distinct())


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes that cannot match any other component in their neighbourhood. No true match is lost.

    A text's overlap is bounded by the number of its shingles that also occur in other components. That upper bound
    must meet the threshold against the smallest candidate set.
    """
    size = F.col("size")
    max_overlap = F.col("shareable")
    shingle_counts = _count_cross_component_shingles(
        candidates.select("node", "component").distinct(),
        texts,
        similarity.shingle_words,
    )
    eligible = materialize(
        candidates.join(
            shingle_counts.filter(100 * max_overlap >= similarity.min_percent * size),
            "node",
        )
    )
    eligible = lookup(
        eligible,
        eligible.groupBy("pivot").agg(F.min(size).alias("smallest")),
        ["pivot"],
        "inner",
    )
    eligible = eligible.filter(
        100 * max_overlap
        >= similarity.min_percent * (size + F.col("smallest") - max_overlap)
    )
    return materialize(eligible.select(candidates.columns))


def _count_cross_component_shingles(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Count total (``size``) and cross-component (``shareable``) shingles for each ``node`` that shares any."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = list(
                iter_shingle_sets(batch["text"].to_pylist(), shingle_words)
            )
            sizes = list(map(len, shingle_sets))
            list_array = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "component": batch["component"],
                    "size": sizes,
                    "set": list_array,
                }
            )

    node_texts = lookup(texts, _broadcast_if_small(nodes), ["node"], "inner")
    node_shingles = node_texts.mapInArrow(
        hash_shingles, "node long, component long, size long, set array<long>"
    )
    exploded = node_shingles.select(
        "node", "component", "size", F.explode("set").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared = lookup(
        exploded,
        _broadcast_if_small(shingle_flags.filter("several").select("shingle")),
        ["shingle"],
        "inner",
    )
    return shared.groupBy("node", "size").agg(F.count("*").alias("shareable"))


def _build_second_pass_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Create a ``tile`` for each pair of blocks with at least one block outside the largest component (the core)."""
    in_core = F.col("component") == F.col("pivot")
    outer_blocks = F.col("outer")
    total_blocks = F.col("outer") + F.col("inner")
    count_exprs = (
        F.ceil(F.sum(F.when(condition, F.col("weight"))) / similarity.block_bytes)
        for condition in (in_core, ~in_core)
    )
    # Count a pruned core as one empty block, so that a single outer block still gets a tile.
    block_counts = (
        candidates.groupBy("pivot")
        .agg(*count_exprs)
        .toDF("pivot", "inner", "outer")
        .fillna({"inner": 1})
    )
    block_id = F.when(in_core, outer_blocks + _block_id("inner")).otherwise(
        _block_id("outer")
    )
    other_block_id = F.explode(
        F.sequence(F.lit(0), F.when(in_core, outer_blocks).otherwise(total_blocks) - 1)
    )
    replicated = lookup(candidates, block_counts, ["pivot"], "inner").withColumn(
        "partner", other_block_id
    )
    tile = F.least(block_id, "partner") * total_blocks + F.greatest(block_id, "partner")
    return replicated.filter(block_id != F.col("partner")).select(
        "pivot", tile.alias("tile"), "node", "component"
    )


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the components that match within each tile, at most one per component and tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components, first_indices, labels = np.unique(
            tile["component"], return_index=True, return_inverse=True
        )
        merged_labels = merge_similar(
            tile["text"].to_pylist(),
            labels,
            similarity.shingle_words,
            similarity.min_percent,
        )
        _, root_indices, group_ids = np.unique(
            merged_labels[first_indices], return_index=True, return_inverse=True
        )
        return pa.table(
            {"node": components, "component": components[root_indices[group_ids]]}
        )

    tile_texts = lookup(texts, _broadcast_if_small(tiles), ["node"], "inner")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "node long, component long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(rows, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
