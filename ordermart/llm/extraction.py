"""Extract the main text of web pages, using n-grams repeated within a host to detect and remove boilerplate."""

import json
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm import runs
from ordermart.llm.batches import split_batches_by_size, lengths_to_offsets, split_words
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.llm.markup import UNMARKED, make_cached_element_resolver, text_blocks
from ordermart.operators.joins import lookup
from ordermart.session import materialize

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*(?:[^/?#@]*@)?([^/?#:]*)"
# Boilerplate thresholds as (minimum pages, minimum share), outside and inside the marked-up article. They are
# stricter inside, because articles also quote and copy each other.
_EVIDENCE_OUTSIDE = (2, 0.5)
_EVIDENCE_INSIDE = (8, 0.9)
# A block's reach is the largest k such that most of its tokens are covered by n-grams found on at least k pages.
_PAGE_METRICS_SCHEMA = "host string, page binary, blocks array<struct<marked boolean, slot long, size long, reach long>>"


def extract_main_text(
    pages_df: DataFrame, ngram_size: int = 8, group_bytes: int = 2 * 2**20
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html``, and the number of ``repeated_words`` removed.

    Each host's token streams are concatenated and suffix-sorted to count the distinct pages containing each n-gram
    of ``ngram_size`` tokens. A text block is boilerplate if it is covered by n-grams found on most pages, or if its
    slot in the host's layout mostly contains repeated n-grams, as with rotating ads. Markup heuristics handle what
    repetition cannot: blocks marked as menus, comments and similar are also removed, as is all text outside a
    marked article. The remaining blocks are joined with single spaces.

    Hosts with more than ``group_bytes`` of HTML are suffix-sorted in groups of that size. N-gram and slot counts are
    aggregated over the whole host before classification, so results do not depend on how the host is partitioned.

    Null or empty HTML produces an empty string, and malformed HTML is parsed leniently. Pages without a host are
    treated as one host. Duplicate pages are counted once, so they keep their text. All rows are returned, including
    those with a null ID. Empty input produces an empty result. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    html_df = pages_df.select(
        pack_columns(["page_id", "url"]),
        host,
        text_or_empty("html").cast("binary").alias("text"),
    )
    boilerplate_df = _find_boilerplate_blocks(
        materialize(
            _compute_page_metrics(
                html_df.drop(PASSTHROUGH_COLUMN), ngram_size, group_bytes
            )
        )
    )
    # Parse the pages again to avoid materializing a copy of all the text.
    annotated_df = lookup(
        _parse_pages(html_df), materialize(boilerplate_df), ["page"]
    ).select(PASSTHROUGH_COLUMN, "text", "boilerplate")
    output_schema = html_df.select(
        PASSTHROUGH_COLUMN,
        F.lit("").alias("text"),
        F.lit(0).cast("long").alias("repeated_words"),
    ).schema
    return unpack_columns(annotated_df.mapInArrow(_extract_text_batches, output_schema))


def _parse_pages(html_df: DataFrame, copies: bool = True) -> DataFrame:
    """Replace the HTML in ``text`` with compressed text blocks and add ``page``, a hash of the host and blocks.

    This halves the shuffle size. If ``copies`` is false, each task deduplicates its pages, keeping the first, so that
    heavily duplicated pages cannot skew a group.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        resolve_element = make_cached_element_resolver()
        encode = json.JSONEncoder(ensure_ascii=False).encode
        for batch in split_batches_by_size(batches):
            row_indices = []
            compressed_pages = []
            digests = []
            for row_idx, (host, html) in enumerate(
                zip(batch["host"].to_pylist(), batch["text"].to_pylist(), strict=True)
            ):
                blocks_json = encode(
                    text_blocks(html.decode(errors="replace"), resolve_element)
                ).encode()
                digest = xxhash.xxh3_128_digest(f"{host}/".encode() + blocks_json)
                if digest in seen:
                    continue
                if not copies:
                    seen.add(digest)
                row_indices.append(row_idx)
                compressed_pages.append(zlib.compress(blocks_json, 1))
                digests.append(digest)
            if row_indices:
                metadata = batch.drop_columns("text").take(row_indices)
                yield metadata.append_column(
                    "text", pa.array(compressed_pages)
                ).append_column("page", pa.array(digests))

    return html_df.mapInArrow(
        parse_batches,
        html_df.drop("text")
        .withColumns({"text": F.lit(b""), "page": F.lit(b"")})
        .schema,
    )


def _compute_page_metrics(
    html_df: DataFrame, ngram_size: int, group_bytes: int
) -> DataFrame:
    """Compute block metrics for each distinct page, with reach measured across the whole host."""
    group_counts_df = html_df.groupBy("host").agg(
        F.ceil(F.sum(F.length("text") + 100) / group_bytes).alias("groups")
    )
    with_counts_df = lookup(
        html_df, materialize(group_counts_df.where("groups > 1")), ["host"]
    ).fillna(1, ["groups"])
    # Duplicate pages hash to the same group, so no page is double-counted.
    bucketed_df = _parse_pages(with_counts_df, copies=False).withColumn(
        "group", F.pmod(F.xxhash64("page"), F.col("groups"))
    )
    schema = from_arrow_schema(runs.HASH_COUNTS_SCHEMA)

    def collect_prefixes(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        if group["groups"][0].as_py() == 1:
            return runs.HASH_COUNTS_SCHEMA.empty_table()
        return runs.collect_hash_prefixes(
            key, _PageGroup(group, ngram_size).tokens, ngram_size
        )

    def count_shared_ngrams(
        key: tuple[pa.Scalar, ...], group: pa.Table, prefixes: pa.Table
    ) -> pa.Table:
        return (
            runs.tally(key, _PageGroup(group, ngram_size).runs, prefixes)
            if len(prefixes)
            else runs.HASH_COUNTS_SCHEMA.empty_table()
        )

    def compute_group_metrics(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        return _PageGroup(group, ngram_size).measure(host_counts)

    def aggregate_counts(counts_df: DataFrame) -> GroupedData:
        return (
            counts_df.groupBy("host", "part")
            .applyInArrow(runs.add_up, schema)
            .groupBy(*runs.GROUP_KEYS)
        )

    page_groups = bucketed_df.groupBy(*runs.GROUP_KEYS)
    shared_prefixes = aggregate_counts(
        page_groups.applyInArrow(collect_prefixes, schema)
    )
    host_counts = aggregate_counts(
        page_groups.cogroup(shared_prefixes).applyInArrow(count_shared_ngrams, schema)
    )
    return page_groups.cogroup(host_counts).applyInArrow(
        compute_group_metrics, _PAGE_METRICS_SCHEMA
    )


class _PageGroup:
    """The deduplicated pages of one group, with their ``tokens`` and n-grams (``runs``)."""

    def __init__(self, group: pa.Table, ngram_size: int):
        pages_by_digest = dict(
            zip(group["page"].to_pylist(), group["text"].to_pylist(), strict=True)
        )
        pages = [
            json.loads(zlib.decompress(compressed))
            for compressed in pages_by_digest.values()
        ]
        self._host = group["host"][0]
        self._digests = list(pages_by_digest)
        self._lengths = list(map(len, pages))
        self._blocks = [block for blocks in pages for block in blocks]
        # Include each block's slot as a token, so that a menu of single words is long enough to form an n-gram.
        self.tokens, self._bounds = split_words(
            [f"{slot} {text}".encode() for _, slot, text in self._blocks]
        )
        self._min_run = ngram_size

    @cached_property
    def runs(self) -> runs.Runs:
        token_to_page = np.repeat(
            np.repeat(np.arange(len(self._lengths)), self._lengths),
            np.diff(self._bounds),
        )
        return runs.find_ngrams(self.tokens, token_to_page, self._min_run)

    def measure(self, host_counts: pa.Table) -> pa.Table:
        """Compute ``_PAGE_METRICS_SCHEMA`` rows, using ``host_counts`` for n-grams shared with other groups."""
        block_sizes = np.diff(self._bounds)
        page_counts = np.zeros(self._bounds[-1], np.int64)
        page_counts[self.runs.starts] = runs.count_host_pages(self.runs, host_counts)
        # Assign each token the highest page count of any n-gram covering it. Reach is the lower median per block.
        for _ in range(self._min_run - 1):
            page_counts[1:] = np.maximum(page_counts[1:], page_counts[:-1])
        stride = page_counts.max(initial=0) + 1
        sorted_keys = np.sort(
            np.repeat(np.arange(len(block_sizes)) * stride, block_sizes) + page_counts
        )
        fields = {
            "marked": pa.array(
                [zone > UNMARKED for zone, _, _ in self._blocks], pa.bool_()
            ),
            "slot": pa.array([slot for _, slot, _ in self._blocks], pa.int64()),
            "size": block_sizes,
            "reach": sorted_keys[self._bounds[:-1] + (block_sizes - 1) // 2] % stride,
        }
        blocks = pa.ListArray.from_arrays(
            lengths_to_offsets(self._lengths), pa.record_batch(fields).to_struct_array()
        )
        return pa.table(
            {
                "host": pa.repeat(self._host, len(blocks)),
                "page": self._digests,
                "blocks": blocks,
            }
        )


def _find_boilerplate_blocks(metrics_df: DataFrame) -> DataFrame:
    """Return the indices of blocks classified as boilerplate by repetition, for each ``page`` that has any."""
    blocks_df = metrics_df.select("host", "page", F.posexplode("blocks")).select(
        "host", "page", "pos", "col.*"
    )
    is_article = F.col("marked")
    is_repeated = F.col("reach") >= 2

    def sum_size_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")).otherwise(0))

    def meets_thresholds(min_pages: int, min_share: float) -> Column:
        is_candidate = is_repeated | (F.col("slot") != F.col("article_slot"))
        is_rotating_content = (
            is_candidate
            & (F.col("slot_share") > min_share)
            & (F.col("slot_pages") >= min_pages)
        )
        return is_rotating_content | (
            F.col("reach")
            >= F.greatest(F.lit(min_pages), min_share * F.col("host_pages"))
        )

    slot_stats_df = blocks_df.groupBy("host", "slot").agg(
        (sum_size_if(is_repeated) / F.sum("size")).alias("slot_share"),
        F.count_distinct("page").alias("slot_pages"),
        sum_size_if(~is_repeated).alias("unique"),
    )
    slot_stats_df = materialize(slot_stats_df)
    # Treat the slot with the most unique text as the article slot. In other slots, even unique text may be an ad.
    host_stats_df = slot_stats_df.groupBy("host").agg(
        F.min_by("slot", F.struct(-F.col("unique"), "slot")).alias("article_slot")
    )
    host_stats_df = materialize(
        host_stats_df.join(
            metrics_df.groupBy("host").agg(F.count("*").alias("host_pages")), "host"
        )
    )
    enriched_df = lookup(
        lookup(blocks_df, slot_stats_df, ["host", "slot"]), host_stats_df, ["host"]
    )
    is_template = F.when(is_article, meets_thresholds(*_EVIDENCE_INSIDE)).otherwise(
        meets_thresholds(*_EVIDENCE_OUTSIDE)
    )

    # If at least half of a host's article text is flagged, its pages are versions of one article, so keep that text.
    version_flags_df = enriched_df.groupBy("host").agg(
        (2 * sum_size_if(is_article & is_template) >= sum_size_if(is_article)).alias(
            "versions"
        )
    )
    boilerplate_df = lookup(
        enriched_df.where(is_template), materialize(version_flags_df), ["host"]
    ).where(~(is_article & F.col("versions")))
    return boilerplate_df.groupBy("page").agg(
        F.collect_list("pos").alias("boilerplate")
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        texts, repeated_words = [], []
        for compressed, indices in zip(
            batch["text"].to_pylist(), batch["boilerplate"].to_pylist(), strict=True
        ):
            blocks, boilerplate_indices = json.loads(zlib.decompress(compressed)), set(
                indices or ()
            )
            best_zone = max([UNMARKED, *(zone for zone, _, _ in blocks)])
            content_blocks = (
                block for i, block in enumerate(blocks) if i not in boilerplate_indices
            )
            texts.append(
                " ".join(text for zone, _, text in content_blocks if zone == best_zone)
            )
            repeated_words.append(
                sum(blocks[i][2].count(" ") + 1 for i in boilerplate_indices)
            )
        yield pa.record_batch(
            {
                PASSTHROUGH_COLUMN: batch[PASSTHROUGH_COLUMN],
                "text": texts,
                "repeated_words": repeated_words,
            }
        )
