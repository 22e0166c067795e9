"""Test shard assignment against a reference global sort."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries, sql
from ordermart.llm.sharding import assign_shards, write_shards
from ordermart.llm.shuffling import shuffle_key
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

SOURCES = random.Random(0).choices(
    ["hot", "warm", "cold", "rare", None], [60, 20, 10, 1, 9], k=1003
)


@pytest.fixture
def docs(spark):
    return make_documents(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(SOURCES)]
    )


def expected_shard_slots(num_rows, num_shards):
    counts = Counter(position * num_shards // num_rows for position in range(num_rows))
    return [(shard, slot) for shard, count in counts.items() for slot in range(count)]


@pytest.mark.parametrize("partitions", [1, 8])
def test_shards_are_contiguous_ranges_in_fractional_rank_order(
    docs, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    shuffled_rows = sorted(
        collect_rows(docs.select(shuffle_key(3), "doc_id", "source"))
    )
    sort_keys = []
    for source in set(SOURCES):
        shuffled_ids = [
            doc_id for _, doc_id, doc_source in shuffled_rows if doc_source == source
        ]
        for rank, doc_id in enumerate(
            doc_id for offset in range(7) for doc_id in shuffled_ids[offset::7]
        ):
            sort_keys.append(
                (
                    Fraction(2 * rank + 1, len(shuffled_ids)),
                    source is None,
                    source,
                    doc_id,
                )
            )
    expected = [
        (row[-1], *position)
        for row, position in zip(
            sorted(sort_keys), expected_shard_slots(len(SOURCES), 7), strict=True
        )
    ]
    sharded_df = assign_shards(docs, shards=7, seed=3)
    assert_rows_equal(sharded_df, expected)
    assert not re.search("SinglePartition|Python|Arrow", get_physical_plan(sharded_df))


def test_duplicate_documents_get_different_shards_and_distant_slots(docs):
    positions_by_doc = defaultdict(list)
    for doc_id, shard, slot in collect_rows(
        assign_shards(docs.union(docs).union(docs).filter("source = 'hot'"))
    ):
        positions_by_doc[doc_id].append((shard, slot))
    pairs = [
        pair
        for positions in positions_by_doc.values()
        for pair in combinations(positions, 2)
    ]
    assert len(pairs) == 3 * SOURCES.count("hot")
    assert all(
        left[0] != right[0] and abs(left[1] - right[1]) > 20 for left, right in pairs
    )


def test_written_shards_are_stratified_by_source_and_sorted_by_slot(docs, tmp_path):
    write_shards(
        assign_shards(docs, shards=4, carry=["source"]), str(tmp_path / "shards")
    )
    for shard in range(4):
        columns = pq.read_table(
            sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        ).to_pydict()
        assert columns["slot"] == list(range(len(columns["slot"])))
        assert all(
            abs(columns["source"].count(source) - size / 4) < 2
            for source, size in Counter(SOURCES).items()
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []],
    ids=["odd rows", "fewer rows than shards", "no rows"],
)
def test_assigns_unique_slot_to_every_row(spark, rows):
    sharded_rows = collect_rows(
        assign_shards(
            make_documents(spark, rows, clashing=True), carry=["doc_id", "SHARD"]
        )
    )
    assert Counter(row[0] for row in sharded_rows) == Counter(row[0] for row in rows)
    assert sorted(row[1:] for row in sharded_rows) == expected_shard_slots(len(rows), 8)


def test_query_assigns_every_document_to_one_of_eight_balanced_shards(spark, data_root):
    manifest_df = queries.stratified_shards(spark, str(data_root / "sf0.01"))
    num_rows = assert_matches_sql(
        manifest_df.select("doc_id", "size"), data_root / "sf0.01", sql.STORED_SIZES_SQL
    )
    row_balanced_df = manifest_df.filter(
        (F.col("law") == "rows") & F.col("grown_shard").isNull()
    )
    assert_rows_equal(
        row_balanced_df.select("shard", "slot"), expected_shard_slots(num_rows, 8)
    )
