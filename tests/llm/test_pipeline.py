"""Test the corpus pipeline stages individually and end to end."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_rows_equal, make_df, collect_rows

BENCHMARK_ITEM = prose("benchmark item", 20)


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_output_shards_reflect_every_stage(spark, folder):
    clean_docs = [(n, prose(n, 300), "en", "ab"[n % 2]) for n in range(100)]
    contaminated_doc = (
        100,
        f"{prose('before', 300)} {BENCHMARK_ITEM} {prose('after', 300)}",
        "en",
        "b",
    )
    # A short text, a deliberately corrupted text, an exact duplicate, a near-duplicate and a leaked benchmark item.
    rejected_texts = [
        "too short",
        prose("loud").upper(),
        prose(1, 300),
        prose(3, 300) + " more",
        f"{prose('leak')} {BENCHMARK_ITEM}",
    ]
    docs = make_documents(
        spark,
        [
            *clean_docs,
            contaminated_doc,
            *((n, text, "en", "b") for n, text in enumerate(rejected_texts, 101)),
        ],
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    shards_df = corpus_pipeline.run(spark, folder)

    assert shards_df.columns == [*docs.columns, "shard", "slot"]
    rows = collect_rows(shards_df)
    assert {row[0] for row in rows if row[3] == "b"} == {*range(1, 100, 2), 100}
    assert sum(row[3] == "a" for row in rows) == 34
    decontaminated_text = contaminated_doc[1].replace(BENCHMARK_ITEM[:-1], "")
    assert {row[:5] for row in rows} <= {
        (*doc, len(doc[1]))
        for doc in [*clean_docs, (100, decontaminated_text, "en", "b")]
    }
    assert set(Counter(row[5] for row in rows).values()) <= {
        len(rows) // 8,
        len(rows) // 8 + 1,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_values_and_extra_columns(spark, folder, name, stage):
    docs = make_documents(spark, EDGE_CASE_ROWS, clashing=True)
    result_df = stage(spark, docs, folder)
    if name == "sharding":
        result_df = result_df.drop("shard", "slot")
        docs = docs.drop("shard", "slot")
    assert result_df.dtypes == docs.dtypes
    rows = collect_rows(result_df)
    assert set(rows) <= set(collect_rows(docs))
    # Mixing upsamples the small sources 3x. The row count for the long text's source depends on the sampling order.
    expected_counts = {
        "quality": [7],
        "near_duplicates": [10],
        "decontamination": [12],
        "mixing": [19, 20],
        "sharding": [12],
    }
    assert len(rows) in expected_counts[name]
    assert_rows_equal(stage(spark, make_documents(spark, []), folder), [])


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.deduplicate, corpus_pipeline.mix_sources, corpus_pipeline.shard],
)
def test_stage_is_deterministic_under_task_retries_and_row_reordering(
    spark, folder, stage
):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    docs = make_documents(
        spark, [(n, f"{prose(n % 40)} {n % 3}", "en", "abc"[n % 3]) for n in range(100)]
    ).coalesce(2)
    assert_rows_equal(
        stage(spark, docs.mapInArrow(reorder_and_fail_once, docs.schema), folder),
        collect_rows(stage(spark, docs, folder)),
    )
