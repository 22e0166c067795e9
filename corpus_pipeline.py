"""Corpus pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the corpus folder. Documents have nullable
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` columns. Additional columns pass through unchanged,
regardless of name. Every stage processes long texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.corpus import read_table
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.mixing import (
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from ordermart.llm.near_duplicates import drop_near_duplicates
from ordermart.llm.quality import evaluate_quality
from ordermart.llm.sharding import assign_shards
from ordermart.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with null, empty, short, repetitive or outlier text. Duplicate rows get the same result."""
    return (
        evaluate_quality(_pack_document(docs), carry=["document"])
        .filter("kept")
        .select("document.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates (by five-word shingles), keeping the smallest id in each cluster.

    Texts with no words are never considered near-duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with only minor overlap.

    All other documents, including null or empty texts and duplicate rows, pass through unchanged.
    """
    packed_docs = _pack_document(docs).withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    checked = find_contamination(
        packed_docs, read_table(spark, folder, "benchmark"), carry=["document"]
    )
    n_chars = F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(
        F.col("document.n_chars")
    )
    cleaned = (
        F.col("document")
        .withField("text", F.col("clean_text"))
        .withField("n_chars", n_chars)
    )
    return (
        checked.filter(~F.col("contaminated"))
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return the curriculum in training order, with each document sampled zero to three times.

    Sources are assigned weights 1, 2 and 3 round-robin, with the null source last. Texts with no words are never
    sampled, and duplicate rows count as separate documents.
    """
    plan = plan_curriculum(
        _pack_document(docs),
        assign_schedules_round_robin(docs),
        carry=["doc_id", "document"],
    )
    return expand_to_training_order(plan).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every row a ``shard`` (one of eight) and a ``slot``, overwriting existing columns with those names.

    Each shard reflects the overall mixture. To train in curriculum order, read the previous stage's output.
    """
    sharded = assign_shards(
        _pack_document(docs.drop("shard", "slot")), shards=8, carry=["document"]
    )
    return sharded.select("document.*", "shard", "slot")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs


def _pack_document(docs: DataFrame) -> DataFrame:
    """Select the operators' inputs and pack the row into a ``document`` struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
