"""Queries that run each operator on a full table in a corpus folder and return results that are easy to compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import text_or_empty
from ordermart.llm.corpus import read_table
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.extraction import extract_main_text
from ordermart.llm.language_model import score_texts, train_language_model
from ordermart.llm.mixing import plan_curriculum, assign_schedules_round_robin
from ordermart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from ordermart.llm.pseudonyms import pseudonymize
from ordermart.llm.quality import evaluate_quality
from ordermart.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from ordermart.llm.sharding import assign_shards
from ordermart.llm.toxicity import learn_lexicon, score_toxicity

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.ordermart.pseudonym.secret"
_DEMO_KEY = "a public key for trials"


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of their spans, and all spans as ``kind:start:end``.

    Spans of known patterns cover the whole match, so an assignment's span starts at its keyword.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = find_secrets(read_table(spark, folder, "documents"), whole_matches=True)
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind != RANDOM_KIND)), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document curriculum plan, sorted by first position, with round-robin source weights of 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs))
    with_first_position = plan.withColumn("first_position", F.get("positions", 0)).drop(
        "positions"
    )
    return with_first_position.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched items, and a contamination flag."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, ``kept`` flag and Mahalanobis distance within its language and source."""
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated.select("doc_id", *statistics, "base_failed", "kept", "distance")


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of eight shards with equal row counts: each document's byte size, checksum, shard and slot."""
    content = text_or_empty().cast("binary")
    metadata_columns = {
        "size": F.length(content).cast("long") + 1,
        "text_crc32": F.crc32(content),
    }
    docs = read_table(spark, folder, "documents").withColumns(metadata_columns)
    sharded = assign_shards(docs, shards=8, carry=["doc_id", *metadata_columns])
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", *metadata_columns, strategy, "shard", "slot", grown_shard
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length, and the words removed as host-level boilerplate."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_words",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one seventh of the documents held out."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, folds=7)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    scored = score_texts(docs, model, carry=["doc_id", "held_out"])
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, using a lexicon trained with one fifth of the labels held out."""
    held_out = _in_fold(0, folds=5)
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and its ``kept`` flag."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    ).drop("digest")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced.

    The key is read from ``PSEUDONYM_KEY_CONF`` in the session config. If it is unset, a publicly known demo key is
    used, so anyone can reverse the pseudonymization.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY).encode()
    pseudonymized = pseudonymize(read_table(spark, folder, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether a row is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
