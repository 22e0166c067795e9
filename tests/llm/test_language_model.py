"""Tests for the language model: normalized probabilities, exact counts and gains over a unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import language_model, maxent, queries
from ordermart.llm.language_model import score_texts, train_language_model
from tests.llm.support import EDGE_CASE_ROWS, make_documents, lower, extract_words
from tests.support import collect_rows, fetch_sql_rows


def unigram_scores(training_texts, texts):
    """Yield the token count, known-token count and add-one smoothed log10 probability of each text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*extract_words(lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*extract_words(lower(text)), None]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )


def assert_unigram_scores(scored_df, training_texts, texts):
    actual = sorted(collect_rows(scored_df.select("n_tokens", "n_known", "base_score")))
    assert np.array(actual) == pytest.approx(
        np.array(sorted(unigram_scores(training_texts, texts)))
    )


def get_weight_chunk_sizes(model):
    return [
        num_bytes // (4 * (maxent.FANOUT + 1))
        for (num_bytes,) in collect_rows(model.weights.select(F.length("rows")))
    ]


@pytest.mark.parametrize("size", [2, 8, 9, 100])
def test_probabilities_start_at_unigram_distribution_and_stay_normalized(size):
    rng = np.random.default_rng(size)
    counts = rng.zipf(1.5, size) % 1000 + 1
    weights = np.zeros((1024, maxent.FANOUT), np.float32)
    tree = maxent.build_huffman_tree(counts)

    def get_next_symbol_probs():
        return np.exp(
            [
                maxent.log_probabilities(tree, weights, np.array([1, 1, symbol, 0]))[2]
                for symbol in range(size)
            ]
        )

    assert get_next_symbol_probs() == pytest.approx(counts / counts.sum(), rel=1e-4)
    maxent.descend(
        tree,
        weights,
        np.zeros(len(weights), np.float32),
        np.append(rng.integers(size, size=9999), 0),
    )
    assert weights.any() and get_next_symbol_probs().sum() == pytest.approx(1, rel=1e-4)


def test_score_is_independent_of_preceding_document():
    tree = maxent.build_huffman_tree(np.arange(1, 21))
    weights = np.random.default_rng(0).random((256, 8), np.float32)
    without_prefix, with_prefix = (
        maxent.log_probabilities(tree, weights, np.array([*prefix, 5, 6, 0]))
        for prefix in ([], [7, 8, 9, 0])
    )
    assert with_prefix[-3:] == pytest.approx(without_prefix)


def test_distributed_training_learns_skip_gram_dependency(spark):
    rng = random.Random(0)

    def make_text(matching):
        pairs = (
            (n, n if matching else (n + 1) % 10) for n in rng.choices(range(10), k=30)
        )
        return " ".join(
            f"open{n} filler{rng.randrange(500)} close{m}" for n, m in pairs
        )

    training_df = make_documents(
        spark, [(n, make_text(True)) for n in range(1500)]
    ).repartition(4)
    model = train_language_model(training_df, updates=2, tokens_per_task=20_000)
    scored_df = score_texts(
        make_documents(spark, [(0, make_text(True)), (1, make_text(False))]), model
    )
    (matched_gain,), (mismatched_gain,) = collect_rows(
        scored_df.orderBy("doc_id").select(F.col("score") - F.col("base_score"))
    )
    assert matched_gain > 20 and matched_gain > mismatched_gain + 10


def test_learns_rare_context_equally_with_one_or_many_tasks(spark):
    rng = random.Random(0)
    rare_text = " ".join(f"rare{n}" for n in range(50))
    texts = [
        rare_text,
        *(
            " ".join(f"common{rng.randrange(100)}" for _ in range(20))
            for _ in range(80)
        ),
    ]
    training_df = make_documents(spark, enumerate(texts)).repartition(8)

    def compute_gain(tokens_per_task):
        model = train_language_model(
            training_df, updates=1, tokens_per_task=tokens_per_task
        )
        return (
            score_texts(make_documents(spark, [(0, rare_text)]), model)
            .select(F.col("score") - F.col("base_score"))
            .first()[0]
        )

    single_task_gain = compute_gain(10_000)
    assert single_task_gain > 1 and compute_gain(200) == pytest.approx(
        single_task_gain, rel=0.1
    )


def test_weight_table_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_LEAST_HASH_BITS", 8)
    small_model, large_model = (
        train_language_model(make_documents(spark, [(0, "a b " * n)]), updates=1)
        for n in (10_000, 80_000)
    )
    assert (
        sum(get_weight_chunk_sizes(large_model))
        == 8 * sum(get_weight_chunk_sizes(small_model))
        > 0
    )


@pytest.mark.parametrize(
    "tokens_per_task", [5_000_000, 2_000], ids=["a task per piece", "crowded pieces"]
)
def test_large_weight_table_is_trained_and_applied_in_equal_chunks(
    spark, monkeypatch, tokens_per_task
):
    monkeypatch.setattr(language_model, "_PIECE_BITS", 12)
    monkeypatch.setattr(language_model, "_SCORED_PER_TASK", tokens_per_task // 100)
    rng = random.Random(0)
    words = [f"{side}{n}" for n in range(20) for side in ("open", "close")]
    texts = [
        " ".join(f"open{n} close{n}" for n in rng.choices(range(20), k=30))
        for _ in range(400)
    ]
    training_df = make_documents(spark, enumerate(texts)).repartition(4)
    model = train_language_model(
        training_df, hash_bits=14, updates=2, tokens_per_task=tokens_per_task
    )
    assert get_weight_chunk_sizes(model) == [2**12] * 4

    eval_texts = [texts[0], " ".join(rng.choices(words, k=60)), "", texts[0]]
    scored_df = score_texts(
        make_documents(spark, enumerate(eval_texts * 3)).repartition(3), model
    ).orderBy("doc_id")
    gains = [
        gain
        for (gain,) in collect_rows(
            scored_df.select(F.col("score") - F.col("base_score"))
        )
    ]
    assert gains == gains[:4] * 3 and gains[0] == gains[3] > 20 and gains[1] < 0


@pytest.mark.parametrize(
    "training", [EDGE_CASE_ROWS[3:8], []], ids=["odd rows", "no rows"]
)
def test_scores_all_rows_with_exact_counts_including_out_of_vocabulary_tokens(
    spark, training
):
    model = train_language_model(
        make_documents(spark, training, clashing=True),
        vocabulary_size=50,
        hash_bits=10,
        updates=2,
    )
    scored_df = score_texts(make_documents(spark, EDGE_CASE_ROWS, clashing=True), model)
    assert_unigram_scores(
        scored_df, [row[1] for row in training], [row[1] for row in EDGE_CASE_ROWS]
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored_df.select("score"))
    )
    assert score_texts(make_documents(spark, []), model).isEmpty()


def test_scores_query_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    scored_df = queries.language_model_scores(spark, str(data_root / "sf0.01"))
    texts_by_id = dict(
        fetch_sql_rows(data_root / "sf0.01", "SELECT doc_id, text FROM documents")
    )
    training_texts = [
        texts_by_id[doc_id]
        for (doc_id,) in collect_rows(
            scored_df.filter("crc32(string(doc_id)) % 7 <> 2").select("doc_id")
        )
    ]
    assert_unigram_scores(scored_df, training_texts, texts_by_id.values())
    gains = np.array(
        collect_rows(
            scored_df.filter("held_out").select(F.col("score") - F.col("base_score"))
        )
    )
    assert (
        len(gains) == len(texts_by_id) - len(training_texts)
        and np.mean(gains > 0) > 0.8
    )
