"""Test text metrics against a pure-Python reference and robust estimates against known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import queries, robust
from ordermart.llm.quality import evaluate_quality
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose, extract_words
from tests.support import assert_rows_equal, make_df, collect_rows, fetch_sql_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text, *_):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(extract_words(text, "[#*$%&|<>]")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng, chars = random.Random(0), [
        "a",
        "b",
        "A",
        "#",
        "\U0001f600",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    docs = [
        (doc_id, "".join(rng.choices(chars, k=doc_id * 2))) for doc_id in range(300)
    ] + [(-1, "a a a a")]
    assert_rows_equal(
        evaluate_quality(make_documents(spark, docs)).select(BASE_COLUMNS),
        [compute_expected_metrics(*doc) for doc in docs],
    )


def test_covariance_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 90, 0], [90, 100, 0], [0, 0, 25]])
    inliers = rng.multivariate_normal([5, -5, 0], covariance, 3000)
    # Multivariate outliers: each coordinate is within its normal range, but the combination is anomalous.
    outliers = rng.normal([20, -20, 0], 1, (1000, 3))
    groups = {
        "clean": inliers,
        "mixed": np.vstack([inliers, outliers]),
        "constant": np.ones((50, 3)),
    }
    rows = [
        (name, point)
        for name, points in groups.items()
        for point in (np.rint(points * 16) / 16).tolist()
    ]
    fitted_df = robust.fit_robust_covariance(
        make_df(spark, "group string, point array<double>", rows), 3, support=0.6
    )
    estimates = {
        name: (np.array(center), np.array(precision))
        for name, _, center, precision in collect_rows(fitted_df)
    }

    assert np.linalg.inv(estimates["clean"][1]) == pytest.approx(covariance, abs=12)
    assert estimates["constant"][1] == pytest.approx(np.eye(3))
    center, precision = estimates["mixed"]
    is_outlier = [
        (((p - center) @ precision) * (p - center)).sum(axis=1) > 16.3
        for p in (inliers, outliers)
    ]
    assert is_outlier[0].mean() < 0.005 and is_outlier[1].all()


def test_scores_against_source_baseline_with_language_fallback(spark):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    inliers = [(prose(n), "en", "books") for n in range(150)] + [
        (make_table_text(n), "en", "tables") for n in range(40)
    ]
    inliers += [(prose("a"), "en", "small"), (prose("b"), "rare language", "books")]
    # These texts are deliberately corrupted.
    outliers = [
        (make_table_text("c"), "en", "books"),
        (prose("d").upper(), "en", "books"),
        (make_table_text("e"), "en", "small"),
    ]
    outliers += [
        (prose("f"), "en", "tables"),
        *[(make_table_text("flood"), "en", "books")] * 300,
    ]
    outliers += [(make_table_text("b"), "rare language", "books")]
    quality_df = evaluate_quality(
        make_documents(
            spark, [(doc_id, *doc) for doc_id, doc in enumerate(outliers + inliers)]
        )
    )
    assert_rows_equal(
        quality_df.filter("NOT kept").select("doc_id", "base_failed"),
        [(n, False) for n in range(len(outliers))],
    )


@pytest.mark.parametrize(
    "others", [100, 20], ids=["a large language", "only small languages"]
)
def test_rare_language_falls_back_to_corpus_baseline(spark, others):
    # The first text is deliberately corrupted.
    rows = [
        (0, prose(0).upper().replace(" ", " #| "), "enn", "a"),
        (1, prose(1), None, "a"),
    ]
    quality_df = evaluate_quality(
        make_documents(spark, rows + [(n + 2, prose(n + 2)) for n in range(others)])
    )
    assert_rows_equal(
        quality_df.filter("NOT kept").select("doc_id", "base_failed"), [(0, False)]
    )
    assert quality_df.filter("distance IS NULL").isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_evaluates_every_input_row(spark, rows):
    quality_df = evaluate_quality(
        make_documents(spark, rows, clashing=True), min_group=1
    ).select(*BASE_COLUMNS, "kept")
    assert_rows_equal(
        quality_df,
        [
            (*metrics, not metrics[-1])
            for metrics in (compute_expected_metrics(*row) for row in rows)
        ],
    )


def test_query_agrees_with_held_out_quality_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    quality_df = queries.quality_outliers(spark, str(data_dir))
    assert_rows_equal(
        quality_df.select(BASE_COLUMNS),
        [
            compute_expected_metrics(*doc)
            for doc in fetch_sql_rows(data_dir, "FROM documents")
        ],
    )
    predictions = dict(
        collect_rows(quality_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = fetch_sql_rows(data_dir, "SELECT doc_id, quality FROM labels")
    for label, min_recall in [(1, 0.99), (0, 0.9)]:
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id, quality in labels
                    if doc_id in predictions and quality == label
                ]
            )
            >= min_recall
        )
