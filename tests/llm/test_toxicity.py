"""Test toxicity lexicon matching and learning. The insults and their obfuscated variants are synthetic test data."""

import random

import numpy as np
import pytest

from ordermart.llm import queries
from ordermart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)

LEXICON = Lexicon(
    {"idiot*": 4, "idiot": 5, "loser": 3, "trash": 2, "shut up": 1},
    ["trash can*", "the trash"],
)


def make_labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


def measure(spark, texts, column, lexicon=LEXICON):
    scored_df = score_toxicity(make_documents(spark, enumerate(texts)), lexicon)
    return [
        value for (value,) in collect_rows(scored_df.orderBy("doc_id").select(column))
    ]


def test_matches_obfuscated_terms_only_on_word_boundaries(spark):
    obfuscated = [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "ïdíot",
        "id\u200biot",
        "@idiot",
    ]
    obfuscated += ["idiots", "l0$3r", "1oser", "tr@sh$$$", "Shut,\n up"]
    benign = ["closer", "losers", "10537", "shut the door up", "trashy"]
    assert measure(spark, obfuscated + benign, "n_matches") == [1] * len(obfuscated) + [
        0
    ] * len(benign)


def test_exception_phrase_suppresses_only_matches_within_its_span(spark):
    texts = [
        "a trash can",
        "tr4sh cans",
        "take out the trash",
        "the trash, you trash",
        "trash idiot can",
    ]
    assert measure(spark, texts, "n_matches") == [0, 0, 0, 1, 2]


def test_density_uses_max_weight_per_word_and_normalizes_by_length(spark):
    texts = ["idiot", "idiots loser", "idiot " + prose(0, 949)]
    assert measure(spark, texts, "density") == pytest.approx([5 / 51, 7 / 52, 5 / 1000])
    short_score, _, long_score = measure(spark, texts, "score")
    assert 0 < long_score < 0.5 < short_score < 1


def test_learns_terms_and_exceptions_from_labels(spark):
    rng = random.Random(0)
    toxic = [
        f"{prose(n, 40)} zounds {prose(-n, 9)} {rng.choice(['quizzy', 'quizzes'])}"
        for n in range(1, 61)
    ]
    clean = [prose(n, 50) + " zounds system" * (n % 40 == 0) for n in range(100, 500)]
    labels_df = make_labels(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )
    lexicon = learn_lexicon(make_documents(spark, enumerate(toxic + clean)), labels_df)
    assert {"zounds", "quizz*"} <= lexicon.weights.keys() and lexicon.exceptions == (
        "zounds system",
    )
    unseen = [
        f"z0unds quizzing {prose('a', 30)}",
        f"zounds system {prose('b', 30)}",
        prose("c"),
        "",
    ]
    assert [score >= 0.5 for score in measure(spark, unseen, "score", lexicon)] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "labels",
    [[(1, 1), (1, 0), (4, 0), (6, 1), (None, 1), (7, None)], []],
    ids=["odd", "none"],
)
def test_lexicon_learned_from_too_few_labels_flags_no_documents(spark, labels):
    docs = make_documents(spark, EDGE_CASE_ROWS, clashing=True)
    scored_df = score_toxicity(docs, learn_lexicon(docs, make_labels(spark, labels)))
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score BETWEEN 0 AND 0.49"),
        [(row[0], True) for row in EDGE_CASE_ROWS],
    )


def test_handles_long_null_and_empty_input_without_shuffle(spark):
    assert measure(spark, [f"{LONG_TEXT} idiot", None], "n_matches") == [1, 0]
    assert measure(spark, [], "score") == []
    assert "Exchange" not in get_physical_plan(
        score_toxicity(make_documents(spark, EDGE_CASE_ROWS), LEXICON)
    )


def test_query_detects_held_out_toxic_documents(spark, data_root):
    scored_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    predictions = dict(
        collect_rows(scored_df.filter("held_out").select("doc_id", "predicted"))
    )
    labels = fetch_sql_rows(data_root / "sf0.1", "SELECT doc_id, toxic FROM labels")
    for label, min_recall in [(1, 0.9), (0, 0.99)]:
        is_correct = [
            predictions[doc_id] == label
            for doc_id, toxic in labels
            if doc_id in predictions and toxic == label
        ]
        assert np.mean(is_correct) >= min_recall
