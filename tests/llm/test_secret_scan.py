"""Test secret scanning against reference regexes and random tokens. All credentials here are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.secret_scan import find_secrets, randomness_scores
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def known_shapes(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts):
    rows = sorted(collect_rows(find_secrets(make_documents(spark, enumerate(texts)))))
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def random_strings(alphabet, length, count):
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_pattern_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "SeCreT",
        "api_key",
        "apikey",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "AKIA",
        "ABCDEF123456",
        "\n",
    ]
    fragments += ["0123456789abcdef", "short", "\U0001f600", "é"]
    rng = random.Random(0)
    texts = [
        "token: secret: abcdefghij",
        *("".join(rng.choices(fragments, k=300)) for _ in range(200)),
    ]
    findings = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert findings == list(map(known_shapes, texts))
    assert {span[0] for spans in findings for span in spans} == set(PATTERNS)


def test_randomness_scores_are_standard_normal_for_random_tokens(spark):
    tokens_df = make_df(
        spark, "token string", [(token,) for token in random_strings(BASE62, 64, 1500)]
    )
    scores = np.array(
        collect_rows(tokens_df.select(randomness_scores(F.col("token"), F.lit(BASE62))))
    )[:, 0]
    assert scores.mean(axis=0) == pytest.approx([0] * 4, abs=0.1)
    assert scores.std(axis=0) == pytest.approx([1] * 4, abs=0.1)


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", "234567" + string.ascii_uppercase, BASE62, "+/" + BASE62],
)
def test_detects_random_tokens_in_each_encoding(spark, alphabet):
    findings = scan_secret_spans(
        spark, [f"it is {token}." for token in random_strings(alphabet, 32, 200)]
    )
    assert findings.count([("random", 6, 38)]) >= 194


@pytest.mark.parametrize("alphabet", [BASE62, "+/" + BASE62, "-_" + BASE62])
def test_key_in_mixed_alphabet_url_path_yields_one_span(spark, alphabet):
    # The keys are synthetic.
    prefix = "https://host.example/api-v2/"
    findings = scan_secret_spans(
        spark, [f"{prefix}{key}?page=2" for key in random_strings(alphabet, 40, 100)]
    )
    covers_key = [
        [start <= len(prefix) and end == len(prefix) + 40 for _, start, end in spans]
        for spans in findings
    ]
    assert covers_key.count([True]) >= 97


@pytest.mark.parametrize("length", [16, 19])
def test_detects_most_short_keys(spark, length):
    # The keys are synthetic.
    assert (
        scan_secret_spans(spark, random_strings(BASE62, length, 100)).count(
            [("random", 0, length)]
        )
        >= 75
    )


def test_does_not_flag_words_identifiers_or_predictable_sequences(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "getUserAccountBalanceById",
        "usr/local/share/applications",
    ]
    non_secrets += [
        "MAXIMUM_NUMBER_OF_CONNECTIONS",
        "state-of-the-art-language-model",
        "internationalization2024",
    ]
    non_secrets += [
        "responsibilities",
        "getAccountBalance",
        "docs/getting-started-with-spark/configuration_options",
    ]
    non_secrets += [BASE62, "a1" * 15, "x" * 40, "31415926535897932384626433"]
    assert scan_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_many_candidates_reduce_recall_only_for_short_tokens(spark):
    distractors = " getUserAccountBalanceById" * 300
    baseline_hits, short_hits, long_hits = (
        sum(
            map(
                len,
                scan_secret_spans(
                    spark,
                    [token + suffix for token in random_strings(BASE62, length, 20)],
                ),
            )
        )
        for length, suffix in [(20, ""), (20, distractors), (64, distractors)]
    )
    assert short_hits < baseline_hits - 5 and long_hits == 20


def test_random_token_inside_known_pattern_is_reported_once(spark):
    assert scan_secret_spans(spark, [f"token={random_strings(BASE62, 40, 1)[0]}"]) == [
        [("assign", 6, 46)]
    ]


def test_long_text_with_many_secrets_is_fully_scanned(spark):
    text = LONG_TEXT + " é password=hunter2hunter2" * 20_000
    assert scan_secret_spans(spark, [text]) == [known_shapes(text)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_preserves_rows_without_shuffle_or_python_udf(spark, rows):
    result_df = find_secrets(
        make_documents(spark, rows, clashing=True), carry=["doc_id", "spans", "a.b"]
    )
    assert collect_rows(result_df) == [(row[0], "extra", []) for row in rows]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_query_counts_and_hashes_known_pattern_spans(spark, data_root):
    def build_expected_row(doc_id, text):
        spans = known_shapes(text, whole=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([span[0] for span in spans].count(kind) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    docs = fetch_sql_rows(data_root / "sf0.01", "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.secret_scan(spark, str(data_root / "sf0.01")),
        [build_expected_row(*doc) for doc in docs],
    )


def test_query_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # The credentials are synthetic.
    texts = [
        "\U0001f600 Token = 'AKIA0123456789AB' password: short",
        "secret=" + "0f" * 16,
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = [
        (0, 1, 1, 0, "assign:2:27,access:11:27"),
        (1, 1, 0, 1, "assign:0:39,hex:7:39"),
        (2, 0, 0, 0, ""),
    ]
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in findings
    ]
    assert_rows_equal(queries.secret_scan(spark, str(tmp_path)), expected)
