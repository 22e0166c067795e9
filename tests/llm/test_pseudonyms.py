"""Test that pseudonyms are format-preserving, consistent and reversible with the key. All PII here is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime

import pytest

from ordermart.llm import queries
from ordermart.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)

KEY = b"a made-up key"
PII_SAMPLES = {
    "Sam.Sample7@example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
}


def pseudonymize_texts(spark, texts, key=KEY, reverse=False):
    return [
        text
        for _, text, _ in sorted(
            collect_rows(
                pseudonymize(make_documents(spark, enumerate(texts)), key, reverse)
            )
        )
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(card):
    return (
        sum(
            int(char)
            for n, digit in enumerate(card)
            for char in str(int(digit) * (2 - n % 2))
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_network_is_invertible_permutation(size):
    permuted = [feistel_permute(number, size, KEY) for number in range(size)]
    assert (
        sorted(permuted)
        == [feistel_permute(value, size, KEY, inverse=True) for value in permuted]
        == list(range(size))
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    pseudonyms = pseudonymize_texts(spark, PII_SAMPLES)
    assert (
        list(map(shape, pseudonyms)) == list(map(shape, PII_SAMPLES))
        and not PII_SAMPLES.keys() & pseudonyms
    )
    (
        email,
        iban,
        card,
        spaced_card,
        _,
        phone,
        local_phone,
        _,
        ip,
        iso_date,
        dotted_date,
        slashed_date,
    ) = pseudonyms
    assert email.endswith("@example.com") and ipaddress.ip_address(ip)
    assert int(extract_digits(iban[4:]) + "1314" + iban[2:4]) % 97 == 1
    assert (
        passes_luhn(card)
        and extract_digits(spaced_card) == card
        and extract_digits(phone) == "1" + extract_digits(local_phone)
    )
    assert (
        date.fromisoformat(iso_date).strftime("%d.%m.%Y %m/%d/%Y")
        == f"{dotted_date} {slashed_date}"
    )
    assert not set(pseudonyms) & set(
        pseudonymize_texts(spark, PII_SAMPLES, b"another made-up key")
    )


def test_embedded_value_gets_same_pseudonym_and_correct_span(spark):
    result_df = pseudonymize(
        make_documents(
            spark, enumerate(f"\U0001f600 ({value}), ok" for value in PII_SAMPLES)
        ),
        KEY,
    )
    spans_df = result_df.selectExpr("text", "inline(spans)")
    standalone = zip(pseudonymize_texts(spark, PII_SAMPLES), PII_SAMPLES.values())
    assert_rows_equal(
        spans_df,
        [
            (f"\U0001f600 ({value}), ok", kind, 3, 3 + len(value))
            for value, kind in standalone
        ],
    )


def test_preserves_alternative_date_formats(spark):
    formats = {
        "25/12/2020": "%d/%m/%Y",
        "3/5/1980": "%m/%d/%Y",
        "1980/03/05": "%Y/%m/%d",
        "5.3.1980": "%d.%m.%Y",
    }
    formats |= {
        "5 March 1980": "%d %B %Y",
        "February 29, 1980": "%B %d, %Y",
        "31 May 1980": "%d %b %Y",
    }
    pseudonyms = pseudonymize_texts(spark, formats)
    for (value, date_format), pseudonym in zip(
        formats.items(), pseudonyms, strict=True
    ):
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and datetime.strptime(pseudonym, date_format)
        )
    assert pseudonymize_texts(spark, pseudonyms, reverse=True) == list(formats)


def test_ambiguous_matches_are_pseudonymized_and_reversible(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    texts = [
        f"{year} {card}"
        for year in range(1900, 2000)
        if not passes_luhn(extract_digits(f"{year}{card}")[:16])
    ]
    texts += [
        f"{iban} PAID",
        f"AB12 {card} {card}",
        *(f"{iban} {amount} EUR" for amount in range(100, 400)),
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert not any(card in text or iban in text for text in pseudonymized)
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == texts
    standalone = pseudonymize_texts(spark, [card, iban])
    assert sum(
        any(pseudonym in text for pseudonym in standalone) for text in pseudonymized
    ) > 0.9 * len(texts)


def test_values_that_fail_validation_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "2023-02-29",
        "1066-10-14",
        "256.0.2.17",
    ]
    invalid += [
        "1.2.3.4.5",
        "version 3.14",
        "102-555-0143",
        "@example.com",
        "12345",
        "31 June 2020",
        "13/13/2020",
    ]
    assert pseudonymize_texts(spark, invalid) == invalid


def test_randomly_concatenated_values_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *PII_SAMPLES,
        " ",
        " ",
        " ",
        "\n",
        ".",
        "-",
        "7",
        "12",
        "word",
        "é",
        "2023 ",
        "May ",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)] + [
        f"{LONG_TEXT} 192.0.2.17"
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert pseudonymized[-1] != texts[-1]
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == texts


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_rows_without_pii_pass_through_without_shuffle(spark, rows):
    result_df = pseudonymize(make_documents(spark, rows, clashing=True), KEY)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "text", "size(spans)"),
        [(*row[:2], 0) for row in rows],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_query_pseudonymizes_sample_data_with_configured_key(
    spark, data_root, configure
):
    configure(queries.PSEUDONYM_KEY_CONF, KEY.decode())
    pseudonymized_df = queries.pseudonymized_texts(spark, str(data_root / "sf0.01"))
    texts = dict(
        fetch_sql_rows(data_root / "sf0.01", "SELECT doc_id, text FROM documents")
    )
    for doc_id, text, num_replaced in collect_rows(pseudonymized_df):
        pii_values = re.findall(
            r"\b[a-z]+\.\d+@mail|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+",
            texts[doc_id],
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", texts[doc_id]))
        assert num_replaced >= len(pii_values) and not any(
            value in text for value in pii_values
        )
    assert_rows_equal(
        pseudonymize(pseudonymized_df, KEY, reverse=True).drop("spans"), texts.items()
    )
