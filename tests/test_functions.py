"""Tests for the timestamp, key and money functions."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from ordermart.functions.keys import date_key, surrogate_key
from ordermart.functions.money import line_amount, total_amount
from ordermart.functions.times import parse_timestamp, previous_month, previous_quarter
from ordermart.sources.tables import Partitioning
from tests.support import assert_rows_equal, at, make_df, signed_xxh64

ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?)?"
)
DAYS = st.dates(date(1900, 1, 1), date(2200, 1, 1))


def parse_with_spark(spark, texts):
    return make_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "instant", parse_timestamp("text")
    )


def parse_with_python(text):
    try:
        timestamp = (
            datetime.fromisoformat(text)
            if ISO_TIMESTAMP_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def test_parse_timestamp_accepts_supported_iso_formats(spark):
    expected = {
        "2024-05-06T10:00:00.123456+00:00": at("2024-05-06T10:00:00.123456"),
        "2024-05-06T10:00:00.123456789Z": at("2024-05-06T10:00:00.123456"),
        "2024-05-06 10:00:00.5": at("2024-05-06T10:00:00.5"),
        "2024-01-01T00:30:00+02:00": at("2023-12-31T22:30"),
        "2024-01-01T00:30-0530": at("2024-01-01T06:00"),
        "2024-01-01T00:30Z": at("2024-01-01T00:30"),
        "2024-02-29": at("2024-02-29"),
    }
    assert_rows_equal(parse_with_spark(spark, expected), expected.items())


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "10:00",
        "2024",
        "2024-5-6",
        " 2024-05-06",
        "2024-05-06\n",
        "2023-02-29",
    ]
    texts += [
        "2024-02-30T10:00:00.000000+00:00",
        "2024-05-06T10:00:00.12 UTC+00:00",
        "2024-05-06T10:00:00 CET",
    ]
    assert_rows_equal(parse_with_spark(spark, texts), [(text, None) for text in texts])


def test_parse_timestamp_fast_path_rejects_malformed_input(spark):
    rng, texts = random.Random(0), set()
    for _ in range(5000):
        characters = list("2024-05-06T10:20:30.123456+00:00")
        for position in rng.sample(range(1, 26), rng.randint(1, 3)):
            characters[position] = rng.choice("0139 -+:.TZ")
        texts.add("".join(characters))
    assert_rows_equal(
        parse_with_spark(spark, texts),
        [(text, parse_with_python(text)) for text in texts],
    )


@given(DAYS)
def test_previous_month_returns_last_complete_month(today):
    start, end = previous_month(today)
    assert end == today.replace(day=1)
    assert start == (end - timedelta(days=1)).replace(day=1)


@given(DAYS)
def test_previous_quarter_returns_last_complete_quarter(today):
    start, end = previous_quarter(today)
    assert start.day == end.day == 1 and {start.month, end.month} <= {1, 4, 7, 10}
    assert 90 <= (end - start).days <= 92
    assert 0 <= (today - end).days < 92


def test_surrogate_key_is_seeded_hash_of_exact_id(spark):
    ids = ["C001", "c001", "C001 ", "", "Zo\u00eb"]
    keyed_df = make_df(spark, "id string", [(text,) for text in ids]).withColumn(
        "key", surrogate_key("id")
    )
    assert_rows_equal(keyed_df, [(text, signed_xxh64(text)) for text in ids])


def test_date_and_month_keys_use_utc_date(spark):
    timestamps_df = make_df(
        spark,
        "time timestamp",
        [(at("2024-12-31T23:59:59.999999"),), (at("1970-01-01"),), (None,)],
    )
    keys_df = timestamps_df.select(
        date_key("time").alias("day"),
        Partitioning.by_month("time").value.alias("month"),
    )
    assert_rows_equal(keys_df, [(20241231, 202412), (19700101, 197001), (None, 0)])


def test_amounts_are_exact_and_all_null_total_is_zero(spark):
    rows = [
        ("priced", 3, Decimal("0.10")),
        ("priced", 10**7, Decimal("99999999.99")),
        ("unpriced", 2, None),
    ]
    items_df = make_df(
        spark, "kind string, quantity long, list_price decimal(10,2)", rows
    )
    totals_df = items_df.groupBy("kind").agg(total_amount(line_amount()))
    assert_rows_equal(
        totals_df, [("priced", Decimal("999999999900000.30")), ("unpriced", 0)]
    )
