"""Synthetic documents for testing the corpus operators."""

import random
import re
from functools import cache

from pyspark.sql import functions as F

from tests.support import make_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = """carried document size offset total slice stratum draw position positions weight schedule target taken
    SHARD slot spans n_words n_hit clean_text item_ids contaminated kept point group own distance digest row node key
    copy component score density rare n_tokens held_out toxic host a.b x`y""".split()


@cache
def _vocabulary():
    rng = random.Random(0)
    return [
        "".join(rng.choices("abcdefghkmnoprstuvw", k=rng.randint(2, 8)))
        for _ in range(5000)
    ]


def prose(seed, words=100):
    """Generate sentences of random synthetic words, with little overlap between seeds."""
    sampled_words = random.Random(seed).choices(_vocabulary(), k=words)
    return "\n".join(
        " ".join(sampled_words[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


LONG_TEXT = prose("long", 200_000)
# Covers nulls in every column; empty, blank and very long texts; and duplicate rows, ids and texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "b"),
    (None, prose("no id"), "en", "a"),
    (None, None, None, None),
    (4, prose("no source"), None, None),
    (5, LONG_TEXT, "en", "b"),
    (6, prose("repeated"), "en", "a"),
    (6, prose("repeated"), "en", "a"),
    (6, prose("same id"), "en", "a"),
    (7, prose("repeated"), "en", "b"),
    (8, "ÄÖ İ \U0001f600\x00 One", "de", "\U0001f600"),
]


def make_documents(spark, rows, clashing=False):
    """Build a documents DataFrame from tuples of id and text, with optional language and source."""
    padded_rows = [(*row, "en", "a")[:4] for row in rows]
    docs_df = make_df(
        spark, COLUMNS, [(*row, row[1] and len(row[1]) or None) for row in padded_rows]
    )
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
