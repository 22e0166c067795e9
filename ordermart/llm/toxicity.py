"""Toxicity scoring with a weighted lexicon, after normalizing homoglyphs and leetspeak."""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.batches import split_batches_by_size
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.session import materialize

# Substitutes for each Latin letter: digits and symbols, then lowercase Cyrillic and Greek letters.
# Since 1 and I can be read as either i or l, both letters are normalized to i.
_HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9",
    "h": "нһη",
    "i": "1!lıіι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_DIGITS_AND_SIGNS = re.compile(r"[0-9@$!]+")
_STEM_LETTERS = 5
# Added to every word count so that a single match does not dominate the score of a short text.
_PADDING_WORDS = 50
# Smoothing: pseudo-documents added to each term's counts, split by the overall class ratio.
_PRIOR_DOCUMENTS = 10
# Minimum log-odds shift and likelihood-ratio statistic (G-test) for a term to be selected.
_MIN_WEIGHT, _MIN_EVIDENCE = 1.0, 10.83
_MIN_EXCEPTION_DOCUMENTS = 3
_CALIBRATION_STEP = 1 / 256


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus exception phrases that suppress matches. A trailing ``*`` matches any suffix.

    The score is ``sigmoid(intercept + slope * sqrt(density))``, where density is the matched weight per word.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -3.0
    slope: float = 30.0


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``n_matches``, ``density`` (matched weight per word) and a ``score`` from 0 to 1 for each ``text``.

    If several terms start at the same word, only the highest weight counts. Matches inside an exception phrase are
    ignored.

    Null and empty texts have no matches and get the minimum score; long texts are not truncated. Rows are scored
    independently, without a shuffle, so null ids and duplicates are preserved and empty input gives empty output. Only
    the ``carry`` columns are passed through.
    """
    texts = docs.select(
        pack_columns(carry), text_or_empty().cast("binary").alias("text")
    )
    schema = StructType(
        [
            texts.schema[PASSTHROUGH_COLUMN],
            *StructType.fromDDL("n_matches long, density double"),
        ]
    )
    log_odds = lexicon.intercept + lexicon.slope * F.sqrt("density")
    match_stats = texts.mapInArrow(
        partial(_compute_match_density, lexicon=lexicon), schema
    )
    return unpack_columns(match_stats.withColumn("score", 1 / (1 + F.exp(-log_odds))))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn terms, exceptions and score calibration from documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``max_examples`` labels are sampled by a hash of ``doc_id``. Terms and exceptions are each capped at
    ``max_terms``, with ties broken by text. Terms are words and stems that are significantly overrepresented in toxic
    documents. Exceptions are bigrams that contain a match and occur in clean documents.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. Examples are
    deduplicated, since otherwise every rare word in a heavily duplicated text would look toxic. The lexicon is empty
    unless both classes are present. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    examples = materialize(
        texts.join(F.broadcast(_sample_labels(labels, max_examples)), "doc_id")
        .drop("doc_id")
        .distinct()
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    terms = materialize(
        _count_document_frequencies(
            examples, Lexicon({}), _LexiconMatcher.words_and_stems
        )
    )
    toxic_total, clean_total = terms.agg(F.sum(toxic), F.sum(clean)).first()
    if not (toxic_total and clean_total):
        return Lexicon({})
    toxic_rate = toxic_total / (toxic_total + clean_total)

    def g_test_term(observed: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (class_rate * (toxic + clean)))
        ).otherwise(0)

    weight = F.log(
        (toxic / toxic_rate + _PRIOR_DOCUMENTS)
        / (clean / (1 - toxic_rate) + _PRIOR_DOCUMENTS)
    )
    g_stat = 2 * (g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate))
    toxic_terms = terms.filter(
        (weight >= _MIN_WEIGHT) & (g_stat >= _MIN_EVIDENCE)
    ).orderBy(g_stat.desc(), "term")
    # Down-weight terms that also occur in clean texts.
    lexicon = Lexicon(
        dict(
            toxic_terms.limit(max_terms)
            .select("term", weight * toxic / (toxic + clean))
            .collect()
        )
    )

    phrases = _count_document_frequencies(
        examples, lexicon, _LexiconMatcher.phrases_around_matches
    )
    exceptions = phrases.filter(
        (clean >= _MIN_EXCEPTION_DOCUMENTS) & (weight <= 0)
    ).orderBy(clean.desc(), "term")
    lexicon = replace(
        lexicon,
        exceptions=tuple(row.term for row in exceptions.limit(max_terms).collect()),
    )
    return _calibrate(lexicon, examples)


class _CharFoldingTable(dict):
    """A ``str.translate`` table that lazily computes and caches the normalized form of each character."""

    def __missing__(self, codepoint: int) -> str:
        self[codepoint] = "".join(
            map(self._fold, unicodedata.normalize("NFKD", chr(codepoint)).casefold())
        )
        return self[codepoint]

    @staticmethod
    def _fold(character: str) -> str:
        if unicodedata.category(character) in ("Mn", "Mc", "Cf"):
            return ""
        fallback = character if character.isalnum() else " "
        return next(
            (
                letter
                for letter, homoglyphs in _HOMOGLYPHS.items()
                if character in homoglyphs
            ),
            fallback,
        )


class _LexiconMatcher:
    """An Aho-Corasick lexicon matcher for normalized text, in which every word is surrounded by spaces."""

    def __init__(self, lexicon: Lexicon):
        self._folding = _CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if length := len(self.fold(term).strip()):
                pattern = self.fold(term)[: -1 if term.endswith("*") else None]
                self._automaton.add_word(pattern, (len(pattern) - 2, length, weight))
        self._automaton.make_automaton()

    def fold(self, text: str) -> str:
        return " ".join(
            [
                "",
                *_DIGITS_AND_SIGNS.sub(self._as_letters, text)
                .translate(self._folding)
                .split(),
                "",
            ]
        )

    @staticmethod
    def _as_letters(run: re.Match) -> str:
        """Replace standalone digits and symbols with a space, and strip punctuation at word boundaries."""
        text, chars = run.string, run[0]
        starts_word = not text[run.start() - 1 : run.start()].isalpha()
        ends_word = not text[run.end() : run.end() + 1].isalpha()
        if starts_word and ends_word:
            return " "
        return (
            chars.lstrip("@!")
            if starts_word
            else chars.rstrip("@$!") if ends_word else chars
        )

    def matches(self, normalized: str) -> dict[int, float]:
        """Return the highest matched weight at each start offset, excluding matches inside exception phrases."""
        hits = self._automaton.iter(normalized) if len(self._automaton) else ()
        spans = [
            (end - offset + length, weight is None, end - offset, weight)
            for end, (offset, length, weight) in hits
        ]
        weights, exception_start = {}, len(normalized)
        # Iterate by descending end offset so that each exception is visited before the terms it contains.
        for _, is_exception, start, weight in sorted(spans, reverse=True):
            if is_exception:
                exception_start = min(exception_start, start)
            elif start < exception_start:
                weights[start] = max(weight, weights.get(start, 0.0))
        return weights

    def words_and_stems(self, normalized: str) -> set[str]:
        words = set(normalized.split())
        return words | {
            word[:_STEM_LETTERS] + "*" for word in words if len(word) >= _STEM_LETTERS
        }

    def phrases_around_matches(self, text: str) -> set[str]:
        """Return the bigrams that pair each matched word in normalized ``text`` with an adjacent word."""
        phrases = set()
        for start in self.matches(text):
            end = text.index(" ", start)
            phrases |= {
                text[text.rfind(" ", 0, start - 1) + 1 : end],
                text[start : text.find(" ", end + 1)],
            }
        return {phrase for phrase in phrases if " " in phrase.strip()}


def _compute_match_density(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = _LexiconMatcher(lexicon)
    for batch in split_batches_by_size(batches):
        counts, densities = [], []
        for text in batch["text"].to_pylist():
            normalized = matcher.fold(text.decode(errors="replace"))
            weights = matcher.matches(normalized)
            counts.append(len(weights))
            densities.append(
                sum(weights.values()) / (normalized.count(" ") - 1 + _PADDING_WORDS)
            )
        yield pa.record_batch(
            {
                PASSTHROUGH_COLUMN: batch[PASSTHROUGH_COLUMN],
                "n_matches": counts,
                "density": densities,
            }
        )


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labelled ids. Prefiltering by hash means only about that many rows reach the limit."""
    valid = labels.filter(F.col("toxic").isin(0, 1))
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    sampled = (
        valid.filter(id_hash * valid.count() < size)
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    return sampled.orderBy(id_hash).limit(size)


def _count_document_frequencies(
    examples: DataFrame,
    lexicon: Lexicon,
    get_terms: Callable[[_LexiconMatcher, str], Iterable[str]],
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``term``, pre-aggregating within each batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(lexicon)
        for batch in split_batches_by_size(batches):
            toxic, clean = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True
            ):
                (toxic if is_toxic else clean).update(
                    get_terms(matcher, matcher.fold(text.decode(errors="replace")))
                )
            if terms := list(toxic.keys() | clean.keys()):
                counts = [
                    [doc_counts.get(term, 0) for term in terms]
                    for doc_counts in (toxic, clean)
                ]
                yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])

    batch_counts = examples.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    )
    return batch_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the intercept and slope by logistic regression on binned examples, regularized towards their defaults.

    Density never exceeds the maximum term weight, so the number of bins is bounded.
    """
    bin_value = F.round(F.sqrt("density") / _CALIBRATION_STEP) * _CALIBRATION_STEP
    bins = (
        score_toxicity(examples, lexicon, carry=["toxic"])
        .groupBy(bin_value)
        .agg(F.count("*"), F.count_if("toxic"))
    )
    bin_values, totals, toxic = np.array(sorted(bins.collect())).T
    design = np.column_stack([np.ones(len(bin_values)), bin_values])
    penalty = np.diag([1.0, 0.01])
    prior = coefficients = np.array([lexicon.intercept, lexicon.slope])
    for _ in range(500):
        # Minimize a quadratic upper bound on the log loss (Jaakkola and Jordan, 2000), so updates never overshoot.
        log_odds = np.maximum(np.abs(design @ coefficients), 1e-9)
        hessian = design.T * (totals * np.tanh(log_odds / 2) / (2 * log_odds)) @ design
        coefficients = np.linalg.solve(
            hessian + penalty, design.T @ (toxic - totals / 2) + penalty @ prior
        )
    return replace(
        lexicon,
        intercept=float(coefficients[0]),
        slope=max(float(coefficients[1]), 0.0),
    )
