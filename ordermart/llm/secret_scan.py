"""Detect credentials in text using known patterns and statistical randomness tests."""

import math
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
)

# Secret kind -> (regex, capture group holding the secret, minimum secret length). The group must end the match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# (token regex, alphabet) for each encoding, narrowest first. A single-case token with no digits is probably a word,
# so it is tested against the mixed-case alphabet.
_ENCODINGS = (
    (r"^(?=.*\d)[0-9a-f]+$", string.digits + "abcdef"),
    (r"^(?=.*\d)[0-9A-F]+$", string.digits + "ABCDEF"),
    (r"^(?=.*\d)[2-7A-Z]+$", "234567" + string.ascii_uppercase),
    (r"^(?=.*\d)[0-9A-Z]+$", string.digits + string.ascii_uppercase),
    (r"^(?=.*\d)[0-9a-z]+$", string.digits + string.ascii_lowercase),
    (r"^[0-9A-Za-z]+$", _BASE62),
    (r"^[0-9A-Za-z+/]+$", "+/" + _BASE62),
    (r"^[0-9A-Za-z_-]+$", "-_" + _BASE62),
)
# A token mixing standard (+/) and URL-safe (_-) base64 symbols fits no encoding. It is split on each set and on both.
_MIXED_BASE64_PATTERN = r"^(?=.*[+/])(?=.*[_-])"
_SUBTOKEN_CHAR_CLASSES = ("[A-Za-z0-9_-]", "[A-Za-z0-9+/]", "[A-Za-z0-9]")
# Character class frequencies identify natural language even in tokens too short for reliable per-symbol counts.
_SYMBOL_CLASSES = ("[^A-Za-z]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]")
# Most words, names and paths have a combined z-score of at least this value times sqrt(length).
_NATURAL_TEXT_EFFECT_SIZE = 0.85
# A token is considered non-random if its absolute z-score reaches this threshold in any single test.
_FAILING_SCORE = 4.0
# Variance of the sum of the four z-scores on random tokens. The runs and serial correlation scores covary the most.
_COMBINED_VARIANCE = 6.5


def find_secrets(
    docs: DataFrame,
    min_length: int = 16,
    false_discovery_rate: float = 0.01,
    carry: Sequence[str] = ("doc_id",),
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``spans`` for every ``text``: each secret's ``kind``, ``start`` and exclusive ``end`` in code points.

    All matches of ``SECRET_PATTERNS`` are reported. Any other non-numeric token of at least ``min_length`` characters
    is tested for randomness in the narrowest encoding that fits it, using chi-squared tests on symbols and character
    classes, a runs test on the two halves of the alphabet, and a serial correlation test. Its p-value is the
    probability that natural text of the same length looks as random, and the Benjamini-Hochberg procedure selects
    each document's ``random`` tokens. A token that fits no encoding, such as a URL path, is split into subtokens that
    do. Overlapping random subtokens are merged into one span, which may include a short segment next to the key.

    For an assignment, the span covers only the value, which is the part to redact. With ``whole_matches`` it starts
    at the keyword instead.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Null and empty texts have no spans, and long texts are
    not truncated. Rows are scanned independently without a shuffle, so null ids and duplicate rows are preserved and
    empty input gives empty output. Only the ``carry`` columns are passed through.
    """
    text = F.col("text")
    regex_hits = F.concat(
        *(
            _find_matches(text, kind, *rule, whole=whole_matches)
            for kind, rule in SECRET_PATTERNS.items()
        )
    )
    random_hits = _apply_benjamini_hochberg(
        _with_p_values(_find_candidate_tokens(text, min_length)), false_discovery_rate
    )
    matches = F.concat(regex_hits, let(random_hits, _merge_overlapping_matches))
    texts = docs.select(pack_columns(carry), text_or_empty().alias("text"))
    return unpack_columns(
        texts.select(
            PASSTHROUGH_COLUMN,
            let(F.sort_array(matches), _matches_to_spans).alias("spans"),
        )
    )


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    min_length: int,
    whole: bool = False,
) -> Column:
    """Find the leftmost non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.

    Each result covers that group, or the full match if ``whole`` is set. Offsets are computed from the cumulative
    lengths of the matches and the gaps between them.
    """

    def build_match(token: Column, end: Column) -> Column:
        start = end - F.length(token)
        kind_index = F.lit(SECRET_KINDS.index(kind))
        return F.struct(
            start.alias("start"),
            kind_index.alias("kind"),
            end.alias("end"),
            token.alias("token"),
        )

    def with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _running_totals,
        )
        return F.zip_with(
            matches, F.when(F.size(matches) > 0, ends).otherwise(F.array()), build_match
        )

    def get_secret(match: Column) -> Column:
        return F.regexp_extract(match.token, pattern, group) if group else match.token

    candidates = let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)
    valid = F.filter(
        candidates, lambda match: F.length(get_secret(match)) >= min_length
    )
    return (
        valid
        if whole or not group
        else F.transform(valid, lambda match: build_match(get_secret(match), match.end))
    )


def _find_candidate_tokens(text: Column, min_length: int) -> Column:
    """Find the tokens to test for randomness, splitting those that fit no encoding into distinct subtokens."""

    def find_tokens(charset: str, source: Column) -> Column:
        return _find_matches(
            source,
            RANDOM_KIND,
            rf"(?<!{charset}){charset}{{{min_length},}}",
            0,
            min_length,
        )

    def split_if_mixed(match: Column) -> Column:
        def shift_offsets(part: Column) -> Column:
            return part.withField("start", match.start + part.start).withField(
                "end", match.start + part.end
            )

        parts = F.array_distinct(
            F.concat(
                *(
                    find_tokens(charset, match.token)
                    for charset in _SUBTOKEN_CHAR_CLASSES
                )
            )
        )
        return F.when(
            match.token.rlike(_MIXED_BASE64_PATTERN), F.transform(parts, shift_offsets)
        ).otherwise(F.array(match))

    return F.flatten(F.transform(find_tokens("[A-Za-z0-9+/_-]", text), split_if_mixed))


def _running_totals(values: Column) -> Column:
    """Compute an array's cumulative sums in blocks of sqrt(n) elements, because every append copies the array."""
    block_size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def add_value(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + value))

    def add_block(totals: Column, start: Column) -> Column:
        block = F.aggregate(
            F.slice(values, start, block_size), F.slice(totals, -1, 1), add_value
        )
        return F.concat(totals, F.slice(block, 2, block_size))

    totals = F.aggregate(
        F.sequence(F.lit(1), F.size(values), block_size), F.array(F.lit(0)), add_block
    )
    return F.slice(totals, 2, F.size(values))


def _with_p_values(matches: Column) -> Column:
    """Keep matches containing a letter and pair each with ``p``, the probability that natural text looks as random."""

    def with_alphabet(match: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(match.token.rlike(pattern), symbols)
                for pattern, symbols in _ENCODINGS
            )
        )
        return F.struct(match.alias("match"), alphabet.alias("alphabet"))

    def with_p_value(candidate: Column) -> Column:
        token = candidate["match"].token

        def scores_to_p_value(scores: Column) -> Column:
            combined = _array_sum(scores, lambda score: score) / math.sqrt(
                _COMBINED_VARIANCE
            )
            probability = let(
                combined - _NATURAL_TEXT_EFFECT_SIZE * F.sqrt(F.length(token)),
                _normal_cdf,
            )
            return F.when(
                F.forall(scores, lambda score: F.abs(score) < _FAILING_SCORE),
                probability,
            ).otherwise(1.0)

        p_value = let(randomness_scores(token, candidate.alphabet), scores_to_p_value)
        return F.struct(p_value.alias("p"), candidate["match"].alias("match"))

    candidates = F.transform(
        F.filter(matches, lambda match: match.token.rlike("[A-Za-z]")), with_alphabet
    )
    return F.transform(candidates, with_p_value)


def randomness_scores(token: Column, alphabet: Column) -> Column:
    """Return z-scores for four tests: chi-squared by symbol, chi-squared by class, runs and serial correlation.

    Each is approximately standard normal for a random token. Natural language scores positive on all four because it
    favours some symbols and has long runs within one part of the alphabet.
    """
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    n_pairs = length - 1

    def uniformity(
        categories: Column, count: Callable[[Column, Column], Column]
    ) -> Column:
        sum_sq = _array_sum(
            categories,
            lambda category: F.pow(count(token, category), 2)
            / count(alphabet, category),
        )
        chi_squared = sum_sq * alphabet_size / length - length
        dof = F.size(categories) - 1
        # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
        return (F.cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))

    symbol_z = uniformity(
        F.split(alphabet, ""),
        lambda text, char: F.length(text) - F.length(F.replace(text, char)),
    )
    class_z = uniformity(
        F.filter(F.lit(list(_SYMBOL_CLASSES)), lambda regex: F.rlike(alphabet, regex)),
        F.regexp_count,
    )

    def multiply_adjacent(values: Column) -> Column:
        return F.zip_with(
            F.slice(values, 1, n_pairs),
            F.slice(values, 2, n_pairs),
            lambda left, right: left * right,
        )

    def compute_scores(products: Column) -> Column:
        n_runs = 1 + F.size(F.filter(products, lambda product: product < 0))
        autocorr = (
            _array_sum(products, lambda product: product)
            / n_pairs
            / ((alphabet_size * alphabet_size - 1) / 12)
        )
        return F.array(
            symbol_z,
            class_z,
            (1 + n_pairs / 2 - n_runs) / F.sqrt(n_pairs / 4),
            autocorr * F.sqrt(n_pairs),
        )

    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    return let(let(centred, multiply_adjacent), compute_scores)


def _apply_benjamini_hochberg(scored_matches: Column, fdr: float) -> Column:
    """Sort matches by p-value and keep them up to the last one with ``p <= fdr * rank / n``."""

    def step_up(ranked: Column) -> Column:
        passing = F.transform(
            ranked,
            lambda test, index: F.when(
                test.p * F.size(ranked) <= fdr * (index + 1), index
            ),
        )
        return F.slice(
            ranked["match"], 1, F.coalesce(F.array_max(passing) + 1, F.lit(0))
        )

    return let(F.sort_array(scored_matches), step_up)


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge overlapping ``random`` matches, sorting starts and ends independently to find the gaps between them."""

    def build_match(start: Column, end: Column) -> Column:
        kind = F.lit(SECRET_KINDS.index(RANDOM_KIND))
        return F.struct(
            start.alias("start"),
            kind.alias("kind"),
            end.alias("end"),
            F.lit("").alias("token"),
        )

    def merge(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: start >= F.coalesce(F.get(bounds.ends, i - 1), start),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: end <= F.coalesce(F.get(bounds.starts, i + 1), end),
        )
        return F.zip_with(starts, ends, build_match)

    return let(
        F.struct(
            F.sort_array(matches.start).alias("starts"),
            F.sort_array(matches.end).alias("ends"),
        ),
        merge,
    )


def _matches_to_spans(matches: Column) -> Column:
    """Convert sorted matches to spans, dropping any ``random`` match contained in the previous match."""

    def should_keep(match: Column, index: Column) -> Column:
        return (
            (match.kind != SECRET_KINDS.index(RANDOM_KIND))
            | (index == 0)
            | (match.end > F.get(matches, index - 1).end)
        )

    def to_span(match: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[match.kind]
        return F.struct(
            kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
        )

    return F.transform(F.filter(matches, should_keep), to_span)


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + func(value))


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF, with relative tail error within 0.3% (Börjesson and Sundberg, 1979)."""
    tail = (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z < 0, tail).otherwise(1 - tail)
