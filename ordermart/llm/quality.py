"""Reject documents whose text statistics are outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import robust
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    WORD_PATTERN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.operators.joins import lookup
from ordermart.session import materialize

# Character classes counted in each text.
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_COUNT_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Feature expressions, transformed to be roughly normal, and the scale of variation tolerated in each even if a group
# is very uniform. Length is excluded because long texts are not defective. A few repeats in a short text are weak
# evidence, so repetition ratios are shrunk towards zero.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / (n_lines + 10)))": 0.12,
    "asin(sqrt(n_repeat_words / (n_words + 50)))": 0.12,
}
_GRID = 16
# Group keys are JSON arrays of the grouping values.
_CORPUS_GROUP_KEY = "[]"


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    significance: float = 1e-4,
    min_group: int = 30,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` per row of ``text``, ``lang`` and ``source``.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words are in repeated trigrams. The remaining texts are used to fit a robust estimate per language and source, based
    on the most concentrated ``support`` fraction. A document is kept unless the p-value of its Mahalanobis ``distance``
    under a normal distribution is below ``significance``. A language and source pair with fewer than ``min_group``
    documents falls back to the language's estimate across all sources. If the language also has too few, the
    corpus-wide estimate is used regardless of size. ``distance`` is null only for texts that fail the base checks.

    A null language or source is treated as a regular value. Null and empty texts have no words and fail; long texts
    are not truncated. Ids are not used. Texts are deduplicated before fitting so that duplicates cannot bias an
    estimate, but every row is still evaluated. Empty input returns an empty result. Other columns are dropped unless
    listed in ``carry``.
    """
    dimensions = len(_FEATURES)
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    group_keys = [
        F.to_json(F.array(lang, source)).alias("own"),
        F.to_json(F.array(lang)).alias("pooled"),
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    feature_vector = F.array(
        *(
            F.rint(F.expr(feature) / scale * _GRID) / _GRID
            for feature, scale in _FEATURES.items()
        )
    )
    texts = docs.select(pack_columns(carry), *group_keys, text_or_empty().alias("text"))
    doc_stats = _with_statistics(texts.withColumn("digest", F.xxhash64("text")))
    doc_stats = materialize(
        doc_stats.withColumns(
            {"base_failed": base_failed, "point": F.when(~base_failed, feature_vector)}
        )
    )

    deduplicated = materialize(
        doc_stats.filter(~F.col("base_failed"))
        .select("own", "pooled", "digest", "point")
        .distinct()
    )
    group_points = deduplicated.select(
        F.explode(F.array("own", "pooled")).alias("group"), "point"
    )
    corpus_points = (
        deduplicated.select("digest", "point")
        .distinct()
        .select(F.lit(_CORPUS_GROUP_KEY).alias("group"), "point")
    )
    fitted = robust.fit_robust_covariance(
        group_points.union(materialize(corpus_points)), dimensions, support
    )
    usable = fitted.filter(
        (F.col("members") >= min_group) | (F.col("group") == _CORPUS_GROUP_KEY)
    )
    estimates = usable.select(
        "group", F.struct("center", "precision").alias("estimate")
    )
    for level in ("own", "pooled"):
        doc_stats = lookup(
            doc_stats, estimates.toDF(level, f"{level}_estimate"), [level]
        )
    corpus_estimate = estimates.filter(F.col("group") == _CORPUS_GROUP_KEY).select(
        F.col("estimate").alias("corpus_estimate")
    )
    doc_stats = doc_stats.join(F.broadcast(corpus_estimate), how="left")
    estimate = F.coalesce("own_estimate", "pooled_estimate", "corpus_estimate")
    with_estimates = doc_stats.withColumns(
        {"center": estimate.center, "precision": estimate.precision}
    )

    squared_distance = robust.squared_mahalanobis_distance(dimensions)
    is_inlier = F.coalesce(
        squared_distance <= robust.chi_squared_quantile(1 - significance, dimensions),
        F.lit(True),
    )
    result_columns = [
        "base_failed",
        F.sqrt(squared_distance).alias("distance"),
        (~F.col("base_failed") & is_inlier).alias("kept"),
    ]
    return unpack_columns(
        with_estimates.select(PASSTHROUGH_COLUMN, *STATISTICS, *result_columns)
    )


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``STATISTICS`` columns."""
    split_columns = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    statistics = {name: count.cast("long") for name, count in counts.items()}
    tokenized = docs.withColumns(split_columns).withColumn(
        "windows", _sorted_trigrams(F.col("words"))
    )
    return tokenized.withColumns(statistics).drop("text", "windows", *split_columns)


def _sorted_trigrams(words: Column) -> Column:
    """Return (``phrase``, ``start``) trigrams, sorted so duplicates are adjacent. Avoids lambdas to allow codegen."""
    count = F.greatest(F.size(words) - 2, F.lit(1))
    trigrams = F.arrays_zip(*(F.slice(words, start, count) for start in (1, 2, 3)))
    return F.sort_array(
        F.arrays_zip(
            trigrams.alias("phrase"), F.sequence(F.lit(1), count).alias("start")
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated trigrams, by comparing adjacent entries of the sorted ``windows``."""

    def word_positions(index: Column) -> Column:
        return F.array(
            *(
                windows[index - lag].start + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    indices = F.sequence(F.lit(1), F.size(windows) - 1)
    repeat_indices = F.filter(
        indices, lambda index: windows[index].phrase == windows[index - 1].phrase
    )
    return F.when(
        F.size(windows) > 1,
        F.size(
            F.array_distinct(F.flatten(F.transform(repeat_indices, word_positions)))
        ),
    ).otherwise(0)
