"""Build a training order in which each source's mixture weight follows a schedule over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    word_count,
)
from ordermart.llm.shuffling import shuffle_key, compute_shuffled_offsets, stratum_key
from ordermart.operators.joins import lookup
from ordermart.operators.ranking import with_position
from ordermart.session import materialize

# Decreasing, constant and increasing schedules, which integrate to 1, 2 and 3 over the full run.
RAMP_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = RAMP_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    sources = with_position(
        materialize(docs.select(stratum_key()).distinct()), [F.col("stratum")]
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "stratum.source",
        schedule_array[(F.col("position") - 1) % len(schedules)].alias("schedule"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Plan how often and when each document (``doc_id``, ``text``, ``source``) is sampled in a training run.

    ``schedules`` has one row per ``source``. Its ``schedule`` holds two or more non-negative weights at evenly spaced
    points from the start to the end of the run, with linear interpolation between them. A total of ``budget`` times
    the corpus word count is allocated to the sources in proportion to the integrals of their schedules. Each source is
    capped at ``max_epochs`` times its word count, and any shortfall is redistributed to the others. A source's
    documents are shuffled, concatenated and repeated for each epoch, and each is scheduled when the source's cumulative
    demand reaches the document's midpoint. A source therefore misses its target by at most half a document.

    Returns each row's ``size`` in words, its source's ``source_size`` and ``target``, the number of words sampled from
    it (``taken``) and the ``positions`` between 0 and 1 at which it appears.

    A null source is treated like any other. Null or empty texts and sources without a schedule are never sampled.
    Long texts are not truncated. Rows with null ids and duplicate rows count as separate documents. Empty input yields
    an empty plan. Only the ``carry`` columns are passed through.
    """
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    doc_sizes = docs.select(
        pack_columns(carry),
        stratum_key(),
        shuffle_key(seed),
        word_count(text_or_empty()).alias("size"),
    )
    doc_offsets, source_totals = compute_shuffled_offsets(doc_sizes, size)

    source_schedules = schedules.select(
        stratum_key(), F.col("schedule").cast("array<double>").alias("schedule")
    )
    sources = source_totals.withColumnRenamed("total", "source_size").join(
        source_schedules, "stratum", "left"
    )
    sources = sources.withColumn("demand", _integrate_schedule(F.col("schedule")))
    sources = materialize(
        sources.withColumn("weight", F.coalesce(F.element_at("demand", -1), F.lit(0.0)))
    )
    sources = sources.withColumn("target", _capped_targets(sources, budget, max_epochs))

    midpoints = F.array(
        *(
            epoch * source_size + F.col("offset") + size / 2
            for epoch in range(max_epochs)
        )
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < target)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / target * F.col("weight")),
    )
    plan = lookup(doc_offsets, sources, ["stratum"], "inner").withColumn(
        "positions", positions
    )
    sampled_words = (size * F.size("positions")).alias("taken")
    return unpack_columns(
        plan.select(
            PASSTHROUGH_COLUMN, size, source_size, target, sampled_words, "positions"
        )
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per document occurrence, globally sorted by ``position`` and ``doc_id``."""
    return (
        plan.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""

    def integrate_up_to(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (schedule[0] + weight) / 2) / (F.size(schedule) - 1)

    is_valid = (F.size(schedule) > 1) & F.forall(schedule, lambda weight: weight >= 0)
    validation_error = F.raise_error(
        "A schedule needs two or more weights, none of them negative or null"
    )
    return F.when(
        schedule.isNull() | is_valid, F.transform(schedule, integrate_up_to)
    ).otherwise(validation_error)


def _invert_cumulative_demand(target_demand: Column) -> Column:
    """Return the position where cumulative ``demand``, which is piecewise quadratic, reaches ``target_demand``."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    n_segments = F.size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        area = (target_demand - demand[segment]) * n_segments
        weight_at_target = F.sqrt(
            F.greatest(weight * weight + 2 * slope * area, F.lit(0.0))
        )
        return (segment + 2 * area / (weight + weight_at_target)) / n_segments

    return let(
        F.size(F.filter(demand, lambda x: x < target_demand)) - 1, solve_in_segment
    )


def _capped_targets(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute per-source word targets, raising the words per unit weight until uncapped sources cover the shortfall."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (weight * rate >= cap)
        capped_words = F.sum(F.when(is_capped, cap).otherwise(0))
        required_rate = F.try_divide(
            F.sum("source_size") * budget - capped_words,
            F.sum(F.when(~is_capped, weight)),
        )
        next_rate = sources.agg(required_rate).first()[0]
        if next_rate is None or next_rate <= rate:
            return F.least(weight * rate, cap.cast("double"))
        rate = next_rate
