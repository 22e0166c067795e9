"""Per-group minimum covariance determinant (MCD) estimation, implemented with joins and aggregations.

The MCD estimate is the mean and covariance of the fixed-size subset of points with the smallest covariance determinant.
It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initializations.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.session import materialize

# Squared distances are binned on a log scale, so relative differences below about 1 / this value count as ties.
_BINS_PER_LOG_UNIT = 64
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 20


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Fit an MCD estimate to the ``point`` arrays of each ``group``.

    Returns ``group``, ``members``, ``center`` and ``precision``. ``support`` is the fraction of each group used for
    its estimate. Covariances are regularized by adding the identity matrix, which makes constant coordinates safe;
    scale coordinates so that one unit is the smallest meaningful spread. They should also be quantized to a binary
    grid, which bounds the memory used by the median and makes floating-point sums independent of row order.
    """
    axes = range(dimensions)
    medians = F.array(*(F.median(F.col("point")[axis]) for axis in axes))
    # The identity precision matrix selects the points nearest the median. The zero matrix weights all points equally.
    inits = F.array(
        *(
            F.lit([[scale * (row == column) for column in axes] for row in axes])
            for scale in (1.0, 0.0)
        )
    )
    initial_objective = {"log_determinant": F.lit(math.inf)}
    centers = (
        points.groupBy("group")
        .agg(medians.alias("center"))
        .withColumns(initial_objective)
    )
    fits = materialize(
        centers.select("*", F.posexplode(inits).alias("start", "precision"))
    )
    fits = materialize(
        _run_concentration_step(points, fits, dimensions, support / 2).withColumns(
            initial_objective
        )
    )
    for _ in range(_MAX_ITERATIONS):
        fits = materialize(_run_concentration_step(points, fits, dimensions, support))
        if fits.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    best_fit = F.min_by(
        F.struct("members", "center", "precision"), F.struct("log_determinant", "start")
    )
    return materialize(
        fits.groupBy("group").agg(best_fit.alias("best")).select("group", "best.*")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance from ``point`` to ``center``, given the ``precision`` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to cbrt(X / dof), where X is chi-squared with ``dof`` degrees of freedom."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of points nearest to it.

    Points are pre-aggregated into distance bins to avoid sorting a whole group. Bins are then included in order of
    increasing distance, with a fractional weight for the last one.
    """
    axes = range(dimensions)
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    keys = ["group", "start", "log_determinant"]

    bin_id = F.floor(
        F.log1p(squared_mahalanobis_distance(dimensions)) * _BINS_PER_LOG_UNIT
    ).alias("ring")
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    bins = (
        lookup(points, fits, ["group"], "inner")
        .groupBy(*keys, bin_id)
        .agg(F.count("*").alias("n"), *sums)
    )

    window = Window.partitionBy(*keys)
    group_size = F.sum("n").over(window)
    preceding_count = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    weight = F.least(
        (F.ceil(group_size * support) - preceding_count) / F.col("n"), F.lit(1.0)
    )
    means = [
        F.expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in moments
    ]
    nearest = (
        bins.withColumns({"members": group_size, "part": weight})
        .filter("part > 0")
        .groupBy(*keys, "members")
    )

    # Consistency correction: trimming a normal sample underestimates its covariance by this factor.
    cutoff = chi_squared_quantile(support, dimensions) / (dimensions + 2)
    correction = support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        math.cbrt(cutoff)
    )

    def covariance_row(i: int) -> Column:
        entries = (
            f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {correction}D + {int(i == j)}"
            for j in axes
        )
        return F.expr(f"array({', '.join(entries)})")

    inverted = nearest.agg(*means).withColumn(
        "swept", _invert_matrix(F.array(*map(covariance_row, axes)), dimensions)
    )
    return inverted.select(
        "group",
        "start",
        "members",
        F.array(*(f"m{i}" for i in axes)).alias("center"),
        F.col("swept.matrix").alias("precision"),
        "swept.log_determinant",
        (F.col("log_determinant") - F.col("swept.log_determinant")).alias("gain"),
    )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination, returning ``matrix`` and ``log_determinant``.

    The log determinant is that of the input matrix.
    """

    def apply_pivot(state: Column, k: Column) -> Column:
        pivot_row = state.matrix[k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            def update_entry(value: Column, j: Column) -> Column:
                scaled = F.when(j == k, 1.0).otherwise(pivot_row[j]) / pivot
                return F.when(i == k, scaled).otherwise(
                    F.when(j == k, 0.0).otherwise(value) - row[k] * scaled
                )

            return F.transform(row, update_entry)

        log_determinant = state.log_determinant + F.log(pivot)
        return F.struct(
            F.transform(state.matrix, update_row).alias("matrix"),
            log_determinant.alias("log_determinant"),
        )

    initial = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_determinant"))
    return F.aggregate(F.lit(list(range(dimensions))), initial, apply_pivot)
