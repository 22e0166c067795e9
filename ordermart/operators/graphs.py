"""Iterative graph algorithms built from joins and aggregations. Adjacency lists are never collected into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.session import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted from the result. Alternating the large-star and small-star steps
    of Kiveris et al. (2014) never increases the edge count, and shortens paths by a constant factor per iteration.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _smallest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _smallest_neighbour(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _smallest_neighbour(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.some(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``neighbours`` and PageRank ``score`` for undirected edges given as two nodes and a weight.

    Scores are initialized uniformly and always sum to 1. Each iteration distributes a node's score to its
    neighbours in proportion to the edge weights.
    """
    edges = edges.toDF("a", "b", "weight")
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("target"))
        for src, dst in ("ab", "ba")
    ]
    arcs = materialize(edges.select(F.inline(F.array(*directions)), "weight"))
    nodes = materialize(
        arcs.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)

    # Edges are symmetric, so a node's degree and strength can be computed from its incoming edges without a join.
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    agg_exprs = [
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
    ]
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = lookup(arcs, scores.drop("neighbours"), ["node"], "inner")
        scores = contributions.groupBy(F.col("target").alias("node")).agg(*agg_exprs)
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.drop("strength")
