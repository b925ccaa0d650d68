"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.skew import join_aggregate
from viewtide.workspace import materialize, materialize_to_scratch


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_aggregate(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(high, low)`` with ``high > low``, link each non-root node to its component's minimum node.

    Alternates large-star and small-star from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never increases, and the number of iterations is logarithmic in the path length.
    """
    edges = materialize_to_scratch(edges.distinct())
    while not _has_converged(edges):
        edges = materialize_to_scratch(_small_star(materialize(_large_star(edges))))
    return edges
