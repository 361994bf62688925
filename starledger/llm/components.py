"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from starledger.operators.joins import lookup
from starledger.sources.scratch import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Rewire materialised edges ``(high, low)``, with ``high > low``, until each ``low`` is its component's minimum.

    The result has one row per connected node, excluding each component's minimum node. The number of iterations
    is logarithmic in the component size, and no step collects a node's full adjacency list.
    """
    while not _has_converged(edges):
        edges = staging.store(_small_star(staging.store(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, parents, "low", spread_by=["high"]).select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    new_high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    with_parents = lookup(edges, parents, "high", spread_by=["low"])
    return with_parents.select(
        new_high.alias("high"), col("parent").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("downward", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("downward").alias("downward")
    )
    return degrees.where("downward = 1 AND links > 1").count() == 0
