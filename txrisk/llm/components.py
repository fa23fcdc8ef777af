"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One rewriting step: neighbours of a node connect to the least one instead.

    With ``both_ways`` each node's larger neighbours move to the least of all its
    neighbours and itself; otherwise a node and its smaller neighbours move to the least
    of these. Either step keeps the components.
    """
    if both_ways:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = edges.join(least, "a")
    moved = moved.where("b > a").select("b", "least") if both_ways else (
        moved.select("b", "least").union(least.select("a", "least")))
    return moved.toDF("a", "b").where("a != b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or tied to one centre alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("ties")).union(edges.select("b", F.lit(0)))
    mixed = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.min("ties").alias("least"))
    return mixed.where("ties > 1 or ties = 1 and least = 0").isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (``a``, ``b``: long).

    Alternates two star-forming steps until the edges are stars around the least nodes,
    which takes about log(longest path) rounds. Degrees are reduced by partial
    aggregates, and no node's neighbours ever meet in one task.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        edges = stored(spark, _stars(_stars(edges, True), False).distinct(), "components")
        if _are_stars(edges):
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
