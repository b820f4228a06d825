"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storing import stored


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``node`` has one ``next``, which has none itself."""
    ends = edges.select("node", F.lit(2).alias("n")).unionByName(edges.select(F.col("next").alias("node"), F.lit(1).alias("n")).distinct())
    return ends.groupBy("node").agg(F.sum("n").alias("n")).where("n > 2").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until each component is a star
    around its smallest node. The rounds needed grow with the logarithm of the
    longest path. Nodes without a link aren't returned.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next")).distinct(), "links"
    )
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("next").alias("node"), F.col("node").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("node"), F.col("least").alias("next")).distinct()
        least = large.groupBy("node").agg(F.min("next").alias("least"))
        small = large.join(least, "node").where("next != least").select(F.col("next").alias("node"), F.col("least").alias("next"))
        edges = stored(small.unionByName(least.select("node", F.col("least").alias("next"))).distinct(), "links")
    return edges.select("node", F.col("next").alias("component")).unionByName(
        edges.select(F.col("next").alias("node"), F.col("next").alias("component")).distinct()
    )
