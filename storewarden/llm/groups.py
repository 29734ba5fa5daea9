"""Connected groups of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.sources.workspace import written



def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is connected with, for every node of ``links`` (a, b).

    Every round hangs each node's neighbours under the smallest of them, first
    the larger neighbours, then the smaller ones. The graph shrinks to one star
    per group within a few rounds, in number about the logarithm of its size.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "graph")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "graph")
