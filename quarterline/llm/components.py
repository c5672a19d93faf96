"""Connected components of a large graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.rows import staged


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node next to it. The edges become one star per component after
    a number of rounds that grows with the logarithm of the longest path. No
    node's neighbours are ever gathered in one place.
    """
    edges = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = (around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .filter("a <> b").distinct())
        # Every edge now leads from a larger to a smaller node.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.greatest("b", "least").alias("x"), "least").unionByName(
            least.select(F.col("a").alias("x"), "least"))
        edges = staged(smaller.filter("x <> least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
