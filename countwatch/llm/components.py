"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwatch.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for links (a, b): the component is its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    node known to it.  Rounds grow with the logarithm of the graph.  A node with very many
    links is reduced by partial aggregates and a join whose skewed side Spark can split.
    Null nodes and self-links are ignored; nodes without links do not appear.
    """
    links = _pointed(links.select("a", "b"))
    seen = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Every remaining link points at its component's smallest node.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    links = _pointed(links)
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pointed(moved.unionByName(least.select("a", F.col("m").alias("b"))))
