"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sinks.folders import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, root for every node of ``links(a, b)``; root is the component's smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones are.  Both keep components joined and
    apart, and after a number of steps that grows with the logarithm of a component's size
    its links are a star around the root.  Minima are combined before the shuffle, and only
    two sums a step reach the driver.
    """
    edges = staged(_downward(links), "connected_components")
    before = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(larger.distinct(), "connected_components")

        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        pair = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges = staged(_downward(edges.join(lowest, "a").select(pair.alias("link")).select("link.*")), "connected_components")

        now = _mark(edges)
        if now == before:
            roots = edges.select("b").distinct()
            return edges.toDF("node", "root").unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        before = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Number and hash sum of the links, equal for equal tables."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
