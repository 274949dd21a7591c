"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.session import materialize


def all_stars(links: DataFrame) -> bool:
    """Whether each node either has one link, to the smallest node of its component, or is such a smallest node."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                             F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")
    return (links.select(ends).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
            .filter("up > 1 or up = 1 and down = 1").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of links (a, b) with the smallest node of its component; returns (node, component).

    Alternates two steps until only stars are left: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node around it. The number
    of rounds grows with the logarithm of the number of nodes, links never become
    more, and a hub's links are spread over tasks. Null ends and self-links are ignored.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    while not all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        links = materialize(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
