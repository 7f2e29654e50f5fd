"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node that isn't its own root.

    ``edges`` has columns ``a`` and ``b`` of one type; loops and repeated
    edges change nothing.  Rounds of two steps hang the larger neighbours of
    each node, then its smaller ones, on the smallest, until only stars are
    left.  Each round is checkpointed, and the number of rounds follows the
    logarithm of the longest chain.  Links stay in the cluster; the driver
    sees one count and one digest a round.
    """
    scratch_root(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct().checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.select("a", F.col("m").alias("b"))
        stars = smaller.union(own).where("a <> b").distinct().checkpoint()
