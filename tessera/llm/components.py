"""Connected components of a table of links, by alternating star contraction.

A large star hangs every larger neighbour of a node on the smallest one it
knows, a small star does so for the smaller neighbours. The number of rounds
grows with the logarithm of the component, and no node's links ever meet in
one task: minima are combined before they move, and Spark splits skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for the linked nodes.

    ``links`` holds pairs of longs ``a``, ``b`` in any order, repeats and
    loops included. Roots themselves have no row.
    """
    links = staged(_distinct(links), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = staged(_small_star(_large_star(links)), "links"), now


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    near = links.union(links.select("b", "a"))
    low = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _distinct(near.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct(moved.union(low))
