"""Connected components of large graphs, and joins whose small side is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.session import materialize

BROADCAST_ROWS = 2_000_000


def measured(df: DataFrame) -> DataFrame:
    """``df``, a written table of a few numbers per row, to be broadcast if it has few enough rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``): the smallest node it can reach.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then the smaller ones, until every component is a star.  The
    number of rounds grows with the logarithm of the longest path, and a round
    only aggregates and joins, so no component is ever gathered in one place.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return materialize(df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = distinct(links.select("a", "b"))
    before, now = None, state(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = distinct(smaller.union(lowest))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
