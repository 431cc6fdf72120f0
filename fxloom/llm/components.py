"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.store import stored


def _to_smallest(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Each link's ``other`` with the smallest id next to ``centre``, ``centre`` included."""
    smallest = links.groupBy(centre).agg(F.least(F.min(other), F.col(centre)).alias("least"))
    return links.join(smallest, centre)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id but the smallest ones themselves.

    ``links`` holds pairs ``a, b`` in any order; the result has ``node`` and its
    ``component``. Links are drawn to ever
    smaller neighbours, first those to larger ids and then those to smaller ones,
    until each component is a star around its smallest id. That takes a number of
    rounds that grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        larger = _to_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Every link now points down; the smaller neighbours of an id are all its links.
        down = _to_smallest(larger.distinct(), "a", "b")
        smaller = (down.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                   .unionByName(down.select("a", F.col("least").alias("b"))).distinct())
        links = stored(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
