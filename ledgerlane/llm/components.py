"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id of the links ``a``, ``b``.

    ``component`` is the smallest id reachable. Each round points the neighbours of
    an id to the least of them, first the larger, then the smaller ones, until
    every id hangs on its smallest. All steps are joins and grouped minima.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least_neighbour(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a > b").distinct(), "stars")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
