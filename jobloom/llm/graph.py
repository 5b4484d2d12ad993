"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hooked(links: DataFrame, to_larger: bool) -> DataFrame:
    """Tie each node's larger (or else smaller) neighbours to the smallest node among it and its neighbours."""
    sides = _both_ways(links) if to_larger else links
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = sides.join(least, "a")
    if to_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which hangs on none."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionAll(
        links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("root"))
    )
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return not nodes.where("up > 1 OR up = 1 AND root = 1").agg(F.count("*")).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in ``links (a, b)``: the smallest id it is linked to, over any number of steps.

    Alternates two local rewrites that turn every component into a star around its smallest node. The
    number of passes grows with the logarithm of the longest chain, no node's neighbours are gathered
    in one place, and each pass is stored before the next.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(stars):
        stars = saved(_hooked(_hooked(stars, to_larger=True), to_larger=False), "links")
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
