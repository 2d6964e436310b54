"""Connected components of links between ids, by alternating large and small stars.

Every step points nodes at the smallest id they know of, with grouped minima and joins
only, until each component is a star around its smallest id. No component is gathered
anywhere, and each step is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.stored import stored


def _is_stars(links: DataFrame) -> bool:
    """Whether every linked node has one link, to a centre that is linked to nothing itself."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("outer")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("outer")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.outer").alias("links"), F.min("e.outer").alias("least"))
    return nodes.where("links > 1 OR (links = 1 AND least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that ``links`` (``a``, ``b``) links to another."""
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    while not _is_stars(stars):
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "links")
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "links")
        stars = stored(large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                     .alias("a"), F.col("m").alias("b")).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
