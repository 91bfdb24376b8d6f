"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import stored


def _nearer_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` one round nearer to stars around the smallest node of each component.

    In each row a is the larger node.  First every a moves from b to b's smallest
    neighbour, if that is smaller than b; then a and all its smaller neighbours link
    to the smallest of them.  Both steps keep components as they are.  Repeated rows
    do no harm between the steps, so only the result is made distinct.
    """
    least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    moved = edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
    least = moved.groupBy("a").agg(F.min("b").alias("least"))
    return (moved.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that a row moves has that one row only, and none links to it."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("is_centre"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    between = (ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("is_centre").alias("is_centre"))
               .where(F.col("links") + F.col("is_centre") > 1))
    return not between.limit(1).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) for each node a but the smallest of its component, b being that one.

    ``edges`` has two columns a and b of one type.  Alternating steps turn
    every component into a star in a number of rounds that grows with the
    logarithm of its size.  Each round is written to the shared work folder.
    Spark's driver keeps a record of every task, so rounds have few shuffles
    and end as soon as all components are stars.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a != b").distinct(), "components")
    while not _are_stars(current):
        current = stored(_nearer_smallest(current), "components")
    return current
