"""Connected components of a set of links that may be as large as the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.session import materialize


def _toward_least(links: DataFrame) -> DataFrame:
    """One large-star step: every larger neighbour of a node is tied to the least one around that node."""
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _below(links: DataFrame) -> DataFrame:
    """One small-star step: a node and its smaller neighbours are tied to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link, the component being its least node.

    ``links`` has two columns of longs.  Alternating star steps turn every
    component into a star around its least node in a number of passes that is
    logarithmic in its size.  A step needs only the least neighbour of a node, so
    a node with many links costs an aggregate and a join, never a list.  Links
    are checkpointed after each pass; only their count and checksum reach the
    driver, to see whether a pass changed anything.
    """
    a, b = links.columns
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        links = materialize(_below(_toward_least(links)))
