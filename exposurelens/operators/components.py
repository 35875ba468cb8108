"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is linked with.

    Nodes are numbers or strings. Every round links each node to the smallest
    one among itself and its neighbours, and so do its neighbours. Long chains thereby shrink to
    stars in a number of rounds that grows with the logarithm of their length. Links with a node
    that very many others share are reduced before they are shuffled.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        # Larger neighbours, then smaller ones, are handed over to the smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
        wide = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .where("a != b").distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(least, "a")
        edges = (near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(near.select(F.col("a"), F.col("low").alias("b")))
                 .where("a != b").distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
