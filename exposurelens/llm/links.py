"""Groups of linked rows, and the reliable storage of intermediate tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.session import shared_dir

#: Ids that may be broadcast: 16 MB of them.
BROADCAST_IDS = 2_000_000
#: Spark's setting that removes the shuffle files of a query once it has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, so neither they nor a lost executor repeat the work.
    Spark removes the files once nothing refers to them, where it is told to clean
    checkpoints.
    """
    shared_dir(df.sparkSession)
    df = df.persist(StorageLevel.DISK_ONLY)  # else writing would compute the last stage twice
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as a table to the shared folder and read from there.

    For steps that shuffle much more than they return: the shuffled rows are removed as soon as
    the table is complete, where :func:`stored` leaves them on disk until the session forgets them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def only_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids`` (distinct), broadcast only if few enough."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, key, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Alternates two steps until nothing changes: every node hands its larger, then its smaller
    neighbours over to the smallest one it knows. Chains halve each time, and the links never
    grow in number. A node with very many neighbours is one key of an aggregation with partial
    sums and of a join that adaptive execution can split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        wide = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .where("a != b").distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        joined = wide.join(lowest, "a")
        edges = stored(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(joined.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
