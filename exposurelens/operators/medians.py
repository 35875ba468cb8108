"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def with_median(groups: DataFrame, rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """``groups`` (one row per ``keys``) with the median of ``value`` over ``rows`` as ``name``.

    Of an even number of values, the median is the mean of the middle two. Equal values are
    counted first. The counts are then sorted by range, so a large group spreads over many tasks.
    Totals per range tell where the middle lies, and only that range is searched.
    """
    shared_dir(rows.sparkSession)
    group = F.struct(*keys).alias("_group")  # as a whole never null, whatever the keys are
    counted = (rows.select(group, value.alias("_value")).where("_value is not null")
               .groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_n"))
               .repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()).checkpoint())
    so_far = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("_group", "_range").agg(F.sum("_n").alias("_in_range")).select(
        "*", F.coalesce(F.sum("_in_range").over(so_far), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(Window.partitionBy("_group")).alias("_total"))
    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)
    ranges = ranges.where((F.col("_before") <= high) & (low < F.col("_before") + F.col("_in_range")))
    running = Window.partitionBy("_group", "_range").orderBy("_value")
    last = F.col("_before") + F.sum("_n").over(running)
    placed = counted.join(ranges, ["_group", "_range"]).withColumn("_last", last)
    first = F.col("_last") - F.col("_n")
    holds = lambda rank: F.when((first <= rank) & (rank < F.col("_last")), F.col("_value"))
    medians = placed.groupBy("_group").agg(((F.max(holds(low)) + F.max(holds(high))) / 2).alias(name))
    return groups.withColumn("_group", group).join(medians, "_group", "left").drop("_group")
