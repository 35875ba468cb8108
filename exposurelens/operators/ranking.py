"""Global row positions without funnelling all rows through one task.

A window without ``partitionBy`` moves every row into a single task. Instead the
rows are range-partitioned and sorted (``orderBy`` samples the keys, so even a
skewed key spreads over many tasks), each row gets its index within its
partition, and the per-partition row counts (one small row per partition) turn
into offsets that are broadcast back. The sorted rows are checkpointed first so
the counted and the numbered rows are the same physical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_PART, _MID = "__part", "__mid"


def with_global_position(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the given total order."""
    shared_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn(_PART, F.spark_partition_id())
                   .withColumn(_MID, F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"),
                                            F.min(_MID).alias("__first"))
    offsets = counts.select(
        _PART, "__first",
        (F.sum("__n").over(Window.orderBy(_PART)
                           .rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"))
    numbered = sorted_rows.join(F.broadcast(offsets), _PART)
    position = (F.coalesce(F.col("__before"), F.lit(0)) + (F.col(_MID) - F.col("__first"))
                + F.lit(1))
    return (numbered.withColumn(name, position.cast("int"))
            .drop(_PART, _MID, "__first", "__before"))
