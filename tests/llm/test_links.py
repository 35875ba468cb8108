"""Storage of intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from exposurelens.llm.links import written


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_tables_leave_no_shuffled_rows_on_disk(spark):
    before = shuffle_files(spark)
    found = written(spark.range(20_000).groupBy((F.col("id") % 7_000).alias("key")).agg(F.count("*").alias("n")))
    assert found.count() == 7_000 and found.agg(F.sum("n")).first()[0] == 20_000
    wait_until = time.monotonic() + 20  # Spark removes them in the background
    left = lambda: len({f for f in shuffle_files(spark) - before if f.endswith(".data")})
    while left() > 2 and time.monotonic() < wait_until:
        time.sleep(0.2)
    assert left() <= 2  # of the count and the sum above, which hold one number each
