"""Publishing the stored tables to an SQL database for dashboards.

Both tables are written over JDBC in overwrite mode with ``truncate`` kept off,
so every publish replaces the earlier copy, table definition included. Rows
are written by the tasks that hold them, in ``batchsize`` statements per round
trip. ``numPartitions`` caps the number of concurrent connections, so a large
event log does not open one connection per Spark partition. Timestamps keep
microseconds and text is written as Unicode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import CURRENT_STATE, EVENT_LOG, ExposureTables, resolve


def publish_table(df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None,
                  max_connections: int = 16, batch_size: int = 5000) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``."""
    (df.write.format("jdbc")
     .option("url", url)
     .option("dbtable", table)
     .option("numPartitions", str(max_connections))
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .options(**(properties or {}))
     .mode("overwrite")
     .save())


def read_published(spark: SparkSession, url: str, table: str, *,
                   properties: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load())


def publish_to_database(spark: SparkSession, source: "str | ExposureTables", url: str, *,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the event log and current state; one row per table with its source row count."""
    tables = resolve(spark, source)
    counts = []
    for name in (EVENT_LOG, CURRENT_STATE):
        df = tables.table(name)
        publish_table(df, url, name, properties=properties)
        counts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return counts[0].unionByName(counts[1])
