"""Running counts of newly opened exposures per office and class, from the event log as a stream.

The stream keeps one state row per ``(office_id, exposure_class, exposure_id)``
holding how many ``exposure_opened`` events it has seen and the latest of their
times. State lives in the state store below the checkpoint, and there is no
watermark, because a late event must still count. Its size grows with the
number of distinct exposures, like the current-state table.

Each micro-batch emits only the state rows it changed (update mode). The sink
writes them to ``updates/batch=<id>`` in overwrite mode, so a micro-batch that
is run again after a failure replaces its own output. The counts per office and
class are read from the newest update of every exposure. A restarted query
resumes from its checkpoint and never counts an event twice.

:func:`compact_updates` folds the update files into one row per exposure, so
readers then scan the compacted rows and only the updates that came after.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import OPENED
from ..session import shared_dir
from ..sources.tables import EVENT_LOG, read_table, stream_path

KEY = ("office_id", "exposure_class", "exposure_id")


def opened_per_exposure(events: DataFrame) -> DataFrame:
    """Opened-event count and latest opening time per exposure (streaming or batch)."""
    return (events.where(F.col("event_action") == OPENED)
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("opened_events"),
                 F.max("timestamp").alias("last_opened")))


def start_counts_stream(spark: SparkSession, events_path: str, root: str, *,
                        schema=None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the counting query over the Parquet files at ``events_path``; returns the query."""
    reader = spark.readStream.schema(schema or spark.read.parquet(events_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    updates = opened_per_exposure(reader.parquet(events_path))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", f"{root}/checkpoint")
              .queryName(f"new-exposure-counts-{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def newest_per_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The newest count row of every exposure: the last recorded compaction plus later updates."""
    updates = spark.read.parquet(f"{root}/updates")
    log = _try_read(spark, f"{root}/compactions")
    upto = log.agg(F.max("upto")).first()[0] if log is not None else None
    rows = updates.select(*KEY, "opened_events", "last_opened", "batch")
    if upto is not None:
        base = (spark.read.parquet(f"{root}/compacted/upto={upto}")
                .select(*KEY, "opened_events", "last_opened", F.lit(upto).alias("batch")))
        rows = base.unionByName(rows.where(F.col("batch") > F.lit(upto)))
    return (rows.groupBy(*KEY)
            .agg(F.max_by(F.struct("opened_events", "last_opened"), "batch").alias("s"))
            .select(*KEY, "s.*"))


def compact_updates(spark: SparkSession, root: str) -> int | None:
    """Fold the update files into one row per exposure; later reads skip older updates.

    The compacted rows are written first and recorded afterwards, so a
    compaction that fails half-way is never read. Returns the last batch it
    covers (None when there is nothing yet).
    """
    last = spark.read.parquet(f"{root}/updates").agg(F.max("batch")).first()[0]
    if last is None:
        return None
    newest_per_exposure(spark, root).write.mode("overwrite").parquet(
        f"{root}/compacted/upto={last}")
    spark.createDataFrame([(int(last),)], "upto bigint").coalesce(1).write.mode("append") \
        .parquet(f"{root}/compactions")
    return int(last)


def counts_from_updates(spark: SparkSession, root: str) -> DataFrame:
    """Counts per office and class from the newest row of every exposure."""
    return (newest_per_exposure(spark, root).groupBy("office_id", "exposure_class")
            .agg(F.sum("opened_events").cast("bigint").alias("opened_events"),
                 F.count(F.lit(1)).cast("bigint").alias("exposures"),
                 F.max("last_opened").alias("last_opened")))


def stream_new_exposure_counts(spark: SparkSession, source: str) -> DataFrame:
    """Read a folder's event log as a stream to the end and return the running counts."""
    root = f"{shared_dir(spark)}/exposurelens/new-exposure-counts-{uuid.uuid4().hex[:12]}"
    path = stream_path(source, EVENT_LOG)
    schema = read_table(spark, source, EVENT_LOG).schema
    start_counts_stream(spark, path, root, schema=schema).awaitTermination()
    return counts_from_updates(spark, root).orderBy("office_id", "exposure_class")


# The same counts as one batch aggregate over the stored event log.
STREAM_NEW_EXPOSURE_COUNTS_SQL = """
SELECT office_id, exposure_class, count(*) AS opened_events,
       count(DISTINCT exposure_id) AS exposures, max("timestamp") AS last_opened
FROM exposure_events
WHERE event_action = 'exposure_opened'
GROUP BY office_id, exposure_class
ORDER BY office_id, exposure_class
"""
