"""Ingesting canonical exposure events as they arrive.

Feed lines (``source_file, line_no, received_at, body``) are read with the
streaming file source from a landing table, and every micro-batch runs the
feed ingest (:func:`exposurelens.plans.ingest.ingest_feed_batch`) under a name of
its own: lines are validated, valid events not yet logged are appended
to the event log, and the keys they touch are folded into current state. A
committed micro-batch that is replayed after a restart changes nothing, and what
a half-done one left is never read.

The verdict of every line (accepted, or the list of reasons) is committed with its
micro-batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..plans.ingest import INGEST_TIME, fresh_store, ingest_feed_batch
from ..plans.store import FEED_VERDICTS, ExposureStore
from ..sources.tables import EVENT_FEED, read_table, stream_path


def watch_feed_table(spark: SparkSession, path: str, schema, *,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines appended to a Parquet landing table at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_feed_ingest(lines: DataFrame, store: ExposureStore, checkpoint: str, *,
                      ingest_time: datetime | None = None, available_now: bool = True):
    """Start the feed ingest query; returns it. ``ingest_time`` defaults to each batch's start."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = ingest_time or datetime.now().astimezone()
        ingest_feed_batch(store, batch, stamp, f"{checkpoint}#{batch_id}")

    writer = (lines.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def feed_verdicts(store: ExposureStore) -> DataFrame:
    """The verdict of every feed line the stream has ingested so far."""
    return store.written(FEED_VERDICTS)


def stream_feed_ingest(spark: SparkSession, source: str, *,
                       ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Stream a folder's event feed into a fresh store; one verdict per feed line."""
    store = fresh_store(spark, source, "stream-feed")
    lines = watch_feed_table(spark, stream_path(source, EVENT_FEED),
                             read_table(spark, source, EVENT_FEED).schema)
    start_feed_ingest(lines, store, f"{store.root}/stream-checkpoint",
                      ingest_time=ingest_time).awaitTermination()
    return feed_verdicts(store).orderBy("source_file", "line_no")
