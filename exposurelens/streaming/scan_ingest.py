"""Ingesting scan files as they arrive.

Files are read with the streaming file source, either straight from the
watched scan folders (``binaryFile``, recursive) or from a landing table of
scan-file rows. Every micro-batch runs the batch ingest
(:func:`exposurelens.plans.ingest.ingest_scan_batch`) under a name of its own:

* a micro-batch that was already committed to the store is skipped, so a
  restarted query that replays its last batch changes nothing;
* a micro-batch that failed half-way is redone, and what it left is never read;
* several streams can share a store: each commits on top of the others;
* the per-file summary of each micro-batch is committed with it.

State lives in the store (the event log and the current-state snapshots), so
the stream itself needs no watermark and no state store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ingest import INGEST_TIME, fresh_store, ingest_scan_batch
from ..plans.store import FILE_SUMMARIES, ExposureStore
from ..sources.tables import (MAC_PREFIXES, SCAN_FILES, SCAN_SOURCES, read_table,
                              stream_path)


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_scan_folder(spark: SparkSession, folder: str, *,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan files appearing anywhere below ``folder``, as scan-file rows."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(folder).select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def watch_scan_table(spark: SparkSession, path: str, schema, *,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan-file rows appended to a Parquet landing table at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_scan_ingest(files: DataFrame, store: ExposureStore, sources: DataFrame,
                      prefixes: DataFrame, checkpoint: str, *,
                      ingest_time: datetime | None = None, available_now: bool = True):
    """Start the ingest query; returns it. ``ingest_time`` defaults to each batch's start."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = ingest_time or datetime.now().astimezone()
        ingest_scan_batch(store, batch, sources, prefixes, stamp, origin=f"{checkpoint}#{batch_id}")

    writer = (files.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def file_summaries(store: ExposureStore) -> DataFrame:
    """Per-file outcome of every micro-batch written so far."""
    return store.written(FILE_SUMMARIES)


def stream_scan_ingest(spark: SparkSession, source: str, *,
                       ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Stream a folder's scan-file table into a fresh store; one outcome row per file."""
    store = fresh_store(spark, source, "stream-scan")
    files = watch_scan_table(spark, stream_path(source, SCAN_FILES),
                             read_table(spark, source, SCAN_FILES).schema)
    query = start_scan_ingest(files, store, read_table(spark, source, SCAN_SOURCES),
                              read_table(spark, source, MAC_PREFIXES),
                              f"{store.root}/stream-checkpoint", ingest_time=ingest_time)
    query.awaitTermination()
    return file_summaries(store).orderBy("path")


def read_batch_records(store: ExposureStore) -> DataFrame:
    """The store's committed batches, newest first."""
    return store.batches().orderBy(F.desc("batch_id"))
