"""Operational metrics of ingest runs, as rows a dashboard can chart.

Each committed batch of a store leaves a record: what it read, what it
rejected, what it appended, and when it started and committed. This module
turns those records into long-format metric rows, one per batch and metric,
and adds the open exposures per office and class of every batch's snapshot.

Metric rows: ``batch_id, kind, metric, office_id, exposure_class, value``.
Batch metrics leave office and class NULL:

* ``files``, ``rows_in``: files or feed lines the batch read;
* ``rows_rejected``, ``rejected_share``: quarantined files or invalid lines, and
  their share of the input;
* ``events_appended``: new event-log rows;
* ``current_rows``: rows of the current-state snapshot the batch committed;
* ``latency_seconds``: commit time minus start time;
* ``rows_per_second``: input rows over latency.

``open_exposures`` rows count live exposures per office and class in the
current state, under the last committed batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import is_live
from ..sources.tables import EVENT_FEED, read_table
from .ingest import INGEST_TIME, _scan_inputs, fresh_store, ingest_feed_batch, ingest_scan_batch
from .store import ExposureStore

METRIC_SCHEMA = ("batch_id bigint, kind string, metric string, office_id string, "
                 "exposure_class string, value double")


def batch_metrics(store: ExposureStore) -> DataFrame:
    """Per-batch ingest metrics of ``store`` in long format."""
    b = store.batches()
    seconds = (F.unix_micros("committed_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    measures = {
        "files": F.col("files").cast("double"),
        "rows_in": F.col("rows_in").cast("double"),
        "rows_rejected": F.col("rows_rejected").cast("double"),
        "rejected_share": F.try_divide(F.col("rows_rejected").cast("double"), F.col("rows_in")),
        "events_appended": F.col("events_appended").cast("double"),
        "current_rows": F.col("current_rows").cast("double"),
        "latency_seconds": seconds,
        "rows_per_second": F.try_divide(F.col("rows_in").cast("double"), seconds),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value"))
                      for k, v in measures.items()])
    per_batch = (b.select("batch_id", "kind", F.inline(pairs))
                 .select("batch_id", "kind", "metric",
                         F.lit(None).cast("string").alias("office_id"),
                         F.lit(None).cast("string").alias("exposure_class"), "value"))
    last = (b.where(F.col("snapshot").isNotNull()).orderBy(F.desc("batch_id"))
            .select("batch_id", "kind").limit(1).collect())
    last_id, last_kind = (last[0][0], last[0][1]) if last else (None, None)
    open_counts = (store.current().where(is_live())
                   .groupBy("office_id", "exposure_class")
                   .agg(F.count(F.lit(1)).cast("double").alias("value"))
                   .select(F.lit(last_id).cast("bigint").alias("batch_id"),
                           F.lit(last_kind).cast("string").alias("kind"),
                           F.lit("open_exposures").alias("metric"),
                           "office_id", "exposure_class", "value"))
    return per_batch.unionByName(open_counts)


def ingest_run_metrics(spark: SparkSession, source: str, *,
                       ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest a folder's scan files, then its event feed, and report both batches."""
    store = fresh_store(spark, source, "metrics")
    files, sources, prefixes = _scan_inputs(spark, source)
    ingest_scan_batch(store, files, sources, prefixes, ingest_time)
    ingest_feed_batch(store, read_table(spark, source, EVENT_FEED), ingest_time)
    return batch_metrics(store).orderBy("batch_id", "metric", "office_id", "exposure_class")
