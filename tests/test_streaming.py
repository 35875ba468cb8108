"""Streaming jobs give the batch answer across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from exposurelens.plans import ingest
from exposurelens.sources.tables import read_table, stream_path
from exposurelens.streaming import feed_ingest as fi
from exposurelens.streaming import new_exposure_counts as nc

from .frames import assert_same_rows, spark_rows

INGEST = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _land(df, folder, part):
    """Write one more file into a landing folder, as an upstream writer would."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging-{part}")
    staged = f"{folder}/_staging-{part}"
    name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.replace(os.path.join(staged, name), os.path.join(folder, f"part-{part}.parquet"))


def test_counts_survive_restarts(spark, small_dir, scratch_dir):
    events = read_table(spark, small_dir, "exposure_events")
    landing = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex[:8]}")
    os.makedirs(landing)
    quarters = events.withColumn("q", F.pmod(F.hash("event_id"), F.lit(4)))
    root = os.path.join(scratch_dir, f"counts-{uuid.uuid4().hex[:8]}")
    for part in range(4):
        _land(quarters.where(F.col("q") == part).drop("q"), landing, part)
        if part % 2 == 1:
            # Two files landed since the last run: process them and stop.
            nc.start_counts_stream(spark, landing, root, schema=events.schema,
                                   max_files_per_trigger=1).awaitTermination()
    streamed = nc.counts_from_updates(spark, root)
    batch = (nc.opened_per_exposure(events).groupBy("office_id", "exposure_class")
             .agg(F.sum("opened_events").cast("bigint").alias("opened_events"),
                  F.count(F.lit(1)).cast("bigint").alias("exposures"),
                  F.max("last_opened").alias("last_opened")))
    assert_same_rows(spark_rows(streamed), spark_rows(batch))
    # A restart with nothing new changes nothing.
    nc.start_counts_stream(spark, landing, root, schema=events.schema).awaitTermination()
    assert_same_rows(spark_rows(nc.counts_from_updates(spark, root)), spark_rows(batch))
    # Compacting the updates keeps the answer.
    assert nc.compact_updates(spark, root) is not None
    assert_same_rows(spark_rows(nc.counts_from_updates(spark, root)), spark_rows(batch))


def test_streams_share_a_store(spark, small_dir):
    """Each stream counts its batches from 0; none may be taken for another's."""
    store = ingest.fresh_store(spark, None, "shared")
    lines = fi.watch_feed_table(spark, stream_path(small_dir, "event_feed"),
                             read_table(spark, small_dir, "event_feed").schema)
    accepted = []
    for name in ("one", "two"):
        part = lines.where(f"line_no % 2 = {len(accepted)}")
        fi.start_feed_ingest(part, store, f"{store.root}/{name}", ingest_time=INGEST).awaitTermination()
        accepted.append(store.events().count())
    assert 0 < accepted[0] < accepted[1]
    assert store.batches().select("origin").distinct().count() == store.batches().count() == 2
