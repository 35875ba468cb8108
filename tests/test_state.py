"""Current-state folding, replays, migration and canonical-event validation."""

from __future__ import annotations

import copy
import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from exposurelens.plans import ingest

from .frames import assert_same_rows, spark_rows

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _mutate(body, path, value=None, drop=False):
    doc = json.loads(body)
    node = doc
    for key in path[:-1]:
        node = node[key]
    if drop:
        del node[path[-1]]
    else:
        node[path[-1]] = value
    return json.dumps(doc)


def test_rejected_feed_lines_agree_with_ingest(spark, sf_dir):
    rejected = ingest.rejected_feed_lines(spark, sf_dir)
    verdicts = ingest.ingest_canonical_events(spark, sf_dir).where(~F.col("accepted"))
    assert_same_rows(spark_rows(rejected.select("source_file", "line_no", "errors")),
                     spark_rows(verdicts.select("source_file", "line_no", "errors")))
    assert rejected.where(F.size("errors") == 0).count() == 0
    assert rejected.count() > 0
