"""Repeated scans, linked machine IDs, masscan sweeps, rule changes and the daily backlog.

All hosts and sweeps are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from exposurelens.operators.medians import with_median
from exposurelens.plans import backlog, rescans

from .conftest import duck_over
from .frames import assert_same_rows, duck_rows, spark_rows

START = 1_750_000_000


def _host(address: str, mac: str | None, name: str | None, ports: dict[int, str], status: str = "up") -> str:
    mac_tag = f'<address addr="{mac}" addrtype="mac"/>' if mac else ""
    name_tag = f'<hostnames><hostname name="{name}"/></hostnames>' if name else ""
    port_tags = "".join(f'<port protocol="tcp" portid="{port}"><state state="{state}"/></port>'
                        for port, state in ports.items())
    return (f'<host><status state="{status}"/><address addr="{address}" addrtype="ipv4"/>{mac_tag}{name_tag}'
            f"<ports>{port_tags}</ports></host>")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_backlog_equals_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    _, expected = duck_rows(duck_over(folder), backlog.OPEN_EXPOSURES_BY_DAY_SQL)
    assert_same_rows(spark_rows(backlog.open_exposures_by_day(spark, folder)), expected, ordered=True)


def test_median_of_large_and_odd_groups(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", "b", None]), float(draw.choice([0, 0, 1, draw.randrange(50)]))) for _ in range(999)]
    rows += [("single", 4.0), ("none", None), ("two", 1.0), ("two", 2.0)]
    table = spark.createDataFrame(rows, "kind string, size double").repartition(5)
    found = with_median(table.select("kind").distinct(), table, ["kind"], F.col("size"), "middle").collect()
    exact = table.groupBy("kind").agg(F.percentile("size", 0.5)).collect()
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in exact])


def test_hosts_of_all_files_are_spread_over_many_tasks(spark, small_dir):
    assert rescans.scanned_hosts(spark, small_dir).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
