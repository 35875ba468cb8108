"""Every report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from exposurelens.plans import fleet_reports, ingest, lookups, migrate, office_reports
from exposurelens.sources import scan_files
from exposurelens.streaming import new_exposure_counts

from .frames import assert_same_rows, duck_rows, spark_rows

MODULES = (fleet_reports, office_reports, lookups, scan_files, ingest, migrate,
           new_exposure_counts)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                func = getattr(module, name[:-4].lower(), None)
                if callable(func):
                    yield pytest.param(func, getattr(module, name), id=func.__name__)


@pytest.mark.parametrize("report,sql", list(_pairs()))
def test_report_matches_sql(spark, sf_dir, duck, report, sql):
    result = report(spark, sf_dir)
    columns, expected = duck_rows(duck, sql)
    assert result.columns == columns
    assert_same_rows(spark_rows(result), expected)


@pytest.mark.parametrize("report,sql", list(_pairs()))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, report, sql):
    result = report(spark, odd_dir)
    _, expected = duck_rows(duck_odd, sql)
    assert_same_rows(spark_rows(result), expected)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approximate_median_rank(spark, request, which):
    """The approximate median sits within 1% of the class size of the middle rank."""
    folder = request.getfixturevalue(which)
    got = {r["exposure_class"]: r for r in lookups.dwell_by_class_approx(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/exposures_current.parquet").where(
        "first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen").select(
        "exposure_class", "first_seen", "last_seen").collect()
    by_class: dict[str, list[float]] = {}
    for r in rows:
        hours = (r["last_seen"] - r["first_seen"]).total_seconds() / 3600
        by_class.setdefault(r["exposure_class"], []).append(hours)
    assert set(got) == set(by_class)
    for klass, hours in by_class.items():
        hours.sort()
        n, value = len(hours), got[klass]["approx_median_dwell_hours"]
        assert got[klass]["exposure_count"] == n
        assert hours[0] - 1e-9 <= value <= hours[-1] + 1e-9
        below = sum(h < value - 1e-9 for h in hours)
        at_most = sum(h <= value + 1e-9 for h in hours)
        middle = 0.5 * n
        assert below - 0.01 * n - 1 <= middle <= at_most + 0.01 * n + 1, klass
