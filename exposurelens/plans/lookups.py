"""Look-ups and small operational counts over the stored tables.

These are the questions asked of one machine or one scan run, the health counts
used to check a load, and two current-state summaries (live exposures per
office and class, and a bounded-memory dwell median for very large fleets).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import measures as m
from ..sources.tables import resolve

AS_OF = m.AS_OF


def _busiest(df: DataFrame, key: str) -> DataFrame:
    """One-row frame naming the key value with the most rows (ties: smallest value)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .orderBy(F.desc("count"), key).limit(1).select(key))


def machine_profile(spark: SparkSession, source, *, asset_id: str | None = None,
                    as_of: datetime = AS_OF) -> DataFrame:
    """All live exposures of one machine, worst first, with dwell time.

    Without ``asset_id`` the machine with the most live exposures is profiled;
    the choice is a one-row aggregate joined back, never a driver round trip.
    """
    live = m.live(resolve(spark, source).current)
    if asset_id is None:
        rows = live.join(F.broadcast(_busiest(live, "asset_id")), "asset_id", "left_semi")
    else:
        rows = live.where(F.col("asset_id") == F.lit(asset_id))
    return (rows.select("office_id", "exposure_id", "exposure_class", "status", "dst_port",
                        "protocol", "service_name", "service_product", "severity", "risk_score",
                        "first_seen", "last_seen", m.dwell_days().alias("dwell_time_days"))
            .orderBy(F.desc("severity"), F.desc_nulls_last("risk_score"), "exposure_id",
                     "office_id"))


MACHINE_PROFILE_SQL = """
WITH live AS (SELECT * FROM exposures_current WHERE status IN ('open', 'observed')),
target AS (
  SELECT asset_id FROM live WHERE asset_id IS NOT NULL
  GROUP BY asset_id ORDER BY count(*) DESC, asset_id LIMIT 1)
SELECT office_id, exposure_id, exposure_class, status, dst_port, protocol, service_name,
       service_product, severity, risk_score, first_seen, last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE AS dwell_time_days
FROM live WHERE asset_id IN (SELECT asset_id FROM target)
ORDER BY severity DESC, risk_score DESC NULLS LAST, exposure_id, office_id
"""


def scan_run_events(spark: SparkSession, source, *, scan_run_id: str | None = None) -> DataFrame:
    """Every logged event of one scan run (by default the run with the most events)."""
    events = resolve(spark, source).events
    if scan_run_id is None:
        rows = events.join(F.broadcast(_busiest(events, "scan_run_id")), "scan_run_id",
                           "left_semi")
    else:
        rows = events.where(F.col("scan_run_id") == F.lit(scan_run_id))
    columns = [c for c in events.columns if c != "event_date"]
    return rows.select(*columns).orderBy("timestamp", "event_id")


SCAN_RUN_EVENTS_SQL = """
WITH target AS (
  SELECT scan_run_id FROM exposure_events WHERE scan_run_id IS NOT NULL
  GROUP BY scan_run_id ORDER BY count(*) DESC, scan_run_id LIMIT 1)
SELECT * FROM exposure_events WHERE scan_run_id IN (SELECT scan_run_id FROM target)
ORDER BY "timestamp", event_id
"""


def scan_run_summary(spark: SparkSession, source) -> DataFrame:
    """Event count, distinct exposures and time range per scan run (NULL run included)."""
    events = resolve(spark, source).events
    return (events.groupBy("scan_run_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("exposure_id").alias("exposures"),
                 F.min("timestamp").alias("first_event"),
                 F.max("timestamp").alias("last_event"))
            .orderBy(F.desc("event_count"), F.asc_nulls_last("scan_run_id")))


SCAN_RUN_SUMMARY_SQL = """
SELECT scan_run_id, count(*) AS event_count, count(DISTINCT exposure_id) AS exposures,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM exposure_events
GROUP BY scan_run_id
ORDER BY event_count DESC, scan_run_id NULLS LAST
"""


def current_count_by_office(spark: SparkSession, source) -> DataFrame:
    """Current-state rows per office, any status."""
    return (resolve(spark, source).current.groupBy("office_id")
            .agg(F.count(F.lit(1)).alias("exposure_count"))
            .orderBy(F.desc("exposure_count"), "office_id"))


CURRENT_COUNT_BY_OFFICE_SQL = """
SELECT office_id, count(*) AS exposure_count FROM exposures_current
GROUP BY office_id ORDER BY exposure_count DESC, office_id
"""


def high_severity_count(spark: SparkSession, source) -> DataFrame:
    """One row: current-state rows with severity of at least 80."""
    return (resolve(spark, source).current
            .agg(F.count_if(F.col("severity") >= 80).alias("high_severity_count")))


HIGH_SEVERITY_COUNT_SQL = """
SELECT count(*) FILTER (WHERE severity >= 80) AS high_severity_count FROM exposures_current
"""


def current_with_history(spark: SparkSession, source, *, limit: int = 100) -> DataFrame:
    """The first pairs of a current exposure and one of its logged events.

    Both sides are pruned to the join key and the few reported columns before
    the shuffle; the ordered limit then runs as a per-partition top-k.
    """
    t = resolve(spark, source)
    cur = t.current.select("office_id", "exposure_id", "status", "severity", "last_seen")
    ev = t.events.select("office_id", "exposure_id", "event_id", "timestamp", "event_action",
                         F.col("severity").alias("event_severity"))
    return (cur.join(ev, ["office_id", "exposure_id"], "inner")
            .select("office_id", "exposure_id", "status", "severity", "last_seen", "event_id",
                    "timestamp", "event_action", "event_severity")
            .orderBy("office_id", "exposure_id", "timestamp", "event_id")
            .limit(limit))


CURRENT_WITH_HISTORY_SQL = """
SELECT c.office_id, c.exposure_id, c.status, c.severity, c.last_seen, e.event_id, e."timestamp",
       e.event_action, e.severity AS event_severity
FROM exposures_current c JOIN exposure_events e
  ON c.office_id = e.office_id AND c.exposure_id = e.exposure_id
ORDER BY c.office_id, c.exposure_id, e."timestamp", e.event_id
LIMIT 100
"""


def open_exposures_by_office_class(spark: SparkSession, source) -> DataFrame:
    """Live exposures, assets and total risk per office and class (no time cut)."""
    cur = m.live(resolve(spark, source).current)
    return (cur.groupBy("office_id", "exposure_class")
            .agg(F.count_distinct("exposure_id").alias("open_exposures"),
                 F.count_distinct("asset_id").alias("assets"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy("office_id", "exposure_class"))


OPEN_EXPOSURES_BY_OFFICE_CLASS_SQL = """
SELECT office_id, exposure_class, count(DISTINCT exposure_id) AS open_exposures,
       count(DISTINCT asset_id) AS assets, sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE status IN ('open', 'observed')
GROUP BY office_id, exposure_class
ORDER BY office_id, exposure_class
"""


def dwell_by_class_approx(spark: SparkSession, source, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate median dwell hours per class in bounded memory.

    ``percentile_approx`` keeps a fixed-size sketch per class, merged map-side,
    so a class holding a large share of the fleet still fits one task. With the
    default accuracy the rank error is at most 1/10,000 of the class size.
    """
    cur = m.timed(resolve(spark, source).current).select(
        "exposure_class", m.dwell_hours().alias("h"))
    return (cur.groupBy("exposure_class")
            .agg(F.count(F.lit(1)).alias("exposure_count"),
                 F.percentile_approx("h", 0.5, accuracy).alias("approx_median_dwell_hours"))
            .orderBy("exposure_class"))
