"""The backlog of open exposures, day by day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import AS_OF, ts_lit, utc_date
from ..sources.tables import ExposureTables, resolve

CRITICAL = 90


def open_exposures_by_day(spark: SparkSession, source: str | ExposureTables, *,
                          as_of: datetime = AS_OF) -> DataFrame:
    """Open exposures, critical ones and their risk at the end of each day, per office.

    Every office has a row for each date from its first event to ``as_of``. An exposure counts as
    its last event until then says. Only days on which an exposure has events give rows: what
    changed against its previous such day. The changes of an office are then summed up over its
    calendar, so an exposure that stays open for a year costs nothing on the days between.
    """
    events = resolve(spark, source).events.where(F.col("timestamp") <= ts_lit(as_of))
    state = F.struct("exposure_status", "severity", "risk_score")
    daily = (events.groupBy("office_id", "exposure_id", utc_date(F.col("timestamp")).alias("day"))
             .agg(F.max_by(state, F.struct("timestamp", "event_id")).alias("s")))
    is_open = F.coalesce(F.col("s.exposure_status").isin("open", "observed"), F.lit(False))
    # Sums of decimals are exact, so a backlog that empties comes back to zero.
    risk = F.coalesce(F.col("s.risk_score").cast("decimal(28,8)"), F.lit(0))
    counted = {"open_exposures": F.lit(1), "critical_exposures": (F.col("s.severity") >= CRITICAL).cast("int"),
               "total_risk_score": risk}
    in_time = Window.partitionBy("office_id", "exposure_id").orderBy("day")
    now = daily.select("office_id", "exposure_id", "day",
                       *[F.when(is_open, value).otherwise(0).alias(name) for name, value in counted.items()])
    changes = now.select("office_id", "day", *[
        (F.col(name) - F.coalesce(F.lag(name).over(in_time), F.lit(0))).alias(name) for name in counted])
    changes = changes.groupBy("office_id", "day").agg(*[F.sum(name).alias(name) for name in counted])

    last = utc_date(ts_lit(as_of))
    calendar = (changes.groupBy("office_id").agg(F.min("day").alias("first"))
                .select("office_id", F.explode(F.sequence("first", last)).alias("day")))
    so_far = Window.partitionBy("office_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = {name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in counted}
    return (calendar.join(changes, ["office_id", "day"], "left")
            .select("office_id", "day", total["open_exposures"].cast("bigint").alias("open_exposures"),
                    total["critical_exposures"].cast("bigint").alias("critical_exposures"),
                    F.round(total["total_risk_score"], 2).cast("double").alias("total_risk_score"))
            .orderBy("office_id", "day"))


# The same backlog, stated by looking up each exposure's last event for each day.
OPEN_EXPOSURES_BY_DAY_SQL = """
WITH e AS (SELECT * FROM exposure_events WHERE "timestamp" <= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
days AS (
  SELECT office_id, CAST(unnest(generate_series(CAST(min("timestamp") AS DATE)::TIMESTAMP,
                                                TIMESTAMP '2025-10-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM e GROUP BY office_id),
last_events AS (
  SELECT office_id, exposure_id, CAST("timestamp" AS DATE) AS day, exposure_status, severity, risk_score,
         row_number() OVER (PARTITION BY office_id, exposure_id, CAST("timestamp" AS DATE)
                            ORDER BY "timestamp" DESC, event_id DESC) AS rn
  FROM e),
spans AS (
  SELECT *, lead(day, 1, DATE '9999-01-01') OVER (PARTITION BY office_id, exposure_id ORDER BY day) AS until
  FROM last_events WHERE rn = 1)
SELECT d.office_id, d.day, count(s.exposure_id) AS open_exposures,
       count(s.exposure_id) FILTER (WHERE s.severity >= 90) AS critical_exposures,
       coalesce(round(sum(s.risk_score), 2), 0) AS total_risk_score
FROM days d LEFT JOIN spans s
  ON s.office_id = d.office_id AND s.day <= d.day AND d.day < s.until
     AND s.exposure_status IN ('open', 'observed')
GROUP BY d.office_id, d.day ORDER BY d.office_id, d.day
"""
