"""Fleet-wide risk reports over the event log and the current-state table.

Each report is a function ``(spark, source, as_of=...) -> DataFrame`` where
``source`` is a folder of stored tables or an :class:`ExposureTables`. The
``as_of`` instant replaces "now" so that reports are reproducible.

Every report is a filter, one grouped aggregation (partial aggregation runs
map-side, so a hot office never lands whole in one task) and, where the output
is a top-k list, a ``TakeOrderedAndProject``. Two-sided reports aggregate each
side first and join the small aggregates.

Beside each report is a DuckDB statement over the same tables computing the
same answer; the test-suite runs both and compares them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import measures as m
from ..operators.medians import with_median
from ..sources.tables import ExposureTables, resolve

AS_OF = m.AS_OF


def _t(spark: SparkSession, source: "str | ExposureTables") -> ExposureTables:
    return resolve(spark, source)


# ---------------------------------------------------------------- new events


def new_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """All-time count of exposure-opened events per office (every sighting counts)."""
    ev = _t(spark, source).events.where(F.col("event_action") == m.OPENED)
    return (ev.groupBy("office_id").agg(F.count(F.lit(1)).alias("new_exposure_count"))
            .orderBy(F.desc("new_exposure_count"), "office_id"))


NEW_BY_OFFICE_SQL = """
SELECT office_id, count(*) AS new_exposure_count
FROM exposure_events
WHERE event_action = 'exposure_opened'
GROUP BY office_id
ORDER BY new_exposure_count DESC, office_id
"""


def new_by_office_30d(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Exposure-opened events of the last 30 days per office, with first and last times."""
    ev = m.new_events(_t(spark, source).events, as_of, 30)
    return (ev.groupBy("office_id", "event_action")
            .agg(F.count(F.lit(1)).alias("exposure_count"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.min("timestamp").alias("first_occurrence"),
                 F.max("timestamp").alias("last_occurrence"))
            .orderBy(F.desc("exposure_count"), "office_id"))


NEW_BY_OFFICE_30D_SQL = """
SELECT office_id, event_action, count(*) AS exposure_count,
       count(DISTINCT exposure_id) AS unique_exposures,
       min("timestamp") AS first_occurrence, max("timestamp") AS last_occurrence
FROM exposure_events
WHERE event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY office_id, event_action
ORDER BY exposure_count DESC, office_id
"""


def new_daily_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Daily new-exposure counts, severity and risk per office over 90 days."""
    ev = m.new_events(_t(spark, source).events, as_of, 90)
    return (ev.groupBy(m.utc_date(F.col("timestamp")).alias("detection_date"), "office_id")
            .agg(F.count(F.lit(1)).alias("new_exposures"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("detection_date"), "office_id"))


NEW_DAILY_BY_OFFICE_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS detection_date, office_id,
       count(*) AS new_exposures, count(DISTINCT exposure_id) AS unique_exposures,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 90 DAY
GROUP BY 1, 2
ORDER BY detection_date DESC, office_id
"""


# ---------------------------------------------------------- active exposures


def active_by_status(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Active exposures per status with offices, assets, severity and risk."""
    cur = m.active(_t(spark, source).current, as_of)
    return (cur.groupBy("status")
            .agg(F.count_distinct("exposure_id").alias("active_exposure_count"),
                 F.count_distinct("office_id").alias("offices_affected"),
                 F.count_distinct("asset_id").alias("assets_affected"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("active_exposure_count"), "status"))


ACTIVE_BY_STATUS_SQL = """
SELECT status, count(DISTINCT exposure_id) AS active_exposure_count,
       count(DISTINCT office_id) AS offices_affected, count(DISTINCT asset_id) AS assets_affected,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY status
ORDER BY active_exposure_count DESC, status
"""


def active_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Active exposures per office, split into open and observed."""
    cur = m.active(_t(spark, source).current, as_of)
    exposure = F.col("exposure_id")
    return (cur.groupBy("office_id", "office_name")
            .agg(F.count_distinct(exposure).alias("active_exposures"),
                 F.count_distinct(F.when(F.col("status") == "open", exposure)).alias("open_count"),
                 F.count_distinct(F.when(F.col("status") == "observed", exposure))
                 .alias("observed_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("active_exposures"), "office_id", "office_name"))


ACTIVE_BY_OFFICE_SQL = """
SELECT office_id, office_name, count(DISTINCT exposure_id) AS active_exposures,
       count(DISTINCT CASE WHEN status = 'open' THEN exposure_id END) AS open_count,
       count(DISTINCT CASE WHEN status = 'observed' THEN exposure_id END) AS observed_count,
       count(DISTINCT asset_id) AS affected_assets,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY office_id, office_name
ORDER BY active_exposures DESC, office_id NULLS FIRST, office_name NULLS FIRST
"""


def active_detail(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The 100 most recently seen active exposures."""
    cur = m.active(_t(spark, source).current, as_of)
    return (cur.select("exposure_id", "exposure_class", "status", "first_seen", "last_seen",
                       "severity", "risk_score", "office_id", "asset_id", "asset_hostname",
                       "dst_ip", "dst_port", "protocol")
            .orderBy(F.desc("last_seen"), F.desc("severity"), "office_id", "exposure_id")
            .limit(100))


ACTIVE_DETAIL_SQL = """
SELECT exposure_id, exposure_class, status, first_seen, last_seen, severity, risk_score,
       office_id, asset_id, asset_hostname, dst_ip, dst_port, protocol
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
ORDER BY last_seen DESC, severity DESC, office_id, exposure_id
LIMIT 100
"""


def endpoint_rate(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Share of assets scanned in 30 days that carry an active exposure; one row."""
    t = _t(spark, source)
    exposed = (m.active(t.current, as_of)
               .agg(F.count_distinct("asset_id").alias("exposed_count")))
    scanned = (m.events_since(t.events, as_of, 30)
               .agg(F.count_distinct("asset_id").alias("scanned_count")))
    return (m.side_by_side(exposed, scanned)
            .select("exposed_count", "scanned_count",
                    m.rate_pct(F.col("exposed_count"), F.col("scanned_count"))
                    .alias("exposure_rate_pct")))


ENDPOINT_RATE_SQL = """
WITH exposed AS (
  SELECT count(DISTINCT asset_id) AS exposed_count FROM exposures_current
  WHERE status IN ('open', 'observed')
    AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY),
scanned AS (
  SELECT count(DISTINCT asset_id) AS scanned_count FROM exposure_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY)
SELECT exposed_count, scanned_count,
       round(100.0 * exposed_count / NULLIF(scanned_count, 0), 2)::DOUBLE AS exposure_rate_pct
FROM exposed CROSS JOIN scanned
"""


def endpoint_rate_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Per office, share of recently scanned assets with an active exposure."""
    t = _t(spark, source)
    exposed = (m.active(t.current, as_of).groupBy("office_id")
               .agg(F.count_distinct("asset_id").alias("exposed_count")))
    scanned = (m.events_since(t.events, as_of, 30)
               .groupBy("office_id").agg(F.count_distinct("asset_id").alias("scanned_count")))
    return (exposed.join(scanned, "office_id", "inner")
            .select("office_id", "exposed_count", "scanned_count",
                    m.rate_pct(F.col("exposed_count"), F.col("scanned_count"))
                    .alias("exposure_rate_pct"))
            .orderBy(F.desc("exposure_rate_pct"), "office_id"))


ENDPOINT_RATE_BY_OFFICE_SQL = """
WITH exposed AS (
  SELECT office_id, count(DISTINCT asset_id) AS exposed_count FROM exposures_current
  WHERE status IN ('open', 'observed')
    AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY office_id),
scanned AS (
  SELECT office_id, count(DISTINCT asset_id) AS scanned_count FROM exposure_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY office_id)
SELECT e.office_id, exposed_count, scanned_count,
       round(100.0 * exposed_count / NULLIF(scanned_count, 0), 2)::DOUBLE AS exposure_rate_pct
FROM exposed e JOIN scanned s ON e.office_id = s.office_id
ORDER BY exposure_rate_pct DESC NULLS LAST, e.office_id
"""


def exposed_endpoints(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Per machine, active exposure count, worst severity, total risk and sighting range."""
    cur = m.active(_t(spark, source).current, as_of)
    keys = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed",
            "office_id", "office_name"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.max("severity").alias("max_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.min("first_seen").alias("first_exposure_seen"),
                 F.max("last_seen").alias("last_exposure_seen"))
            .orderBy(F.desc("total_risk_score"), *keys))


EXPOSED_ENDPOINTS_SQL = """
SELECT asset_id, asset_hostname, asset_ip, asset_os, asset_managed, office_id, office_name,
       count(DISTINCT exposure_id) AS exposure_count, max(severity) AS max_severity,
       sum(risk_score) AS total_risk_score, min(first_seen) AS first_exposure_seen,
       max(last_seen) AS last_exposure_seen
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY ALL
ORDER BY total_risk_score DESC NULLS LAST, asset_id NULLS FIRST, asset_hostname NULLS FIRST,
         asset_ip NULLS FIRST, asset_os NULLS FIRST, asset_managed NULLS FIRST,
         office_id NULLS FIRST, office_name NULLS FIRST
"""


# ------------------------------------------------------------------ classes


def incidence_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """New exposure events per class over 30 days."""
    ev = m.new_events(_t(spark, source).events, as_of, 30)
    return (ev.groupBy("exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.count_distinct("office_id").alias("offices_affected"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("new_exposure_count"), "exposure_class"))


INCIDENCE_BY_CLASS_SQL = """
SELECT exposure_class, count(*) AS new_exposure_count,
       count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT office_id) AS offices_affected,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY exposure_class
ORDER BY new_exposure_count DESC, exposure_class
"""


def prevalence_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Active exposures per class with offices, assets, severity and risk."""
    cur = m.active(_t(spark, source).current, as_of)
    return (cur.groupBy("exposure_class")
            .agg(F.count_distinct("exposure_id").alias("active_exposure_count"),
                 F.count_distinct("office_id").alias("offices_affected"),
                 F.count_distinct("asset_id").alias("assets_affected"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("active_exposure_count"), "exposure_class"))


PREVALENCE_BY_CLASS_SQL = """
SELECT exposure_class, count(DISTINCT exposure_id) AS active_exposure_count,
       count(DISTINCT office_id) AS offices_affected, count(DISTINCT asset_id) AS assets_affected,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY exposure_class
ORDER BY active_exposure_count DESC, exposure_class
"""


def class_distribution(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Per class, new events of 30 days beside active exposures, with a combined total."""
    t = _t(spark, source)
    new = (m.new_events(t.events, as_of, 30).groupBy("exposure_class")
           .agg(F.count(F.lit(1)).alias("new_exposures"),
                F.count_distinct("exposure_id").alias("new_unique_exposures"),
                F.avg("severity").alias("avg_severity_new")))
    act = (m.active(t.current, as_of).groupBy("exposure_class")
           .agg(F.count_distinct("exposure_id").alias("active_exposures"),
                F.avg("severity").alias("avg_severity_active")))
    joined = new.join(act, "exposure_class", "full")
    return (joined.select(
        "exposure_class",
        F.coalesce("new_exposures", F.lit(0)).alias("new_exposures"),
        F.coalesce("new_unique_exposures", F.lit(0)).alias("new_unique_exposures"),
        F.coalesce("active_exposures", F.lit(0)).alias("active_exposures"),
        F.coalesce("avg_severity_new", F.lit(0.0)).alias("avg_severity_new"),
        F.coalesce("avg_severity_active", F.lit(0.0)).alias("avg_severity_active"),
        (F.coalesce("new_exposures", F.lit(0)) + F.coalesce("active_exposures", F.lit(0)))
        .alias("total_count"))
        .orderBy(F.desc("total_count"), "exposure_class"))


CLASS_DISTRIBUTION_SQL = """
WITH new AS (
  SELECT exposure_class, count(*) AS new_exposures,
         count(DISTINCT exposure_id) AS new_unique_exposures, avg(severity) AS avg_severity_new
  FROM exposure_events
  WHERE event_action = 'exposure_opened'
    AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY exposure_class),
act AS (
  SELECT exposure_class, count(DISTINCT exposure_id) AS active_exposures,
         avg(severity) AS avg_severity_active
  FROM exposures_current
  WHERE status IN ('open', 'observed')
    AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY exposure_class)
SELECT coalesce(n.exposure_class, a.exposure_class) AS exposure_class,
       coalesce(new_exposures, 0) AS new_exposures,
       coalesce(new_unique_exposures, 0) AS new_unique_exposures,
       coalesce(active_exposures, 0) AS active_exposures,
       coalesce(avg_severity_new, 0)::DOUBLE AS avg_severity_new,
       coalesce(avg_severity_active, 0)::DOUBLE AS avg_severity_active,
       coalesce(new_exposures, 0) + coalesce(active_exposures, 0) AS total_count
FROM new n FULL OUTER JOIN act a ON n.exposure_class = a.exposure_class
ORDER BY total_count DESC, exposure_class
"""


# ------------------------------------------------------------------ offices


def top_offices_by_risk(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The 20 offices with the highest total risk of active exposures, with bands."""
    cur = m.active(_t(spark, source).current, as_of)
    keys = ["office_id", "office_name", "office_region"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("exposure_id").alias("active_exposures"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 F.max("risk_score").alias("max_risk_score"),
                 F.sum("severity").alias("total_severity"),
                 F.avg("severity").alias("avg_severity"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"),
                 m.low_count().alias("low_count"))
            .orderBy(F.desc_nulls_last("total_risk_score"), *keys)
            .limit(20))


TOP_OFFICES_BY_RISK_SQL = """
SELECT office_id, office_name, office_region,
       count(DISTINCT exposure_id) AS active_exposures, count(DISTINCT asset_id) AS affected_assets,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score, sum(severity)::BIGINT AS total_severity,
       avg(severity) AS avg_severity,
       count(*) FILTER (WHERE severity >= 90) AS critical_count,
       count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count,
       count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count,
       count(*) FILTER (WHERE severity < 40) AS low_count
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY office_id, office_name, office_region
ORDER BY total_risk_score DESC NULLS LAST, office_id NULLS FIRST, office_name NULLS FIRST,
         office_region NULLS FIRST
LIMIT 20
"""


def top_offices_by_incidence(spark: SparkSession, source, *,
                             as_of: datetime = AS_OF) -> DataFrame:
    """The 20 offices with the highest risk from exposure-opened events in 30 days."""
    ev = m.new_events(_t(spark, source).events, as_of, 30)
    return (ev.groupBy("office_id")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.sum("severity").alias("total_severity"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"))
            .orderBy(F.desc_nulls_last("total_risk_score"), "office_id")
            .limit(20))


TOP_OFFICES_BY_INCIDENCE_SQL = """
SELECT office_id, count(*) AS new_exposure_count, count(DISTINCT exposure_id) AS unique_exposures,
       sum(severity)::BIGINT AS total_severity, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
       count(*) FILTER (WHERE severity >= 90) AS critical_count,
       count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count,
       count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count
FROM exposure_events
WHERE event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY office_id
ORDER BY total_risk_score DESC NULLS LAST, office_id
LIMIT 20
"""


def weekly_risk_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Weekly new-exposure counts, severity and risk per office over 90 days."""
    ev = m.new_events(_t(spark, source).events, as_of, 90)
    return (ev.groupBy(m.utc_week_start(F.col("timestamp")).alias("week_start"), "office_id")
            .agg(F.count(F.lit(1)).alias("new_exposures"),
                 F.sum("severity").alias("total_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"))
            .orderBy(F.desc("week_start"), F.desc("total_risk_score"), "office_id"))


WEEKLY_RISK_BY_OFFICE_SQL = """
SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start,
       office_id, count(*) AS new_exposures, sum(severity)::BIGINT AS total_severity,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score
FROM exposure_events
WHERE event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 90 DAY
GROUP BY 1, 2
ORDER BY week_start DESC, total_risk_score DESC NULLS LAST, office_id
"""


# -------------------------------------------------------------- dwell times


def dwell_detail(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The 100 current exposures with the longest dwell time, with age."""
    cur = m.timed(_t(spark, source).current)
    return (cur.select("exposure_id", "exposure_class", "status", "office_id", "office_name",
                       "asset_id", "asset_hostname", "first_seen", "last_seen", "severity",
                       "risk_score", m.dwell_hours().alias("dwell_time_hours"),
                       m.dwell_days().alias("dwell_time_days"),
                       m.age_days(as_of).alias("age_days"))
            .orderBy(F.desc("dwell_time_hours"), "office_id", "exposure_id")
            .limit(100))


DWELL_DETAIL_SQL = """
SELECT exposure_id, exposure_class, status, office_id, office_name, asset_id, asset_hostname,
       first_seen, last_seen, severity, risk_score,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0::DOUBLE AS dwell_time_hours,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE AS dwell_time_days,
       (epoch_us(TIMESTAMPTZ '2025-10-01 00:00:00+00') - epoch_us(first_seen))
         / 86400000000.0::DOUBLE AS age_days
FROM exposures_current
WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
ORDER BY dwell_time_hours DESC, office_id, exposure_id
LIMIT 100
"""


def dwell_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Dwell statistics per class with the exact (interpolated) median.

    :func:`exposurelens.plans.lookups.dwell_by_class_approx` needs one pass less.
    """
    cur = m.timed(_t(spark, source).current).select(
        "exposure_class", m.dwell_hours().alias("h"), m.dwell_days().alias("d"))
    stats = (cur.groupBy("exposure_class")
             .agg(F.count(F.lit(1)).alias("exposure_count"),
                  F.avg("h").alias("avg_dwell_hours"),
                  F.avg("d").alias("avg_dwell_days"),
                  F.min("h").alias("min_dwell_hours"),
                  F.max("h").alias("max_dwell_hours")))
    return (with_median(stats, cur, ["exposure_class"], F.col("h"), "median_dwell_hours")
            .select("exposure_class", "exposure_count", "avg_dwell_hours", "avg_dwell_days",
                    "median_dwell_hours", "min_dwell_hours", "max_dwell_hours")
            .orderBy(F.desc("avg_dwell_hours"), "exposure_class"))


DWELL_BY_CLASS_SQL = """
WITH t AS (
  SELECT exposure_class,
         (epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0::DOUBLE AS h,
         (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE AS d
  FROM exposures_current
  WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen)
SELECT exposure_class, count(*) AS exposure_count, avg(h) AS avg_dwell_hours,
       avg(d) AS avg_dwell_days, quantile_cont(h, 0.5) AS median_dwell_hours,
       min(h) AS min_dwell_hours, max(h) AS max_dwell_hours
FROM t GROUP BY exposure_class
ORDER BY avg_dwell_hours DESC, exposure_class
"""


def dwell_by_office(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Dwell statistics per office with the exact median in days."""
    cur = m.timed(_t(spark, source).current).select(
        "office_id", "office_name", m.dwell_days().alias("d"))
    stats = (cur.groupBy("office_id", "office_name")
             .agg(F.count(F.lit(1)).alias("exposure_count"),
                  F.avg("d").alias("avg_dwell_days"),
                  F.max("d").alias("max_dwell_days")))
    return (with_median(stats, cur, ["office_id", "office_name"], F.col("d"), "median_dwell_days")
            .select("office_id", "office_name", "exposure_count", "avg_dwell_days",
                    "median_dwell_days", "max_dwell_days")
            .orderBy(F.desc("avg_dwell_days"), "office_id", "office_name"))


DWELL_BY_OFFICE_SQL = """
WITH t AS (
  SELECT office_id, office_name,
         (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE AS d
  FROM exposures_current
  WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen)
SELECT office_id, office_name, count(*) AS exposure_count, avg(d) AS avg_dwell_days,
       quantile_cont(d, 0.5) AS median_dwell_days, max(d) AS max_dwell_days
FROM t GROUP BY office_id, office_name
ORDER BY avg_dwell_days DESC, office_id NULLS FIRST, office_name NULLS FIRST
"""


def time_to_remediation(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The 100 closed exposures that took longest from first to last sighting."""
    cur = m.timed(_t(spark, source).current).where(F.col("status").isin(*m.CLOSED_STATUSES))
    return (cur.select("exposure_id", "exposure_class", "office_id", "office_name", "first_seen",
                       "last_seen", "severity",
                       m.dwell_days().alias("time_to_remediation_days"))
            .orderBy(F.desc("time_to_remediation_days"), "office_id", "exposure_id")
            .limit(100))


TIME_TO_REMEDIATION_SQL = """
SELECT exposure_id, exposure_class, office_id, office_name, first_seen, last_seen, severity,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE
         AS time_to_remediation_days
FROM exposures_current
WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen
  AND status IN ('resolved', 'suppressed')
ORDER BY time_to_remediation_days DESC, office_id, exposure_id
LIMIT 100
"""


def _exposure_hours(cur: DataFrame, *keys) -> DataFrame:
    timed = m.timed(cur).select(*keys, m.dwell_hours().alias("h"), m.dwell_days().alias("d"))
    return (timed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("exposure_count"),
                 F.sum("h").alias("total_exposure_hours"),
                 F.sum("d").alias("total_exposure_days"),
                 F.avg("h").alias("avg_exposure_hours")))


def exposure_hours_by_office(spark: SparkSession, source, *,
                             as_of: datetime = AS_OF) -> DataFrame:
    """Total and average exposure hours per office."""
    return (_exposure_hours(_t(spark, source).current, "office_id", "office_name")
            .orderBy(F.desc("total_exposure_hours"), "office_id", "office_name"))


_HOURS_CTE = """
WITH t AS (
  SELECT *, (epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0::DOUBLE AS h,
         (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE AS d,
         CASE WHEN severity >= 90 THEN 'Critical (90-100)' WHEN severity >= 70 THEN 'High (70-89)'
              WHEN severity >= 40 THEN 'Medium (40-69)' ELSE 'Low (0-39)' END AS severity_band
  FROM exposures_current
  WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen)
"""

EXPOSURE_HOURS_BY_OFFICE_SQL = _HOURS_CTE + """
SELECT office_id, office_name, count(*) AS exposure_count, sum(h) AS total_exposure_hours,
       sum(d) AS total_exposure_days, avg(h) AS avg_exposure_hours
FROM t GROUP BY office_id, office_name
ORDER BY total_exposure_hours DESC, office_id NULLS FIRST, office_name NULLS FIRST
"""


def exposure_hours_by_class(spark: SparkSession, source, *,
                            as_of: datetime = AS_OF) -> DataFrame:
    """Total and average exposure hours per class."""
    return (_exposure_hours(_t(spark, source).current, "exposure_class")
            .orderBy(F.desc("total_exposure_hours"), "exposure_class"))


EXPOSURE_HOURS_BY_CLASS_SQL = _HOURS_CTE + """
SELECT exposure_class, count(*) AS exposure_count, sum(h) AS total_exposure_hours,
       sum(d) AS total_exposure_days, avg(h) AS avg_exposure_hours
FROM t GROUP BY exposure_class
ORDER BY total_exposure_hours DESC, exposure_class
"""


def exposure_hours_by_band(spark: SparkSession, source, *,
                           as_of: datetime = AS_OF) -> DataFrame:
    """Total and average exposure hours per severity band."""
    cur = _t(spark, source).current.withColumn("severity_band", m.band_label(True))
    return (_exposure_hours(cur, "severity_band")
            .orderBy(F.desc("total_exposure_hours"), "severity_band"))


EXPOSURE_HOURS_BY_BAND_SQL = _HOURS_CTE + """
SELECT severity_band, count(*) AS exposure_count, sum(h) AS total_exposure_hours,
       sum(d) AS total_exposure_days, avg(h) AS avg_exposure_hours
FROM t GROUP BY severity_band
ORDER BY total_exposure_hours DESC, severity_band
"""


def risk_time_matrix(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Top 50 office, class and band cells by risk-weighted exposure hours."""
    keys = ["office_id", "office_name", "exposure_class", "severity_band"]
    timed = (m.timed(_t(spark, source).current)
             .select("office_id", "office_name", "exposure_class",
                     m.band_label(False).alias("severity_band"), m.dwell_hours().alias("h"),
                     F.coalesce(F.col("risk_score"), F.col("severity").cast("double"))
                     .alias("weight")))
    return (timed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("exposure_count"),
                 F.sum("h").alias("total_exposure_hours"),
                 F.avg("h").alias("avg_exposure_hours"),
                 F.sum(F.col("h") * F.col("weight")).alias("risk_weighted_exposure_hours"))
            .orderBy(F.desc("risk_weighted_exposure_hours"), *keys)
            .limit(50))


RISK_TIME_MATRIX_SQL = """
WITH t AS (
  SELECT office_id, office_name, exposure_class,
         CASE WHEN severity >= 90 THEN 'Critical' WHEN severity >= 70 THEN 'High'
              WHEN severity >= 40 THEN 'Medium' ELSE 'Low' END AS severity_band,
         (epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0::DOUBLE AS h,
         coalesce(risk_score, severity::DOUBLE) AS w
  FROM exposures_current
  WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL AND last_seen >= first_seen)
SELECT office_id, office_name, exposure_class, severity_band, count(*) AS exposure_count,
       sum(h) AS total_exposure_hours, avg(h) AS avg_exposure_hours,
       sum(h * w) AS risk_weighted_exposure_hours
FROM t GROUP BY ALL
ORDER BY risk_weighted_exposure_hours DESC, office_id NULLS FIRST, office_name NULLS FIRST,
         exposure_class, severity_band
LIMIT 50
"""


# --------------------------------------------------------------------- misc


def top_unknown_ports(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The ten ports most often seen on unclassified services, any status."""
    cur = _t(spark, source).current.where(
        (F.col("exposure_class") == "unknown_service_exposed") & F.col("dst_port").isNotNull())
    return (cur.groupBy("dst_port").agg(F.count(F.lit(1)).alias("port_count"))
            .orderBy(F.desc("port_count"), "dst_port").limit(10))


TOP_UNKNOWN_PORTS_SQL = """
SELECT dst_port, count(*) AS port_count
FROM exposures_current
WHERE exposure_class = 'unknown_service_exposed' AND dst_port IS NOT NULL
GROUP BY dst_port
ORDER BY port_count DESC, dst_port
LIMIT 10
"""


def exposure_lifecycle(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """Per exposure, first opening and the time and kind of its closure; 100 newest."""
    ev = _t(spark, source).events.where(
        F.col("event_action").isin(m.OPENED, m.RESOLVED, m.SUPPRESSED))
    action, ts = F.col("event_action"), F.col("timestamp")
    keys = ["exposure_id", "office_id", "exposure_class"]
    grouped = (ev.groupBy(*keys)
               .agg(F.min(F.when(action == m.OPENED, ts)).alias("opened_at"),
                    F.max(F.when(action == m.RESOLVED, ts)).alias("resolved_at"),
                    F.max(F.when(action == m.SUPPRESSED, ts)).alias("suppressed_at")))
    closed_at = F.coalesce("resolved_at", "suppressed_at")
    return (grouped.select(
        *keys, "opened_at", closed_at.alias("closed_at"),
        F.when(F.col("resolved_at").isNotNull(), "resolved")
        .when(F.col("suppressed_at").isNotNull(), "suppressed")
        .otherwise("still_open").alias("closure_type"),
        (m.micros_between(F.col("opened_at"), closed_at) / F.lit(float(m.MICROS_PER_DAY)))
        .alias("time_to_close_days"))
        .orderBy(F.desc_nulls_last("opened_at"), *keys)
        .limit(100))


EXPOSURE_LIFECYCLE_SQL = """
WITH g AS (
  SELECT exposure_id, office_id, exposure_class,
         min(CASE WHEN event_action = 'exposure_opened' THEN "timestamp" END) AS opened_at,
         max(CASE WHEN event_action = 'exposure_resolved' THEN "timestamp" END) AS resolved_at,
         max(CASE WHEN event_action = 'exposure_suppressed' THEN "timestamp" END) AS suppressed_at
  FROM exposure_events
  WHERE event_action IN ('exposure_opened', 'exposure_resolved', 'exposure_suppressed')
  GROUP BY exposure_id, office_id, exposure_class)
SELECT exposure_id, office_id, exposure_class, opened_at,
       coalesce(resolved_at, suppressed_at) AS closed_at,
       CASE WHEN resolved_at IS NOT NULL THEN 'resolved'
            WHEN suppressed_at IS NOT NULL THEN 'suppressed' ELSE 'still_open' END AS closure_type,
       (epoch_us(coalesce(resolved_at, suppressed_at)) - epoch_us(opened_at))
         / 86400000000.0::DOUBLE AS time_to_close_days
FROM g
ORDER BY opened_at DESC NULLS LAST, exposure_id, office_id, exposure_class
LIMIT 100
"""


def asset_risk_profile(spark: SparkSession, source, *, as_of: datetime = AS_OF) -> DataFrame:
    """The 50 machines with the most live exposures, with class diversity and risk."""
    cur = _t(spark, source).current
    keys = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "office_id", "office_name"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("exposure_id").alias("total_exposures"),
                 F.count_distinct(F.when(m.is_live(), F.col("exposure_id")))
                 .alias("active_exposures"),
                 F.count_distinct("exposure_class").alias("exposure_class_count"),
                 F.max("severity").alias("max_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"))
            .orderBy(F.desc("active_exposures"), F.desc_nulls_last("total_risk_score"), *keys)
            .limit(50))


ASSET_RISK_PROFILE_SQL = """
SELECT asset_id, asset_hostname, asset_ip, asset_os, office_id, office_name,
       count(DISTINCT exposure_id) AS total_exposures,
       count(DISTINCT CASE WHEN status IN ('open', 'observed') THEN exposure_id END)
         AS active_exposures,
       count(DISTINCT exposure_class) AS exposure_class_count, max(severity) AS max_severity,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score
FROM exposures_current
GROUP BY ALL
ORDER BY active_exposures DESC, total_risk_score DESC NULLS LAST, asset_id NULLS FIRST,
         asset_hostname NULLS FIRST, asset_ip NULLS FIRST, asset_os NULLS FIRST,
         office_id NULLS FIRST, office_name NULLS FIRST
LIMIT 50
"""
