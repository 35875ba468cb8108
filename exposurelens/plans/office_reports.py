"""Reports for one office's owner.

Each report takes an optional ``office_id``; without it the report covers all
rows. The office predicate is applied to every input before anything else, so
it reaches the Parquet scan and prunes row groups of the other offices.

Beside each report is a DuckDB statement (for all offices) computing the same
answer; the test-suite runs both and compares them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import measures as m
from ..operators.medians import with_median
from ..functions.stages import materialized
from ..sources.tables import resolve

AS_OF = m.AS_OF

_ACTIVE = """status IN ('open', 'observed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY"""
_NEW = """event_action = 'exposure_opened'
  AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL {days} DAY"""
_AGE = """(epoch_us(TIMESTAMPTZ '2025-10-01 00:00:00+00') - epoch_us(first_seen))
         / 86400000000.0::DOUBLE"""
_DWELL_D = "(epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0::DOUBLE"
_DWELL_H = "(epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0::DOUBLE"
_BANDS = """count(*) FILTER (WHERE severity >= 90) AS critical_count,
       count(*) FILTER (WHERE severity >= 70 AND severity < 90) AS high_count"""
_MEDIUM = "count(*) FILTER (WHERE severity >= 40 AND severity < 70) AS medium_count"
_LOW = "count(*) FILTER (WHERE severity < 40) AS low_count"


def _current(spark, source, office_id):
    return m.for_office(resolve(spark, source).current, office_id)


def _events(spark, source, office_id):
    return m.for_office(resolve(spark, source).events, office_id)


def _list_sql(col: str, alias: str) -> str:
    return f"string_agg(DISTINCT {col}, ', ' ORDER BY {col}) AS {alias}"


# ------------------------------------------------------------------ overview


def office_overview(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                    office_id: str | None = None) -> DataFrame:
    """Headline numbers of an office's active exposures, with severity bands."""
    cur = m.active(_current(spark, source, office_id), as_of)
    return (cur.groupBy("office_id", "office_name", "office_region")
            .agg(F.count_distinct("exposure_id").alias("total_active_exposures"),
                 F.count_distinct("asset_id").alias("exposed_assets"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"),
                 m.low_count().alias("low_count"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 F.max("risk_score").alias("max_risk_score"),
                 F.avg("severity").alias("avg_severity"),
                 F.max("severity").alias("max_severity")))


OFFICE_OVERVIEW_SQL = f"""
SELECT office_id, office_name, office_region,
       count(DISTINCT exposure_id) AS total_active_exposures,
       count(DISTINCT asset_id) AS exposed_assets, {_BANDS}, {_MEDIUM}, {_LOW},
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score, avg(severity) AS avg_severity,
       max(severity) AS max_severity
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY office_id, office_name, office_region
"""


def office_daily_trend(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                       office_id: str | None = None) -> DataFrame:
    """Daily new-exposure trend over 90 days."""
    ev = m.new_events(_events(spark, source, office_id), as_of, 90)
    return (ev.groupBy(m.utc_date(F.col("timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("new_exposures"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("daily_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"))
            .orderBy(F.desc("date")))


OFFICE_DAILY_TREND_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS new_exposures,
       count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT asset_id) AS affected_assets,
       avg(severity) AS avg_severity, sum(risk_score) AS daily_risk_score, {_BANDS}, {_MEDIUM}
FROM exposure_events
WHERE {_NEW.format(days=90)}
GROUP BY 1
ORDER BY date DESC
"""


def office_weekly_trend(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                        office_id: str | None = None) -> DataFrame:
    """Weekly new-exposure trend over 180 days (weeks start Monday 00:00 UTC)."""
    ev = m.new_events(_events(spark, source, office_id), as_of, 180)
    return (ev.groupBy(m.utc_week_start(F.col("timestamp")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("new_exposures"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("weekly_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc("week_start")))


OFFICE_WEEKLY_TREND_SQL = f"""
SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start,
       count(*) AS new_exposures, count(DISTINCT exposure_id) AS unique_exposures,
       count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
       sum(risk_score) AS weekly_risk_score, {_BANDS}
FROM exposure_events
WHERE {_NEW.format(days=180)}
GROUP BY 1
ORDER BY week_start DESC
"""


# ------------------------------------------------------------------ machines


def machines_by_risk(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                     office_id: str | None = None) -> DataFrame:
    """The 20 machines with the highest total risk of active exposures."""
    cur = m.active(_current(spark, source, office_id), as_of)
    keys = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("exposure_id").alias("total_exposures"),
                 F.count_distinct("exposure_id").alias("active_exposures"),
                 F.count_distinct("exposure_class").alias("exposure_class_count"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"),
                 F.max("severity").alias("max_severity"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 F.min("first_seen").alias("first_exposure_date"),
                 F.max("last_seen").alias("last_exposure_date"))
            .orderBy(F.desc_nulls_last("total_risk_score"), *keys)
            .limit(20))


MACHINES_BY_RISK_SQL = f"""
SELECT asset_id, asset_hostname, asset_ip, asset_os, asset_managed,
       count(DISTINCT exposure_id) AS total_exposures,
       count(DISTINCT exposure_id) AS active_exposures,
       count(DISTINCT exposure_class) AS exposure_class_count, {_BANDS}, {_MEDIUM},
       max(severity) AS max_severity, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
       min(first_seen) AS first_exposure_date, max(last_seen) AS last_exposure_date
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY ALL
ORDER BY total_risk_score DESC NULLS LAST, asset_id NULLS FIRST, asset_hostname NULLS FIRST,
         asset_ip NULLS FIRST, asset_os NULLS FIRST, asset_managed NULLS FIRST
LIMIT 20
"""


def machines_by_count(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                      office_id: str | None = None) -> DataFrame:
    """The 20 machines with the most active exposures, listing their classes."""
    cur = m.active(_current(spark, source, office_id), as_of)
    keys = ["asset_id", "asset_hostname", "asset_ip", "asset_os"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("exposure_id").alias("active_exposures"),
                 m.distinct_list("exposure_class").alias("exposure_classes"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.max("severity").alias("max_severity"),
                 F.avg("severity").alias("avg_severity"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc("active_exposures"), F.desc_nulls_last("total_risk_score"), *keys)
            .limit(20))


MACHINES_BY_COUNT_SQL = f"""
SELECT asset_id, asset_hostname, asset_ip, asset_os,
       count(DISTINCT exposure_id) AS active_exposures,
       {_list_sql('exposure_class', 'exposure_classes')},
       sum(risk_score) AS total_risk_score, max(severity) AS max_severity,
       avg(severity) AS avg_severity, {_BANDS}
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY ALL
ORDER BY active_exposures DESC, total_risk_score DESC NULLS LAST, asset_id NULLS FIRST,
         asset_hostname NULLS FIRST, asset_ip NULLS FIRST, asset_os NULLS FIRST
LIMIT 20
"""


# --------------------------------------------------------------------- ports


def common_ports(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                 office_id: str | None = None) -> DataFrame:
    """The 20 most common ports of active exposures with protocols, services and bands."""
    cur = m.active(_current(spark, source, office_id), as_of).where(F.col("dst_port").isNotNull())
    return (cur.groupBy("dst_port")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 m.distinct_list("protocol").alias("protocols"),
                 m.distinct_list("transport").alias("transports"),
                 F.avg("severity").alias("avg_severity"),
                 F.max("severity").alias("max_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"),
                 F.count_distinct("service_name").alias("unique_services"),
                 m.distinct_list("service_name").alias("service_names"))
            .orderBy(F.desc("exposure_count"), F.desc_nulls_last("total_risk_score"), "dst_port")
            .limit(20))


COMMON_PORTS_SQL = f"""
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS affected_assets,
       {_list_sql('protocol', 'protocols')}, {_list_sql('transport', 'transports')},
       avg(severity) AS avg_severity, max(severity) AS max_severity,
       sum(risk_score) AS total_risk_score, avg(risk_score) AS avg_risk_score,
       {_BANDS}, {_MEDIUM}, count(DISTINCT service_name) AS unique_services,
       {_list_sql('service_name', 'service_names')}
FROM exposures_current
WHERE {_ACTIVE} AND dst_port IS NOT NULL
GROUP BY dst_port
ORDER BY exposure_count DESC, total_risk_score DESC NULLS LAST, dst_port
LIMIT 20
"""


def high_risk_ports(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                    office_id: str | None = None) -> DataFrame:
    """The 20 ports carrying the most risk among high and critical active exposures."""
    cur = (m.active(_current(spark, source, office_id), as_of)
           .where(F.col("dst_port").isNotNull() & (F.col("severity") >= 70)))
    return (cur.groupBy("dst_port")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 m.distinct_list("service_name").alias("services"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc_nulls_last("total_risk_score"), F.desc("critical_count"), "dst_port")
            .limit(20))


HIGH_RISK_PORTS_SQL = f"""
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS affected_assets, {_list_sql('service_name', 'services')},
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, {_BANDS}
FROM exposures_current
WHERE {_ACTIVE} AND dst_port IS NOT NULL AND severity >= 70
GROUP BY dst_port
ORDER BY total_risk_score DESC NULLS LAST, critical_count DESC, dst_port
LIMIT 20
"""


def port_detail(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                office_id: str | None = None) -> DataFrame:
    """Every active exposure with a port, with its machine and service."""
    cur = m.active(_current(spark, source, office_id), as_of).where(F.col("dst_port").isNotNull())
    return (cur.select("office_id", "exposure_id", "dst_port", "protocol", "asset_id",
                       "asset_hostname", "asset_ip", "exposure_class", "service_name",
                       "service_product", "service_version", "severity", "risk_score",
                       "first_seen", "last_seen")
            .orderBy("dst_port", F.desc("severity"), "office_id", "exposure_id"))


PORT_DETAIL_SQL = f"""
SELECT office_id, exposure_id, dst_port, protocol, asset_id, asset_hostname, asset_ip,
       exposure_class, service_name, service_product, service_version, severity, risk_score,
       first_seen, last_seen
FROM exposures_current
WHERE {_ACTIVE} AND dst_port IS NOT NULL
ORDER BY dst_port, severity DESC, office_id, exposure_id
"""


def unknown_ports(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                  office_id: str | None = None) -> DataFrame:
    """Ports of active exposures that no rule classified, with the services detected there."""
    cur = (m.active(_current(spark, source, office_id), as_of)
           .where(F.col("dst_port").isNotNull()
                  & (F.col("exposure_class") == "unknown_service_exposed")))
    return (cur.groupBy("dst_port")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 m.distinct_list("service_name").alias("detected_services"))
            .orderBy(F.desc("exposure_count"), F.desc("total_risk_score"), "dst_port"))


UNKNOWN_PORTS_SQL = f"""
SELECT dst_port, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score, {_list_sql('service_name', 'detected_services')}
FROM exposures_current
WHERE {_ACTIVE} AND dst_port IS NOT NULL AND exposure_class = 'unknown_service_exposed'
GROUP BY dst_port
ORDER BY exposure_count DESC, total_risk_score DESC NULLS LAST, dst_port
"""


# ------------------------------------------------------------------- classes


def office_active_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                           office_id: str | None = None) -> DataFrame:
    """Active exposures per class, with severity bands and risk."""
    cur = m.active(_current(spark, source, office_id), as_of)
    return (cur.groupBy("exposure_class")
            .agg(F.count_distinct("exposure_id").alias("active_exposure_count"),
                 F.count_distinct("asset_id").alias("assets_affected"),
                 F.avg("severity").alias("avg_severity"),
                 F.max("severity").alias("max_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"),
                 m.medium_count().alias("medium_count"))
            .orderBy(F.desc("total_risk_score"), F.desc("active_exposure_count"),
                     "exposure_class"))


OFFICE_ACTIVE_BY_CLASS_SQL = f"""
SELECT exposure_class, count(DISTINCT exposure_id) AS active_exposure_count,
       count(DISTINCT asset_id) AS assets_affected, avg(severity) AS avg_severity,
       max(severity) AS max_severity, sum(risk_score) AS total_risk_score,
       avg(risk_score) AS avg_risk_score, {_BANDS}, {_MEDIUM}
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY exposure_class
ORDER BY total_risk_score DESC NULLS LAST, active_exposure_count DESC, exposure_class
"""


def office_new_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                        office_id: str | None = None) -> DataFrame:
    """Exposure-opened events per class over 30 days."""
    ev = m.new_events(_events(spark, source, office_id), as_of, 30)
    return (ev.groupBy("exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.count_distinct("asset_id").alias("assets_affected"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc("total_risk_score"), F.desc("new_exposure_count"), "exposure_class"))


OFFICE_NEW_BY_CLASS_SQL = f"""
SELECT exposure_class, count(*) AS new_exposure_count,
       count(DISTINCT exposure_id) AS unique_exposures, count(DISTINCT asset_id) AS assets_affected,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score, {_BANDS}
FROM exposure_events
WHERE {_NEW.format(days=30)}
GROUP BY exposure_class
ORDER BY total_risk_score DESC NULLS LAST, new_exposure_count DESC, exposure_class
"""


def class_weekly_trend(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                       office_id: str | None = None) -> DataFrame:
    """Weekly exposure-opened events per class over 90 days."""
    ev = m.new_events(_events(spark, source, office_id), as_of, 90)
    return (ev.groupBy(m.utc_week_start(F.col("timestamp")).alias("week_start"), "exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposures"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("weekly_risk_score"))
            .orderBy(F.desc("week_start"), F.desc("weekly_risk_score"), "exposure_class"))


CLASS_WEEKLY_TREND_SQL = f"""
SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start,
       exposure_class, count(*) AS new_exposures, avg(severity) AS avg_severity,
       sum(risk_score) AS weekly_risk_score
FROM exposure_events
WHERE {_NEW.format(days=90)}
GROUP BY 1, 2
ORDER BY week_start DESC, weekly_risk_score DESC NULLS LAST, exposure_class
"""


# ------------------------------------------------------------------ services


def service_summary(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                    office_id: str | None = None) -> DataFrame:
    """Active exposures per named service and product, with ports and versions."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        F.col("service_name").isNotNull())
    return (cur.groupBy("service_name", "service_product")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("assets_running_service"),
                 F.count_distinct("dst_port").alias("ports_used"),
                 F.count_distinct("service_version").alias("version_count"),
                 m.distinct_list("service_version").alias("versions"),
                 F.avg("severity").alias("avg_severity"),
                 F.max("severity").alias("max_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc("total_risk_score"), F.desc("exposure_count"), "service_name",
                     "service_product"))


SERVICE_SUMMARY_SQL = f"""
SELECT service_name, service_product, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS assets_running_service, count(DISTINCT dst_port) AS ports_used,
       count(DISTINCT service_version) AS version_count,
       {_list_sql('service_version', 'versions')}, avg(severity) AS avg_severity,
       max(severity) AS max_severity, sum(risk_score) AS total_risk_score, {_BANDS}
FROM exposures_current
WHERE {_ACTIVE} AND service_name IS NOT NULL
GROUP BY service_name, service_product
ORDER BY total_risk_score DESC NULLS LAST, exposure_count DESC, service_name,
         service_product NULLS FIRST
"""


def service_detail(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                   office_id: str | None = None) -> DataFrame:
    """Every active exposure with a named service, with its auth and TLS state."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        F.col("service_name").isNotNull())
    return (cur.select("office_id", "exposure_id", "service_name", "service_product",
                       "service_version", "dst_port", "protocol", "asset_id", "asset_hostname",
                       "asset_ip", "exposure_class", "severity", "risk_score", "service_auth",
                       "service_tls", "first_seen", "last_seen")
            .orderBy(F.desc("severity"), F.desc_nulls_last("risk_score"), "office_id",
                     "exposure_id"))


SERVICE_DETAIL_SQL = f"""
SELECT office_id, exposure_id, service_name, service_product, service_version, dst_port,
       protocol, asset_id, asset_hostname, asset_ip, exposure_class, severity, risk_score,
       service_auth, service_tls, first_seen, last_seen
FROM exposures_current
WHERE {_ACTIVE} AND service_name IS NOT NULL
ORDER BY severity DESC, risk_score DESC NULLS LAST, office_id, exposure_id
"""


def _service_exposure(cur: DataFrame) -> DataFrame:
    keys = ["service_name", "service_product", "dst_port"]
    return (cur.groupBy(*keys)
            .agg(F.count_distinct("asset_id").alias("exposed_assets"),
                 F.count_distinct("exposure_id").alias("exposure_count"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("total_risk_score"), *keys))


def services_without_auth(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                          office_id: str | None = None) -> DataFrame:
    """Active services that need no authentication, per service, product and port."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        F.col("service_auth") == "not_required")
    return _service_exposure(cur)


_SERVICE_EXPOSURE_SQL = f"""
SELECT service_name, service_product, dst_port, count(DISTINCT asset_id) AS exposed_assets,
       count(DISTINCT exposure_id) AS exposure_count, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE {_ACTIVE} AND {{cond}}
GROUP BY service_name, service_product, dst_port
ORDER BY total_risk_score DESC NULLS LAST, service_name NULLS FIRST,
         service_product NULLS FIRST, dst_port NULLS FIRST
"""

SERVICES_WITHOUT_AUTH_SQL = _SERVICE_EXPOSURE_SQL.format(cond="service_auth = 'not_required'")


def services_without_tls(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                         office_id: str | None = None) -> DataFrame:
    """Active services known to run without TLS (unknown TLS is excluded)."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        F.col("service_tls") == F.lit(False))
    return _service_exposure(cur)


SERVICES_WITHOUT_TLS_SQL = _SERVICE_EXPOSURE_SQL.format(cond="service_tls = false")


# -------------------------------------------------------------------- assets


def _payload_assets(events: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct scanned machines of 30 days, described from each event's payload."""
    recent = m.events_since(events, as_of, 30).select(
        "asset_id", "raw_payload_json")
    parsed = materialized(recent, F.from_json(
        F.col("raw_payload_json"),
        "target STRUCT<asset: STRUCT<hostname: STRING, ip: ARRAY<STRING>, os: STRING, "
        "managed: BOOLEAN>>").getField("target").getField("asset").alias("_asset"))
    asset = F.col("_asset")
    return (parsed
            .select("asset_id",
                    asset.getField("hostname").alias("asset_hostname"),
                    F.try_element_at(asset.getField("ip"), F.lit(1)).alias("asset_ip"),
                    asset.getField("os").alias("asset_os"),
                    asset.getField("managed").alias("asset_managed"))
            .distinct())


_PAYLOAD_ASSETS_SQL = """
scanned AS (
  SELECT DISTINCT asset_id,
         CASE WHEN json_valid(raw_payload_json)
              THEN json_extract_string(raw_payload_json, '$.target.asset.hostname') END
           AS asset_hostname,
         CASE WHEN json_valid(raw_payload_json)
              THEN json_extract_string(raw_payload_json, '$.target.asset.ip[0]') END AS asset_ip,
         CASE WHEN json_valid(raw_payload_json)
              THEN json_extract_string(raw_payload_json, '$.target.asset.os') END AS asset_os,
         CASE WHEN json_valid(raw_payload_json)
              THEN TRY_CAST(json_extract_string(raw_payload_json, '$.target.asset.managed')
                            AS BOOLEAN) END AS asset_managed
  FROM exposure_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY)"""


def asset_coverage(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                   office_id: str | None = None) -> DataFrame:
    """How many recently scanned machines carry active exposures, and how many are managed."""
    scanned = _payload_assets(_events(spark, source, office_id), as_of)
    exposed = (m.active(_current(spark, source, office_id), as_of)
               .select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
               .withColumn("is_exposed", F.lit(True)))
    joined = scanned.join(exposed, "asset_id", "left")
    return (joined.agg(
        F.count_distinct("asset_id").alias("total_scanned_assets"),
        F.count_distinct(F.when(F.col("is_exposed"), F.col("asset_id"))).alias("exposed_assets"),
        F.count_distinct(F.when(F.col("asset_managed") == F.lit(True), F.col("asset_id")))
        .alias("managed_assets"),
        F.count_distinct(F.when(F.col("asset_managed") == F.lit(False), F.col("asset_id")))
        .alias("unmanaged_assets"))
        .select("total_scanned_assets", "exposed_assets",
                m.rate_pct(F.col("exposed_assets"), F.col("total_scanned_assets"))
                .alias("exposure_rate_pct"),
                "managed_assets", "unmanaged_assets"))


ASSET_COVERAGE_SQL = f"""
WITH {_PAYLOAD_ASSETS_SQL},
exposed AS (
  SELECT DISTINCT asset_id FROM exposures_current WHERE {_ACTIVE} AND asset_id IS NOT NULL),
j AS (SELECT s.*, e.asset_id IS NOT NULL AS is_exposed
      FROM scanned s LEFT JOIN exposed e ON s.asset_id = e.asset_id)
SELECT count(DISTINCT asset_id) AS total_scanned_assets,
       count(DISTINCT CASE WHEN is_exposed THEN asset_id END) AS exposed_assets,
       round(100.0 * count(DISTINCT CASE WHEN is_exposed THEN asset_id END)
             / NULLIF(count(DISTINCT asset_id), 0), 2)::DOUBLE AS exposure_rate_pct,
       count(DISTINCT CASE WHEN asset_managed THEN asset_id END) AS managed_assets,
       count(DISTINCT CASE WHEN NOT asset_managed THEN asset_id END) AS unmanaged_assets
FROM j
"""


def asset_inventory(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                    office_id: str | None = None) -> DataFrame:
    """Every recently scanned machine marked Exposed or Clean, with active count and risk."""
    scanned = _payload_assets(_events(spark, source, office_id), as_of)
    exposure = (m.active(_current(spark, source, office_id), as_of)
                .groupBy("asset_id")
                .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                     F.sum("risk_score").alias("total_risk_score"),
                     F.max("severity").alias("max_severity"),
                     F.lit(True).alias("has_active")))
    joined = scanned.join(exposure, "asset_id", "left")
    return (joined.select(
        "asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed",
        F.when(F.col("has_active"), "Exposed").otherwise("Clean").alias("status"),
        F.coalesce("exposure_count", F.lit(0)).alias("exposure_count"),
        F.coalesce("total_risk_score", F.lit(0.0)).alias("total_risk_score_filled"),
        F.coalesce("max_severity", F.lit(0)).alias("max_severity"),
        F.col("total_risk_score").alias("_risk"), F.col("exposure_count").alias("_count"))
        .orderBy(F.desc_nulls_last("_risk"), F.desc_nulls_last("_count"), "asset_id",
                 "asset_hostname", "asset_ip", "asset_os", "asset_managed")
        .select("asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed", "status",
                "exposure_count", F.col("total_risk_score_filled").alias("total_risk_score"),
                "max_severity"))


ASSET_INVENTORY_SQL = f"""
WITH {_PAYLOAD_ASSETS_SQL},
exposure AS (
  SELECT asset_id, count(DISTINCT exposure_id) AS exposure_count,
         sum(risk_score) AS total_risk_score, max(severity) AS max_severity
  FROM exposures_current WHERE {_ACTIVE} GROUP BY asset_id)
SELECT s.asset_id, asset_hostname, asset_ip, asset_os, asset_managed,
       CASE WHEN e.asset_id IS NOT NULL THEN 'Exposed' ELSE 'Clean' END AS status,
       coalesce(exposure_count, 0) AS exposure_count,
       coalesce(total_risk_score, 0)::DOUBLE AS total_risk_score,
       coalesce(max_severity, 0) AS max_severity
FROM scanned s LEFT JOIN exposure e ON s.asset_id = e.asset_id
ORDER BY e.total_risk_score DESC NULLS LAST, e.exposure_count DESC NULLS LAST,
         s.asset_id NULLS FIRST, asset_hostname NULLS FIRST, asset_ip NULLS FIRST,
         asset_os NULLS FIRST, asset_managed NULLS FIRST
"""


def exposure_by_os(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                   office_id: str | None = None) -> DataFrame:
    """Per operating system, machines and exposures seen in 30 days, any status."""
    cur = _current(spark, source, office_id).where(
        F.col("last_seen") >= m.days_before(as_of, 30))
    return (cur.groupBy("asset_os")
            .agg(F.count_distinct("asset_id").alias("asset_count"),
                 F.count_distinct(F.when(m.is_live(), F.col("asset_id"))).alias("exposed_assets"),
                 F.count_distinct("exposure_id").alias("total_exposures"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("total_risk_score"), "asset_os"))


EXPOSURE_BY_OS_SQL = """
SELECT asset_os, count(DISTINCT asset_id) AS asset_count,
       count(DISTINCT CASE WHEN status IN ('open', 'observed') THEN asset_id END) AS exposed_assets,
       count(DISTINCT exposure_id) AS total_exposures, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY asset_os
ORDER BY total_risk_score DESC NULLS LAST, asset_os NULLS FIRST
"""


# ---------------------------------------------------------- severity lists


def critical_exposures(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                       office_id: str | None = None) -> DataFrame:
    """Every active critical exposure (severity >= 90) with age and dwell."""
    cur = m.active(_current(spark, source, office_id), as_of).where(F.col("severity") >= 90)
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "asset_ip", "dst_port", "protocol", "service_product",
                       "service_name", "severity", "risk_score", "first_seen", "last_seen",
                       m.age_days(as_of).alias("age_days"),
                       m.dwell_days().alias("dwell_time_days"))
            .orderBy(F.desc("severity"), F.desc_nulls_last("risk_score"), F.desc("age_days"),
                     "office_id", "exposure_id"))


CRITICAL_EXPOSURES_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port,
       protocol, service_product, service_name, severity, risk_score, first_seen, last_seen,
       {_AGE} AS age_days, {_DWELL_D} AS dwell_time_days
FROM exposures_current
WHERE {_ACTIVE} AND severity >= 90
ORDER BY severity DESC, risk_score DESC NULLS LAST, age_days DESC, office_id, exposure_id
"""


def high_exposures(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                   office_id: str | None = None) -> DataFrame:
    """Every active high-severity exposure (70 to 89) with age."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        (F.col("severity") >= 70) & (F.col("severity") < 90))
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "asset_ip", "dst_port", "protocol", "service_name",
                       "severity", "risk_score", "first_seen", "last_seen",
                       m.age_days(as_of).alias("age_days"))
            .orderBy(F.desc("severity"), F.desc_nulls_last("risk_score"), F.desc("age_days"),
                     "office_id", "exposure_id"))


HIGH_EXPOSURES_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port,
       protocol, service_name, severity, risk_score, first_seen, last_seen, {_AGE} AS age_days
FROM exposures_current
WHERE {_ACTIVE} AND severity >= 70 AND severity < 90
ORDER BY severity DESC, risk_score DESC NULLS LAST, age_days DESC, office_id, exposure_id
"""


def oldest_unresolved(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                      office_id: str | None = None) -> DataFrame:
    """The 50 longest-standing live exposures of high or critical severity."""
    cur = m.live(_current(spark, source, office_id)).where(F.col("severity") >= 70)
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "asset_ip", "dst_port", "service_name", "severity",
                       "risk_score", "first_seen", "last_seen",
                       m.age_days(as_of).alias("age_days"),
                       m.dwell_days().alias("dwell_time_days"))
            .orderBy("first_seen", "office_id", "exposure_id")
            .limit(50))


OLDEST_UNRESOLVED_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port,
       service_name, severity, risk_score, first_seen, last_seen, {_AGE} AS age_days,
       {_DWELL_D} AS dwell_time_days
FROM exposures_current
WHERE status IN ('open', 'observed') AND severity >= 70
ORDER BY first_seen NULLS FIRST, office_id, exposure_id
LIMIT 50
"""


def recently_discovered(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                        office_id: str | None = None) -> DataFrame:
    """Live exposures first seen in the last seven days."""
    cur = m.live(_current(spark, source, office_id)).where(
        F.col("first_seen") >= m.days_before(as_of, 7))
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "asset_ip", "dst_port", "protocol", "service_name",
                       "severity", "risk_score", "first_seen", "last_seen")
            .orderBy(F.desc("first_seen"), F.desc("severity"), "office_id", "exposure_id"))


RECENTLY_DISCOVERED_SQL = """
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, asset_ip, dst_port,
       protocol, service_name, severity, risk_score, first_seen, last_seen
FROM exposures_current
WHERE status IN ('open', 'observed')
  AND first_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 7 DAY
ORDER BY first_seen DESC, severity DESC, office_id, exposure_id
"""


def recently_resolved(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                      office_id: str | None = None) -> DataFrame:
    """Exposures closed and last seen in the last 30 days, with time to remediation."""
    cur = _current(spark, source, office_id).where(
        F.col("status").isin(*m.CLOSED_STATUSES) & (F.col("last_seen") >= m.days_before(as_of, 30)))
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "dst_port", "severity", "first_seen", "last_seen",
                       m.dwell_days().alias("time_to_remediation_days"))
            .orderBy(F.desc("last_seen"), "office_id", "exposure_id"))


RECENTLY_RESOLVED_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, dst_port, severity,
       first_seen, last_seen, {_DWELL_D} AS time_to_remediation_days
FROM exposures_current
WHERE status IN ('resolved', 'suppressed')
  AND last_seen >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
ORDER BY last_seen DESC, office_id, exposure_id
"""


def daily_activity(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                   office_id: str | None = None) -> DataFrame:
    """Daily counts of opened, resolved and suppressed events over 30 days."""
    ev = m.events_since(_events(spark, source, office_id), as_of, 30).where(
        F.col("event_action").isin(m.OPENED, m.RESOLVED, m.SUPPRESSED))
    return (ev.groupBy(m.utc_date(F.col("timestamp")).alias("date"), "event_action")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("exposure_id").alias("unique_exposures"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"))
            .orderBy(F.desc("date"), "event_action"))


DAILY_ACTIVITY_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, event_action,
       count(*) AS event_count, count(DISTINCT exposure_id) AS unique_exposures,
       count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity
FROM exposure_events
WHERE "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY
  AND event_action IN ('exposure_opened', 'exposure_resolved', 'exposure_suppressed')
GROUP BY 1, 2
ORDER BY date DESC, event_action
"""


# ------------------------------------------------------------- live dwell


def live_dwell_by_class(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                        office_id: str | None = None) -> DataFrame:
    """Dwell statistics of live exposures per class, with the exact median."""
    cur = m.timed(m.live(_current(spark, source, office_id))).select(
        "exposure_class", "severity", "risk_score", m.dwell_days().alias("d"))
    stats = (cur.groupBy("exposure_class")
             .agg(F.count(F.lit(1)).alias("exposure_count"),
                  F.avg("d").alias("avg_dwell_days"),
                  F.min("d").alias("min_dwell_days"),
                  F.max("d").alias("max_dwell_days"),
                  F.avg("severity").alias("avg_severity"),
                  F.sum("risk_score").alias("total_risk_score")))
    return (with_median(stats, cur, ["exposure_class"], F.col("d"), "median_dwell_days")
            .select("exposure_class", "exposure_count", "avg_dwell_days", "median_dwell_days",
                    "min_dwell_days", "max_dwell_days", "avg_severity", "total_risk_score")
            .orderBy(F.desc("avg_dwell_days"), "exposure_class"))


LIVE_DWELL_BY_CLASS_SQL = f"""
WITH t AS (
  SELECT exposure_class, severity, risk_score, {_DWELL_D} AS d
  FROM exposures_current
  WHERE status IN ('open', 'observed') AND first_seen IS NOT NULL AND last_seen IS NOT NULL
    AND last_seen >= first_seen)
SELECT exposure_class, count(*) AS exposure_count, avg(d) AS avg_dwell_days,
       quantile_cont(d, 0.5) AS median_dwell_days, min(d) AS min_dwell_days,
       max(d) AS max_dwell_days, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score
FROM t GROUP BY exposure_class
ORDER BY avg_dwell_days DESC, exposure_class
"""


def longest_dwelling(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                     office_id: str | None = None) -> DataFrame:
    """The 50 live exposures with the longest dwell time (negative dwell kept)."""
    cur = m.live(_current(spark, source, office_id)).where(
        F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull())
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "dst_port", "severity", "risk_score", "first_seen",
                       "last_seen", m.dwell_days().alias("dwell_time_days"),
                       m.age_days(as_of).alias("age_days"))
            .orderBy(F.desc("dwell_time_days"), "office_id", "exposure_id")
            .limit(50))


LONGEST_DWELLING_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, dst_port, severity,
       risk_score, first_seen, last_seen, {_DWELL_D} AS dwell_time_days, {_AGE} AS age_days
FROM exposures_current
WHERE status IN ('open', 'observed') AND first_seen IS NOT NULL AND last_seen IS NOT NULL
ORDER BY dwell_time_days DESC, office_id, exposure_id
LIMIT 50
"""


def live_risk_time_by_band(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                           office_id: str | None = None) -> DataFrame:
    """Exposure hours and risk-weighted hours of live exposures per severity band."""
    cur = m.timed(m.live(_current(spark, source, office_id))).select(
        m.band_label(True).alias("severity_band"), m.dwell_hours().alias("h"),
        m.dwell_days().alias("d"),
        F.coalesce(F.col("risk_score"), F.col("severity").cast("double")).alias("w"))
    return (cur.groupBy("severity_band")
            .agg(F.count(F.lit(1)).alias("exposure_count"),
                 F.sum("h").alias("total_exposure_hours"),
                 F.sum("d").alias("total_exposure_days"),
                 F.avg("h").alias("avg_exposure_hours"),
                 F.sum(F.col("h") * F.col("w")).alias("risk_weighted_exposure_hours"))
            .orderBy(F.desc("risk_weighted_exposure_hours"), "severity_band"))


LIVE_RISK_TIME_BY_BAND_SQL = f"""
WITH t AS (
  SELECT CASE WHEN severity >= 90 THEN 'Critical (90-100)' WHEN severity >= 70 THEN 'High (70-89)'
              WHEN severity >= 40 THEN 'Medium (40-69)' ELSE 'Low (0-39)' END AS severity_band,
         {_DWELL_H} AS h, {_DWELL_D} AS d, coalesce(risk_score, severity::DOUBLE) AS w
  FROM exposures_current
  WHERE status IN ('open', 'observed') AND first_seen IS NOT NULL AND last_seen IS NOT NULL
    AND last_seen >= first_seen)
SELECT severity_band, count(*) AS exposure_count, sum(h) AS total_exposure_hours,
       sum(d) AS total_exposure_days, avg(h) AS avg_exposure_hours,
       sum(h * w) AS risk_weighted_exposure_hours
FROM t GROUP BY severity_band
ORDER BY risk_weighted_exposure_hours DESC, severity_band
"""


# ------------------------------------------------------------------ network


def by_network_direction(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                         office_id: str | None = None) -> DataFrame:
    """Active exposures per network direction with severity and risk."""
    cur = m.active(_current(spark, source, office_id), as_of)
    return (cur.groupBy("network_direction")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"),
                 m.critical_count().alias("critical_count"),
                 m.high_count().alias("high_count"))
            .orderBy(F.desc("total_risk_score"), "network_direction"))


BY_NETWORK_DIRECTION_SQL = f"""
SELECT network_direction, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS affected_assets, avg(severity) AS avg_severity,
       sum(risk_score) AS total_risk_score, {_BANDS}
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY network_direction
ORDER BY total_risk_score DESC NULLS LAST, network_direction NULLS FIRST
"""


def by_transport_protocol(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                          office_id: str | None = None) -> DataFrame:
    """Active exposures per transport and protocol, with distinct ports."""
    cur = m.active(_current(spark, source, office_id), as_of)
    return (cur.groupBy("transport", "protocol")
            .agg(F.count_distinct("exposure_id").alias("exposure_count"),
                 F.count_distinct("asset_id").alias("affected_assets"),
                 F.count_distinct("dst_port").alias("unique_ports"),
                 F.avg("severity").alias("avg_severity"),
                 F.sum("risk_score").alias("total_risk_score"))
            .orderBy(F.desc("total_risk_score"), F.desc("exposure_count"), "transport",
                     "protocol"))


BY_TRANSPORT_PROTOCOL_SQL = f"""
SELECT transport, protocol, count(DISTINCT exposure_id) AS exposure_count,
       count(DISTINCT asset_id) AS affected_assets, count(DISTINCT dst_port) AS unique_ports,
       avg(severity) AS avg_severity, sum(risk_score) AS total_risk_score
FROM exposures_current
WHERE {_ACTIVE}
GROUP BY transport, protocol
ORDER BY total_risk_score DESC NULLS LAST, exposure_count DESC, transport NULLS FIRST,
         protocol NULLS FIRST
"""


def public_facing(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                  office_id: str | None = None) -> DataFrame:
    """Active exposures facing inbound or unknown network directions."""
    cur = m.active(_current(spark, source, office_id), as_of).where(
        F.col("network_direction").isin("inbound", "unknown"))
    return (cur.select("office_id", "exposure_id", "exposure_class", "asset_id",
                       "asset_hostname", "dst_ip", "dst_port", "protocol", "network_direction",
                       "service_name", "severity", "risk_score", "first_seen", "last_seen")
            .orderBy(F.desc("severity"), F.desc_nulls_last("risk_score"), "office_id",
                     "exposure_id"))


PUBLIC_FACING_SQL = f"""
SELECT office_id, exposure_id, exposure_class, asset_id, asset_hostname, dst_ip, dst_port,
       protocol, network_direction, service_name, severity, risk_score, first_seen, last_seen
FROM exposures_current
WHERE {_ACTIVE} AND network_direction IN ('inbound', 'unknown')
ORDER BY severity DESC, risk_score DESC NULLS LAST, office_id, exposure_id
"""


# ----------------------------------------------------------------- headline


def executive_summary(spark: SparkSession, source, *, as_of: datetime = AS_OF,
                      office_id: str | None = None) -> DataFrame:
    """One row: active exposures by band, exposure rate, risk per exposure, 7-day change."""
    cur = m.active(_current(spark, source, office_id), as_of)
    ev = _events(spark, source, office_id)
    exposure, severity = F.col("exposure_id"), F.col("severity")
    act = cur.agg(
        F.count_distinct(exposure).alias("total_exposures"),
        F.count_distinct("asset_id").alias("exposed_assets"),
        F.sum("risk_score").alias("total_risk_score"),
        F.count_distinct(F.when(severity >= 90, exposure)).alias("critical"),
        F.count_distinct(F.when((severity >= 70) & (severity < 90), exposure)).alias("high"),
        F.count_distinct(F.when((severity >= 40) & (severity < 70), exposure)).alias("medium"),
        F.count_distinct(F.when(severity < 40, exposure)).alias("low"))
    recent = m.events_since(ev, as_of, 30)
    week = F.col("timestamp") >= m.days_before(as_of, 7)
    action = F.col("event_action")
    scans = recent.agg(
        F.count_distinct("asset_id").alias("total_scanned_assets"),
        F.count_distinct(F.when(week & (action == m.OPENED), exposure)).alias("new_last_7d"),
        F.count_distinct(F.when(week & (action == m.RESOLVED), exposure))
        .alias("resolved_last_7d"))
    return (m.side_by_side(act, scans).select(
        "total_exposures", "exposed_assets", "total_scanned_assets",
        m.rate_pct(F.col("exposed_assets"), F.col("total_scanned_assets"))
        .alias("exposure_rate_pct"),
        "total_risk_score",
        F.round(F.try_divide(F.col("total_risk_score"), F.col("total_exposures").cast("double")),
                2).alias("avg_risk_per_exposure"),
        "critical", "high", "medium", "low", "new_last_7d", "resolved_last_7d",
        (F.col("new_last_7d") - F.col("resolved_last_7d")).alias("net_change_7d")))


EXECUTIVE_SUMMARY_SQL = f"""
WITH act AS (
  SELECT count(DISTINCT exposure_id) AS total_exposures, count(DISTINCT asset_id) AS exposed_assets,
         sum(risk_score) AS total_risk_score,
         count(DISTINCT CASE WHEN severity >= 90 THEN exposure_id END) AS critical,
         count(DISTINCT CASE WHEN severity >= 70 AND severity < 90 THEN exposure_id END) AS high,
         count(DISTINCT CASE WHEN severity >= 40 AND severity < 70 THEN exposure_id END) AS medium,
         count(DISTINCT CASE WHEN severity < 40 THEN exposure_id END) AS low
  FROM exposures_current WHERE {_ACTIVE}),
scans AS (
  SELECT count(DISTINCT asset_id) AS total_scanned_assets,
         count(DISTINCT CASE WHEN event_action = 'exposure_opened'
               AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 7 DAY
               THEN exposure_id END) AS new_last_7d,
         count(DISTINCT CASE WHEN event_action = 'exposure_resolved'
               AND "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 7 DAY
               THEN exposure_id END) AS resolved_last_7d
  FROM exposure_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 30 DAY)
SELECT total_exposures, exposed_assets, total_scanned_assets,
       round(100.0 * exposed_assets / NULLIF(total_scanned_assets, 0), 2)::DOUBLE
         AS exposure_rate_pct,
       total_risk_score,
       round(total_risk_score / NULLIF(total_exposures, 0), 2)::DOUBLE AS avg_risk_per_exposure,
       critical, high, medium, low, new_last_7d, resolved_last_7d,
       new_last_7d - resolved_last_7d AS net_change_7d
FROM act CROSS JOIN scans
"""
