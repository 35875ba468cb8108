"""Stored history after a change of the classification rules.

The class of an exposure is part of its identity, so a new rule gives it a new ID. Both tables are
rewritten together: each exposure is classified once, and its events and its state follow. Exposures
that then have the same ID are one, and their state rows are merged. Only nmap exposures are
classified again, because the log does not hold the tags that decide the class of Nuclei findings.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import identity, rules, scoring
from ..functions.measures import AS_OF, ts_lit
from ..functions.stages import materialized
from ..operators import upsert
from ..schema import CANONICAL_EVENT_DDL, CURRENT_STATE_COLUMNS, EVENT_LOG_COLUMNS, JSON_OPTIONS
from ..session import shared_dir
from .ingest import fresh_store
from .store import INGESTED_FILES, Attempt, ExposureStore, commit_batch

KEYS = ["office_id", "exposure_id"]
ClassRule = Callable[[Column, Column, Column], Column]


def reclassified(current: DataFrame, events: DataFrame, class_rule: ClassRule) -> DataFrame:
    """(office_id, exposure_id) with old and new class, new ID, severity and risk, where any differs.

    What an exposure is comes from its state, or from its last event if it has none.
    """
    service = F.from_json("service_json", "name string, product string, bind_scope string")
    facts = ["exposure_class", "asset_id", "dst_ip", "dst_port", "protocol", "severity", "risk_score"]
    stated = current.where("scanner_type = 'nmap'").select(
        *KEYS, *facts, F.col("service_name").alias("name"), F.col("service_product").alias("product"),
        F.col("service_bind_scope").alias("bind_scope"))
    last = F.max_by(F.struct(*facts, "service_json"), F.struct("timestamp", "event_id"))
    logged = (events.where("scanner_type = 'nmap'").join(current.select(*KEYS), KEYS, "left_anti")
              .groupBy(*KEYS).agg(last.alias("e")).select(*KEYS, "e.*"))
    logged = materialized(logged, service.alias("service")).select(*KEYS, *facts, "service.*")
    c = F.col
    # Each rule runs once per exposure, however many later ones read its result.
    found = materialized(stated.unionByName(logged),
                         class_rule(c("dst_port"), c("name"), c("product")).alias("new_class"),
                         rules.data_classes(c("name"), c("product")).alias("data_classes"))
    found = materialized(found, scoring.nmap_severity(c("new_class"), c("product")).alias("new_severity"))
    found = materialized(found, scoring.risk_score(c("new_severity"), c("bind_scope"), c("data_classes")).alias("new_risk"))
    moved_id = identity.exposure_id(c("office_id"), c("asset_id"), c("dst_ip"), c("dst_port"), c("protocol"), c("new_class"))
    moved = c("new_class") != c("exposure_class")
    differs = moved | ~c("new_severity").eqNullSafe(c("severity")) | ~c("new_risk").eqNullSafe(c("risk_score"))
    return found.where(differs).select(*KEYS, c("exposure_class").alias("old_class"), "new_class",
                                       F.when(moved, moved_id).otherwise(c("exposure_id")).alias("new_id"),
                                       "new_severity", "new_risk")


def _replaced(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of planned exposures with their new ID, class, severity and risk."""
    return rows.join(plan, KEYS).withColumns({
        "exposure_class": F.col("new_class"), "severity": F.col("new_severity"),
        "risk_score": F.col("new_risk"), "exposure_id": F.col("new_id")})


def rewritten_events(events: DataFrame, plan: DataFrame) -> DataFrame:
    """The log with planned exposures renamed and rescored, in the stored payload too."""
    # Parsed once per event: a struct rebuilt from the text would parse it again for every field.
    changed = materialized(_replaced(events, plan), F.from_json("raw_payload_json", CANONICAL_EVENT_DDL).alias("payload"))
    payload = F.col("payload")
    for path, column in {"exposure.id": "exposure_id", "exposure.class": "exposure_class",
                         "event.severity": "severity", "event.risk_score": "risk_score"}.items():
        payload = payload.withField(path, F.col(column))
    changed = changed.withColumn("raw_payload_json", F.coalesce(F.to_json(payload, JSON_OPTIONS), "raw_payload_json"))
    return (events.join(plan, KEYS, "left_anti").select(*EVENT_LOG_COLUMNS)
            .unionByName(changed.select(*EVENT_LOG_COLUMNS)))


def rewritten_state(current: DataFrame, plan: DataFrame, stamp: Column) -> DataFrame:
    """Current state with planned exposures renamed, and one row for those that now coincide.

    Of merged rows, the latest sighting with a value decides, and the first sighting stays.
    """
    changed = _replaced(current, plan).withColumn("updated_at", stamp)
    rows = current.join(plan, KEYS, "left_anti").select(*CURRENT_STATE_COLUMNS) \
        .unionByName(changed.select(*CURRENT_STATE_COLUMNS)).checkpoint()
    several = rows.groupBy(*KEYS).count().where("count > 1").select(*KEYS)
    order = upsert.order_key(1, F.col("last_seen"), F.col("id"), F.lit(0))
    merged = upsert.fold(rows.limit(0), rows.join(several, KEYS, "left_semi")
                         .withColumn("_ord", order).withColumn("_time_ord", order), by_event_time=True)
    return (rows.join(several, KEYS, "left_anti").select(*CURRENT_STATE_COLUMNS)
            .unionByName(merged.withColumn("updated_at", stamp)))


def reclassify_store(source: ExposureStore, target: ExposureStore, *,
                     class_rule: ClassRule = rules.nmap_class, changed_at: datetime = AS_OF) -> DataFrame:
    """Write ``source``'s tables into ``target`` under the current rules; returns what changed.

    ``class_rule(port, service, product)`` gives the class. The target counts only once both of its
    tables are complete. Doing the same again changes nothing.
    """
    shared_dir(source.spark)
    current, events = source.current(), source.events()
    plan = reclassified(current, events, class_rule).checkpoint()

    def attempt_batch(attempt: Attempt) -> tuple[DataFrame, dict]:
        target.append_events(rewritten_events(events, plan), attempt)
        ledger = source.ingested_files()
        if ledger is not None:  # files delivered again stay known
            target.write(INGESTED_FILES, ledger, attempt)
        snapshot = target.write_snapshot(rewritten_state(current, plan, ts_lit(changed_at)), attempt)
        return plan, {"kind": "reclassification", "snapshot": snapshot, "rows_in": plan.count(),
                      "current_rows": source.spark.read.parquet(snapshot).count()}

    return commit_batch(target, attempt_batch)


def reclassify_history(spark: SparkSession, source: str, *, changed_at: datetime = AS_OF) -> DataFrame:
    """Apply the current rules to a folder's stored tables; one row per exposure that changed."""
    found = reclassify_store(fresh_store(spark, source, "reclassify-source"),
                             fresh_store(spark, None, "reclassify"), changed_at=changed_at)
    return found.orderBy(*KEYS)
