"""Batch ingestion: scan files and canonical-event feeds into the stored tables.

A scan batch screens every file once (verdict and content hash, checkpointed
without the contents), quarantines the rejects, routes accepted files to their
scanner adapter and builds canonical events. Events that break a rule of the
canonical model are kept out of the log and the state and listed with their
reasons. Accepted files are dealt evenly over the tasks before they are parsed, as a
stored table may hold very many of them in one part. Files the store's ledger already
holds are dropped on the parsed rows. The observation rows are checkpointed once, so
the log append, the fold and the per-file summary read the same rows without
re-parsing the files. They are kept if another writer commits first, and only
what depends on the store is done again.

A feed batch validates every line, keeps the earliest copy of a repeated
event, appends the events the log does not hold yet (checked on event date and
ID), and folds them the same way.

``ingest_scan_folder``, ``ingest_nmap_scans``, ``ingest_nuclei_scans`` and
``ingest_canonical_events`` run one batch over the tables of a folder into a
fresh store below the session's shared folder and return what they wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import ts_lit
from ..functions.stages import materialized
from ..operators import events as ev
from ..operators import observations as ob
from ..operators import upsert
from ..operators.validate import event_errors, validated_feed
from ..session import shared_dir
from ..sources import masscan
from ..sources import scan_files as sf
from ..sources.tables import (EVENT_FEED, MAC_PREFIXES, RESCAN_FILES, SCAN_FILES, SCAN_SOURCES,
                              read_table)
from .store import (FEED_VERDICTS, FILE_KEYS, FILE_SUMMARIES, INGESTED_FILES, QUARANTINED_FILES,
                    REJECTED_FINDINGS, Attempt, ExposureStore, commit_batch, fold_into)


def fresh_store(spark: SparkSession, base_dir: str | None, name: str) -> ExposureStore:
    """A new, empty store below the shared folder, starting from ``base_dir``'s tables."""
    root = f"{shared_dir(spark)}/exposurelens/{name}-{uuid.uuid4().hex[:12]}"
    return ExposureStore(spark, root, base_dir)


def _candidates(obs_with_payload: DataFrame, created_at: Column) -> DataFrame:
    order = upsert.order_key(1, created_at, F.col("path"),
                             F.col("pos_a") * F.lit(1_000_000) + F.col("pos_b"))
    return ev.current_rows(obs_with_payload, created_at, F.col("aggregation"), order)


def with_events(obs: DataFrame) -> DataFrame:
    """Observation rows with their canonical event as ``payload`` and all its ``errors``.

    Findings that an adapter could not read come with errors already.
    """
    built = materialized(obs, ev.canonical_event(obs).alias("payload"))
    return built.withColumn("errors", F.when(F.size("errors") > 0, F.col("errors"))
                            .otherwise(event_errors(F.col("payload"))))


def log_observations(store: ExposureStore, obs: DataFrame, kind: str, ingest_time: datetime) -> None:
    """Append the events of observation rows that the log does not hold yet, and fold them.

    The rows come from :func:`with_events`. Events arrive in the order of their
    times. Those with errors are listed among the rejected findings.
    """
    now = ts_lit(ingest_time)
    valid = obs.where(F.size("errors") == 0)

    def attempt_batch(attempt: Attempt) -> tuple[None, dict]:
        fresh = store.new_events(ev.event_log_rows(valid, now, F.col("aggregation"))).checkpoint()
        store.append_events(fresh, attempt)
        rejected = obs.where(F.size("errors") > 0).select(*REJECT_COLUMNS)
        store.write(REJECTED_FINDINGS, rejected, attempt)
        added = valid.join(fresh.select("event_id"), "event_id", "left_semi").dropDuplicates(["event_id"])
        order = upsert.order_key(1, F.col("event_time"), F.col("event_id"), F.lit(0))
        rows = ev.current_rows(added, now, F.col("aggregation"), order)
        return None, {"kind": kind, "rows_in": obs.count(), "rows_rejected": rejected.count(),
                      "events_appended": fresh.count(), **fold_into(store, rows, attempt, upsert.fold_touched)}

    commit_batch(store, attempt_batch)


REJECT_COLUMNS = ("path", "scanner_type", "office_id", "scan_run_id", "pos_a", "pos_b", "event_id",
                  "ip", "dst_port", "exposure_class", "errors")


def ingest_scan_batch(store: ExposureStore, files: DataFrame, sources: DataFrame,
                      prefixes: DataFrame, ingest_time: datetime,
                      scanner_types: tuple[str, ...] | None = None, origin: str | None = None,
                      adapters: dict[str, ob.Adapter] | None = None) -> DataFrame:
    """Ingest one batch of scan files; returns the per-file summary.

    ``origin`` names the batch: once a batch of that name is committed, running it
    again changes nothing and gives no rows. ``adapters`` are the scanners to
    ingest by type, the registered ones by default.
    """
    spark = store.spark
    shared_dir(spark)
    if origin is not None and store.has_committed(origin):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    adapters = ob.ADAPTERS if adapters is None else adapters
    now = ts_lit(ingest_time)
    screened = sf.screen(files, sources, ob.file_formats(adapters))
    if scanner_types is not None:
        screened = screened.where(F.col("scanner_type").isin(*scanner_types))
        adapters = {kind: adapter for kind, adapter in adapters.items() if kind in scanner_types}

    # One pass over the contents gives every file's verdict and hash; the
    # quarantine, the ledger and the summary read this small table, and only
    # the parse of accepted files reads the contents again.
    hashed = screened.withColumn("file_hash", F.sha2(F.col("content"), 256))
    verdicts = hashed.drop("content").checkpoint()
    accepted = sf.dealt_evenly(hashed.where(F.col("error_type").isNull()))
    found = ob.route(accepted, prefixes, now, adapters)
    found = with_events(found).checkpoint()

    def attempt_batch(attempt: Attempt) -> tuple[DataFrame, dict]:
        seen = store.ingested_files()
        fresh = found if seen is None else found.join(seen, list(FILE_KEYS), "left_anti")
        obs = fresh.where(F.size("errors") == 0)
        store.write(QUARANTINED_FILES, sf.quarantine_records(sf.rejected(verdicts), ingest_time), attempt)
        store.write(REJECTED_FINDINGS, fresh.where(F.size("errors") > 0).select(*REJECT_COLUMNS), attempt)
        events = ev.event_log_rows(obs, now, F.col("aggregation")).dropDuplicates(["event_id"]).checkpoint()
        store.append_events(events, attempt)
        ingested = verdicts.where(F.col("error_type").isNull()).select(*FILE_KEYS).distinct()
        store.write(INGESTED_FILES, ingested if seen is None else
                    ingested.join(seen, list(FILE_KEYS), "left_anti"), attempt)
        prior = store.current()
        state = fold_into(store, _candidates(obs, now), attempt, upsert.fold_touched)
        summary = file_summary(verdicts, obs, prior).checkpoint()
        store.write(FILE_SUMMARIES, summary, attempt)
        counts = summary.agg(F.count(F.lit(1)), F.count_if(F.col("error_type").isNotNull())).first()
        return summary, {"kind": "scan_files", "files": counts[0], "rows_in": counts[0],
                         "rows_rejected": counts[1], "events_appended": events.count(),
                         "origin": origin, **state}

    return commit_batch(store, attempt_batch)


SUMMARY_SCHEMA = ("path string, scanner_type string, office_id string, status string, "
                  "error_type string, events bigint, new_exposures bigint, "
                  "updated_exposures bigint")


def file_summary(screened: DataFrame, obs: DataFrame, prior: DataFrame) -> DataFrame:
    """Per file: status, events appended, and exposures it created or updated.

    A file creates an exposure when the key was not in the prior state and the
    file holds its first arrival in the batch; every other key it touches is an
    update.
    """
    keys = ["office_id", "exposure_id"]
    first = (obs.groupBy(*keys)
             .agg(F.min_by("path", F.struct("path", "pos_a", "pos_b")).alias("first_path")))
    known = prior.select(*keys).join(first.select(*keys), keys, "left_semi") \
        .withColumn("known", F.lit(True))
    touched = (obs.select("path", *keys).distinct()
               .join(first, keys, "left").join(known, keys, "left"))
    per_file_keys = touched.groupBy("path").agg(
        F.count_if(F.col("known").isNull() & (F.col("first_path") == F.col("path")))
        .alias("new_exposures"),
        F.count_if(~(F.col("known").isNull() & (F.col("first_path") == F.col("path"))))
        .alias("updated_exposures"))
    events = obs.groupBy("path").agg(F.count(F.lit(1)).alias("events"))
    files = screened.select("path", "scanner_type", "office_id", "error_type")
    return (files.join(events, "path", "left").join(per_file_keys, "path", "left")
            .select("path", "scanner_type", "office_id",
                    F.when(F.col("error_type").isNotNull(), "quarantined")
                    .otherwise("ingested").alias("status"),
                    "error_type",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("new_exposures", F.lit(0)).cast("bigint").alias("new_exposures"),
                    F.coalesce("updated_exposures", F.lit(0)).cast("bigint")
                    .alias("updated_exposures")))


def _scan_inputs(spark: SparkSession, source: str):
    return (read_table(spark, source, SCAN_FILES), read_table(spark, source, SCAN_SOURCES),
            read_table(spark, source, MAC_PREFIXES))


def _run_scan_ingest(spark: SparkSession, source: str, name: str,
                     scanner_types: tuple[str, ...] | None, ingest_time: datetime):
    store = fresh_store(spark, source, name)
    files, sources, prefixes = _scan_inputs(spark, source)
    summary = ingest_scan_batch(store, files, sources, prefixes, ingest_time, scanner_types)
    return store, summary


INGEST_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)


def ingest_scan_folder(spark: SparkSession, source: str, *,
                       ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest every scan file of the folder's tables; one summary row per file."""
    _, summary = _run_scan_ingest(spark, source, "scan-folder", None, ingest_time)
    return summary.orderBy("path")


def ingest_nmap_scans(spark: SparkSession, source: str, *,
                      ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest the nmap files; returns the event-log rows the run appended."""
    store, _ = _run_scan_ingest(spark, source, "nmap", ("nmap",), ingest_time)
    return store.appended_events().orderBy("event_id")


def ingest_nuclei_scans(spark: SparkSession, source: str, *,
                        ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest the Nuclei files (repeated findings merged); returns the appended rows."""
    store, _ = _run_scan_ingest(spark, source, "nuclei", ("nuclei",), ingest_time)
    return store.appended_events().orderBy("event_id")


def quarantine_scan_files(spark: SparkSession, source: str, *,
                          quarantined_at: datetime = INGEST_TIME) -> DataFrame:
    """Record the scan files that cannot be ingested in a fresh store's quarantine table.

    Returns the rejected files (path, size, content hash, reason, scanner type,
    office); the store's ``quarantined_files`` holds the same files with row
    ID, message and quarantine time. Ingestion never parses these files.
    """
    store = fresh_store(spark, source, "quarantine")
    rejects = sf.rejected_scan_files(spark, source).checkpoint()

    def attempt_batch(attempt: Attempt) -> tuple[DataFrame, dict]:
        store.write(QUARANTINED_FILES, sf.quarantine_records(rejects, quarantined_at), attempt)
        return rejects.orderBy("path"), {"kind": "quarantine", "files": rejects.count()}

    return commit_batch(store, attempt_batch)


def quarantine_scan_findings(spark: SparkSession, source: str, *,
                             ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest all scan and rescan files and list the findings that were kept out, with reasons.

    A finding is kept out if its adapter cannot read it or if its event breaks a
    rule of the canonical model: a required value is missing, a value is not in
    its list or range, or values contradict each other. One row per finding: its
    file, place in the file (host and port, or array element), address, class and
    all reasons. The log and the state of the fresh store hold only valid events.
    """
    store = fresh_store(spark, source, "findings")
    files, sources, prefixes = _scan_inputs(spark, source)
    files = files.unionByName(read_table(spark, source, RESCAN_FILES))
    ingest_scan_batch(store, files, sources, prefixes, ingest_time)
    return store.written(REJECTED_FINDINGS).orderBy("path", "pos_a", "pos_b")


MASSCAN = ob.Adapter(lambda files, prefixes, ingest_time: ob.port_observations(
    masscan.port_rows(files), prefixes, ingest_time), file_format="json_array")


def ingest_masscan_scans(spark: SparkSession, source: str, *,
                         ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Ingest the masscan sweeps among all scan and rescan files; one row per open port found.

    The adapter is registered for this run beside the built-in ones, which stay as they are.
    """
    store = fresh_store(spark, source, "masscan")
    files, sources, prefixes = _scan_inputs(spark, source)
    files = files.unionByName(read_table(spark, source, RESCAN_FILES))
    adapters = dict(ob.ADAPTERS)
    ob.register_adapter("masscan", MASSCAN, adapters)
    ingest_scan_batch(store, files, sources, prefixes, ingest_time, ("masscan",), adapters=adapters)
    accepted = sf.screen(files, sources, ob.file_formats(adapters)).where(
        F.col("error_type").isNull() & (F.col("scanner_type") == "masscan"))
    return (masscan.port_rows(accepted)
            .select("path", "office_id", "scanner_id", "ip", "transport", "port", "event_time", "asset_id")
            .orderBy("path", "ip", "transport", "port"))


def finding_outcomes(spark: SparkSession, source: str, *,
                     ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Per accepted Nuclei file of a folder's tables: what became of its array elements."""
    files, sources, _ = _scan_inputs(spark, source)
    screened = sf.screen(files, sources)
    accepted = screened.where(F.col("error_type").isNull() & (F.col("scanner_type") == "nuclei"))
    return ob.finding_outcomes(accepted, ts_lit(ingest_time)).orderBy("path")


# ------------------------------------------------------------ canonical feed


def ingest_feed_batch(store: ExposureStore, feed: DataFrame, ingest_time: datetime,
                      origin: str | None = None) -> DataFrame:
    """Validate canonical events, append and fold the valid ones; returns every line's verdict.

    Once a batch named ``origin`` is committed, running it again only validates.
    """
    shared_dir(store.spark)
    now = ts_lit(ingest_time)
    checked = validated_feed(feed).checkpoint()
    verdicts = checked.select("source_file", "line_no", "event_id", "accepted", "errors")
    if origin is not None and store.has_committed(origin):
        return verdicts
    # A repeated event counts once: its earliest received copy.
    earliest = Window.partitionBy("event_id").orderBy("received_at", "source_file", "line_no")
    valid = (checked.where(F.col("accepted"))
             .withColumn("_copy", F.row_number().over(earliest))
             .where(F.col("_copy") == 1).drop("_copy")).checkpoint()

    def attempt_batch(attempt: Attempt) -> tuple[DataFrame, dict]:
        fresh = store.new_events(ev.event_log_rows(valid, now)).checkpoint()
        store.append_events(fresh, attempt)
        store.write(FEED_VERDICTS, verdicts, attempt)
        rows = ev.current_rows(valid.join(fresh.select("event_id"), "event_id", "left_semi"), now,
                               order=upsert.order_key(1, F.col("received_at"), F.col("source_file"),
                                                      F.col("line_no")))
        state = fold_into(store, rows, attempt, upsert.fold_touched)
        counts = checked.agg(F.count_distinct("source_file"), F.count(F.lit(1)),
                             F.count_if(~F.col("accepted"))).first()
        return verdicts, {"kind": "event_feed", "files": counts[0], "rows_in": counts[1],
                          "rows_rejected": counts[2], "events_appended": fresh.count(),
                          "origin": origin, **state}

    return commit_batch(store, attempt_batch)


def ingest_canonical_events(spark: SparkSession, source: str, *,
                            ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Validate the event feed of the folder's tables; one verdict per feed line."""
    store = fresh_store(spark, source, "feed")
    feed = read_table(spark, source, EVENT_FEED)
    result = ingest_feed_batch(store, feed, ingest_time)
    return result.orderBy("source_file", "line_no")


def rejected_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every feed line that fails validation, with all its reasons, for fixing and resending.

    Validation is one narrow projection, so this reads the feed once and
    writes nothing.
    """
    checked = validated_feed(read_table(spark, source, EVENT_FEED))
    return (checked.where(~F.col("accepted"))
            .select("source_file", "line_no", "received_at", "errors")
            .orderBy("source_file", "line_no"))


# ------------------------------------------------------------ stored state


def upsert_current_state(spark: SparkSession, source: str, *,
                         by_event_time: bool = False) -> DataFrame:
    """Fold the whole event log onto the stored current state.

    Writes the folded 42-column snapshot into a fresh store (the stored table
    is untouched until that snapshot is complete and recorded) and returns the
    key columns of the new state. By default the last arrival wins; with
    ``by_event_time`` the latest observation does.
    """
    store = fresh_store(spark, source, "upsert")
    shared_dir(spark)

    def attempt_batch(attempt: Attempt) -> tuple[None, dict]:
        folded = upsert.fold(store.current(), upsert.candidates_from_event_log(store.events()),
                             by_event_time=by_event_time)
        snapshot = store.write_snapshot(folded, attempt)
        return None, {"kind": "event_log_fold", "snapshot": snapshot,
                      "current_rows": spark.read.parquet(snapshot).count()}

    commit_batch(store, attempt_batch)
    state = store.current()
    return state.select("office_id", "exposure_id", "exposure_class", "status", "severity",
                        "risk_score", "confidence", "dst_ip", "dst_port", "protocol",
                        "asset_id", "scanner_id", "event_action", "first_seen", "last_seen",
                        "created_at", "updated_at").orderBy("office_id", "exposure_id")


# The fold stated in SQL over the stored tables, used to cross-check the job.
UPSERT_CURRENT_STATE_SQL = """
WITH arrivals AS (
  SELECT office_id, exposure_id, exposure_class, status, severity, risk_score, confidence,
         dst_ip, dst_port, protocol, asset_id, scanner_id, event_action, first_seen, last_seen,
         created_at, updated_at, 0 AS stage, CAST(NULL AS TIMESTAMPTZ) AS arrived,
         CAST(NULL AS VARCHAR) AS tiebreak
  FROM exposures_current
  UNION ALL
  SELECT office_id, exposure_id, exposure_class, exposure_status, severity, risk_score,
         confidence, dst_ip, dst_port, protocol, asset_id, scanner_id, event_action,
         "timestamp", "timestamp", created_at, NULL, 1, created_at, event_id
  FROM exposure_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY office_id, exposure_id
                               ORDER BY stage, arrived, tiebreak) AS rn
  FROM arrivals)
SELECT office_id, exposure_id,
       arg_max(exposure_class, rn) FILTER (WHERE exposure_class IS NOT NULL) AS exposure_class,
       arg_max(status, rn) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(severity, rn) FILTER (WHERE severity IS NOT NULL) AS severity,
       arg_max(risk_score, rn) FILTER (WHERE risk_score IS NOT NULL) AS risk_score,
       arg_max(confidence, rn) FILTER (WHERE confidence IS NOT NULL) AS confidence,
       arg_max(dst_ip, rn) FILTER (WHERE dst_ip IS NOT NULL) AS dst_ip,
       arg_max(dst_port, rn) FILTER (WHERE dst_port IS NOT NULL) AS dst_port,
       arg_max(protocol, rn) FILTER (WHERE protocol IS NOT NULL) AS protocol,
       arg_max(asset_id, rn) FILTER (WHERE asset_id IS NOT NULL) AS asset_id,
       arg_max(scanner_id, rn) FILTER (WHERE scanner_id IS NOT NULL) AS scanner_id,
       arg_max(event_action, rn) FILTER (WHERE event_action IS NOT NULL) AS event_action,
       arg_min(first_seen, rn) AS first_seen,
       arg_max(last_seen, rn) FILTER (WHERE last_seen IS NOT NULL) AS last_seen,
       arg_min(created_at, rn) AS created_at,
       CASE WHEN count(*) > 1 THEN arg_max(created_at, rn) FILTER (WHERE stage = 1)
            ELSE max(updated_at) FILTER (WHERE stage = 0) END AS updated_at
FROM ranked
GROUP BY office_id, exposure_id
ORDER BY office_id, exposure_id
"""
