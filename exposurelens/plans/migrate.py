"""Moving legacy asset IDs to hashed asset IDs in both stored tables.

Older ingests stored a raw MAC, host name or IP as ``asset_id``. The migration
maps each such ID (found in current state) to the hashed ID that ingestion
gives today, from the identity columns of the rows that carry it, and rewrites
``asset_id`` in the current-state table and the event log.

Only rows whose ID lacks the ``aid_`` prefix are joined with the mapping; all
other rows pass through untouched, so the large event log is never shuffled as
a whole. The mapping has one row per legacy ID; adaptive execution broadcasts
it when its measured size is small and otherwise shuffles only the legacy
rows, splitting a hot ID across tasks.

A backup of the identity columns is written as JSON before anything changes.
A dry run computes the same mapping and counts and writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import asset_identity, sha_hex
from ..functions.measures import AS_OF, ts_lit
from ..schema import CURRENT_STATE_COLUMNS, EVENT_LOG_COLUMNS
from ..session import shared_dir
from .ingest import fresh_store
from .store import INGESTED_FILES, Attempt, ExposureStore, commit_batch

BACKUP_COLUMNS = ("id", "office_id", "exposure_id", "asset_id", "asset_mac", "asset_hostname",
                  "asset_ip")


def _is_legacy(asset: Column) -> Column:
    return ~F.coalesce(asset.startswith("aid_"), F.lit(False))


def _present(col: Column) -> Column:
    return F.coalesce(col != "", F.lit(False))


def legacy_asset_map(current: DataFrame) -> DataFrame:
    """One row per legacy asset ID that has an identity: its new ID and whether rows disagreed.

    When the rows of one legacy ID give several new IDs, a MAC-based ID wins
    over a host-name one, which wins over an IP one; then the smallest ID.
    """
    mac, host, ip = F.col("asset_mac"), F.col("asset_hostname"), F.col("asset_ip")
    basis = (F.when(_present(mac), 1).when(_present(host), 2).when(_present(ip), 3))
    identity = asset_identity(mac, host, ip)
    rows = (current.where(_is_legacy(F.col("asset_id")))
            .select(F.col("asset_id").alias("old_asset_id"), basis.alias("basis"),
                    F.concat(F.lit("aid_"), F.substring(sha_hex(identity), 1, 16))
                    .alias("candidate"))
            .where(F.col("basis").isNotNull()))
    return (rows.groupBy("old_asset_id")
            .agg(F.min(F.struct("basis", "candidate"))["candidate"].alias("new_asset_id"),
                 (F.count_distinct("candidate") > 1).alias("conflicting")))


def _legacy_counts(table: DataFrame, name: str) -> DataFrame:
    return (table.where(_is_legacy(F.col("asset_id"))).groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias(name))
            .withColumnRenamed("asset_id", "old_asset_id"))


def migration_plan(current: DataFrame, events: DataFrame) -> DataFrame:
    """The mapping with the number of current-state and event-log rows holding each old ID."""
    mapping = legacy_asset_map(current)
    return (mapping.join(_legacy_counts(current, "current_rows"), "old_asset_id", "left")
            .join(_legacy_counts(events, "event_rows"), "old_asset_id", "left")
            .select("old_asset_id", "new_asset_id", "conflicting",
                    F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
                    F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows")))


def _rewrite(table: DataFrame, mapping: DataFrame, columns: tuple[str, ...],
             stamp: Column | None = None) -> DataFrame:
    """Replace legacy asset IDs found in ``mapping``; other rows pass through unshuffled."""
    legacy = _is_legacy(F.col("asset_id"))
    keep = table.where(~legacy).select(*columns)
    pairs = mapping.select(F.col("old_asset_id").alias("asset_id"), "new_asset_id")
    joined = table.where(legacy).join(pairs, "asset_id", "left")
    changed = F.col("new_asset_id").isNotNull()
    replaced = [F.coalesce(F.col("new_asset_id"), F.col("asset_id")).alias("asset_id")
                if c == "asset_id" else
                (F.when(changed, stamp).otherwise(F.col(c)).alias(c)
                 if c == "updated_at" and stamp is not None else F.col(c))
                for c in columns]
    return keep.unionByName(joined.select(*replaced))


def back_up_identities(current: DataFrame, path: str) -> None:
    """Write the identity columns of current state as JSON lines to ``path``."""
    current.select(*BACKUP_COLUMNS).write.mode("errorifexists").json(path)


def migrate_store(source: ExposureStore, target: ExposureStore, *, dry_run: bool = False,
                  migrated_at: datetime = AS_OF) -> DataFrame:
    """Migrate ``source``'s tables into ``target``; returns the plan that was applied.

    The backup is written first; a failed backup stops the migration. The
    target receives a complete event log and one current-state snapshot and is
    recorded as committed only after both are written.
    """
    spark = source.spark
    shared_dir(spark)
    current, events = source.current(), source.events()
    plan = migration_plan(current, events).checkpoint()
    if dry_run:
        return plan
    back_up_identities(current, f"{target.root}/backup/asset_identities")
    mapping = plan.select("old_asset_id", "new_asset_id")

    def attempt_batch(attempt: Attempt) -> tuple[DataFrame, dict]:
        target.append_events(_rewrite(events, mapping, EVENT_LOG_COLUMNS), attempt)
        ledger = source.ingested_files()
        if ledger is not None:  # files delivered again stay known
            target.write(INGESTED_FILES, ledger, attempt)
        snapshot = target.write_snapshot(
            _rewrite(current, mapping, CURRENT_STATE_COLUMNS, ts_lit(migrated_at)), attempt)
        return plan, {"kind": "asset_migration", "snapshot": snapshot, "rows_in": plan.count(),
                      "current_rows": spark.read.parquet(snapshot).count()}

    return commit_batch(target, attempt_batch)


def migrate_asset_ids(spark: SparkSession, source: str, *, dry_run: bool = False,
                      migrated_at: datetime = AS_OF) -> DataFrame:
    """Migrate the legacy asset IDs of a folder's tables into a fresh store.

    Returns one row per legacy ID: the new ID, whether its rows disagreed, and
    how many current-state and event-log rows held it.
    """
    origin = fresh_store(spark, source, "migrate-source")
    target = fresh_store(spark, None, "migrate")
    return migrate_store(origin, target, dry_run=dry_run, migrated_at=migrated_at) \
        .orderBy("old_asset_id")


# The plan stated in SQL over the stored tables, used to cross-check the job.
MIGRATE_ASSET_IDS_SQL = """
WITH legacy AS (
  SELECT asset_id AS old_asset_id,
         CASE WHEN asset_mac <> '' THEN 1 WHEN asset_hostname <> '' THEN 2
              WHEN asset_ip <> '' THEN 3 END AS basis,
         CASE WHEN asset_mac <> '' THEN replace(replace(upper(asset_mac), ':', ''), '-', '')
              WHEN asset_hostname <> '' THEN lower(asset_hostname)
              WHEN asset_ip <> '' THEN asset_ip END AS identity
  FROM exposures_current WHERE NOT starts_with(asset_id, 'aid_')),
mapped AS (
  SELECT old_asset_id,
         first('aid_' || substr(sha256(identity), 1, 16)
               ORDER BY basis, 'aid_' || substr(sha256(identity), 1, 16)) AS new_asset_id,
         count(DISTINCT 'aid_' || substr(sha256(identity), 1, 16)) > 1 AS conflicting
  FROM legacy WHERE basis IS NOT NULL GROUP BY old_asset_id),
cur AS (SELECT asset_id, count(*) AS n FROM exposures_current GROUP BY asset_id),
ev AS (SELECT asset_id, count(*) AS n FROM exposure_events GROUP BY asset_id)
SELECT m.old_asset_id, m.new_asset_id, m.conflicting,
       CAST(coalesce(cur.n, 0) AS BIGINT) AS current_rows,
       CAST(coalesce(ev.n, 0) AS BIGINT) AS event_rows
FROM mapped m LEFT JOIN cur ON cur.asset_id = m.old_asset_id
LEFT JOIN ev ON ev.asset_id = m.old_asset_id
ORDER BY m.old_asset_id
"""
