"""Machines over repeated scans: what opened, stayed open or was fixed, and which IDs are one machine.

Both jobs read the hosts of every accepted nmap file, first and later deliveries alike. Files are
parsed once; the rest are windows and joins on (office, machine), whose rows are its scans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identity import event_id
from ..functions.measures import ts_lit
from ..operators.components import connected
from ..operators.observations import port_observations
from ..session import shared_dir
from ..sources import nmap
from ..sources.scan_files import dealt_evenly
from ..sources.tables import MAC_PREFIXES, RESCAN_FILES, SCAN_FILES, SCAN_SOURCES, read_table
from .ingest import INGEST_TIME, fresh_store, log_observations, with_events
from .store import ExposureStore

MACHINE = ("office_id", "asset_id")
SERVICE = (*MACHINE, "transport", "dst_port")
# What an event takes from the scan that shows it, rather than from the sighting it is about.
SCAN_CONTEXT = ("event_time", "path", "scanner_id", "scanner_version", "scan_run_id", "file_hash")


def scanned_hosts(spark: SparkSession, source: str) -> DataFrame:
    """The hosts of all accepted nmap files of a folder's tables, at the time of their scan."""
    shared_dir(spark)
    files = read_table(spark, source, SCAN_FILES).unionByName(read_table(spark, source, RESCAN_FILES))
    accepted = nmap.accepted_nmap_files(files, read_table(spark, source, SCAN_SOURCES))
    hosts = nmap.host_rows(dealt_evenly(accepted.withColumn("file_hash", F.sha2("content", 256))))
    return hosts.withColumn("event_time", F.coalesce("event_time", "modification_time")).checkpoint()


def changes_between_scans(hosts: DataFrame, prefixes: DataFrame, ingest_time: datetime) -> DataFrame:
    """Observation rows with ``event_action`` for every service open in a scan or the one before it.

    Hosts with the same office, asset and time form one scan of a machine. A service that is open
    in two scans in a row is observed, else opened. One that the next scan lacks is resolved at
    that scan's time, also if the machine then has no open port at all. From opening to closing, a
    service keeps the exposure that it opened, even if its address or software changes.
    """
    up = hosts.where(F.coalesce(F.col("_host.status._state") != "down", F.lit(True)))
    scans = up.groupBy(*MACHINE, "event_time").agg(F.min(F.struct(*SCAN_CONTEXT)).alias("scan"))
    in_time = Window.partitionBy(*MACHINE).orderBy("event_time")
    scans = scans.withColumn("previous", F.lag("event_time").over(in_time)) \
        .withColumn("next", F.lead("scan").over(in_time))

    seen = port_observations(nmap.open_ports(up).drop("_host", "_port"), prefixes, ts_lit(ingest_time))
    keys = (*SERVICE, "event_time")
    rest = [c for c in seen.columns if c not in keys]
    seen = (seen.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct("path", "pos_a", "pos_b")).alias("_row"))
            .select(*keys, "_row.*").join(scans, [*MACHINE, "event_time"]))

    by_service = Window.partitionBy(*SERVICE).orderBy("event_time")
    opened = ~F.coalesce(F.lag("event_time").over(by_service) == F.col("previous"), F.lit(False))
    gone = F.col("next").isNotNull() & ~F.coalesce(
        F.lead("event_time").over(by_service) == F.col("next.event_time"), F.lit(False))
    seen = seen.withColumn("_opened", opened).withColumn("_gone", gone)
    seen = seen.withColumn("_episode", F.sum(F.col("_opened").cast("int")).over(by_service))
    episode = Window.partitionBy(*SERVICE, "_episode").orderBy("event_time")
    kept = F.struct("exposure_id", "exposure_class", "dedupe_key", "ip", "vector_protocol")
    seen = seen.withColumn("_first", F.first(kept).over(episode))

    action = F.when(F.col("_opened"), "exposure_opened").otherwise("exposure_observed")
    events = F.array_compact(F.array(
        F.struct(action.alias("event_action"), F.col("scan").alias("at")),
        F.when(F.col("_gone"), F.struct(F.lit("exposure_resolved").alias("event_action"), F.col("next").alias("at")))))
    told = seen.select("*", F.inline(events))
    replaced = {**{c: F.col("at")[c] for c in SCAN_CONTEXT},
                **{c: F.col("_first")[c] for c in ("exposure_id", "exposure_class", "dedupe_key", "ip", "vector_protocol")}}
    told = told.withColumns(replaced).select(*keys, *rest, "event_action")
    return told.withColumn("event_id", event_id(*[F.col(c) for c in SERVICE], F.unix_micros("event_time"),
                                                F.col("event_action")))


def track_in_store(store: ExposureStore, hosts: DataFrame, prefixes: DataFrame,
                   ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Log the changes between scans in ``store`` and fold them; returns one row per change.

    Event IDs come from machine, service, time and action, so the same scans add nothing again.
    """
    changes = with_events(changes_between_scans(hosts, prefixes, ingest_time)).checkpoint()
    log_observations(store, changes, "rescans", ingest_time)
    return changes.select(*MACHINE, "transport", F.col("dst_port").alias("port"), "event_time", "event_action")


def track_rescans(spark: SparkSession, source: str, *, ingest_time: datetime = INGEST_TIME) -> DataFrame:
    """Compare the scans of each machine in time and log what opened, stayed open or was fixed."""
    store = fresh_store(spark, source, "rescans")
    found = track_in_store(store, scanned_hosts(spark, source), read_table(spark, source, MAC_PREFIXES), ingest_time)
    return found.orderBy("office_id", "asset_id", "event_time", "transport", "port")


def linked_assets(hosts: DataFrame) -> DataFrame:
    """Each (office_id, asset_id) with the smallest ID of its machine and the number of its IDs.

    IDs of one office are one machine if they share a MAC address or a host name, directly or over
    others. Every shared value links its IDs to the smallest of them, so a value that thousands
    share gives thousands of links, not millions.
    """
    mac = F.nullif(F.translate(F.upper("mac"), ":-", ""), F.lit(""))
    name = F.nullif(F.lower("hostname"), F.lit(""))
    node = F.concat_ws("\n", *MACHINE)  # within an office, in the order of asset IDs
    assets = hosts.select(*MACHINE, node.alias("node"), F.explode(F.array(
        F.struct(F.lit("mac").alias("kind"), mac.alias("value")),
        F.struct(F.lit("name").alias("kind"), name.alias("value")))).alias("shared")).distinct().checkpoint()
    named = assets.where("shared.value is not null")
    least = named.groupBy("office_id", "shared").agg(F.min("node").alias("b"))
    groups = connected(named.join(least, ["office_id", "shared"]).select(F.col("node").alias("a"), "b"))
    every = (assets.select(*MACHINE, "node").distinct().join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    sizes = every.groupBy("component").agg(F.count(F.lit(1)).alias("id_count"))
    return every.join(sizes, "component").select(
        *MACHINE, F.substring_index("component", "\n", -1).alias("machine_id"), "id_count")


def link_machine_ids(spark: SparkSession, source: str) -> DataFrame:
    """Which asset IDs belong to one machine, scanned now with and now without its MAC address."""
    return linked_assets(scanned_hosts(spark, source)).orderBy("office_id", "asset_id")
