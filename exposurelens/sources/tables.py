"""Loading the stored tables.

A *source* is either a folder holding one Parquet file (or folder) per table,
named ``<table>.parquet``, or an :class:`ExposureTables` that already holds
DataFrames (for example the output of an ingest run). Reports accept both, so
the same report runs over the shipped tables and over freshly ingested state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "exposure_events"
CURRENT_STATE = "exposures_current"
SCAN_FILES = "scan_files"
RESCAN_FILES = "rescan_files"
SCAN_SOURCES = "scan_sources"
MAC_PREFIXES = "mac_prefixes"
EVENT_FEED = "event_feed"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class ExposureTables:
    """Lazily loaded handles on the tables of one installation."""

    spark: SparkSession
    base_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base_dir is None:
            raise KeyError(f"table {name} is not available")
        return read_table(self.spark, self.base_dir, name)

    @property
    def events(self) -> DataFrame:
        return self.table(EVENT_LOG)

    @property
    def current(self) -> DataFrame:
        return self.table(CURRENT_STATE)

    def with_tables(self, **tables: DataFrame) -> "ExposureTables":
        return ExposureTables(self.spark, self.base_dir, {**self.overrides, **tables})


def resolve(spark: SparkSession, source: "str | ExposureTables") -> ExposureTables:
    if isinstance(source, ExposureTables):
        return source
    return ExposureTables(spark, source)


def stream_path(base_dir: str, name: str) -> str:
    """A path for the file stream source that matches a table stored as one file or a folder.

    The streaming file source lists a folder or a glob; a one-character glob
    lets it accept ``<table>.parquet`` whether that is a file or a folder.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
