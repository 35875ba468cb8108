"""Spark session settings and the shared working folder.

Every job assumes UTC: scanner times, report cut-offs and calendar days are all
UTC, so the session time zone is pinned. Adaptive execution is on so that the
many small report aggregates coalesce their shuffle partitions and skewed joins
(one hot office) are split at run time. Streaming state is kept in RocksDB so
that a large keyed state spills to local disk instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Scan files of up to 10 MiB reach the safety screen's pandas UDF in Arrow
    # batches; 32 files per batch bounds a batch to about 320 MiB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
    # Of a repeated key in a scanner's JSON, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "exposurelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); where neither is set, a folder below the session's warehouse
    (``spark.sql.warehouse.dir``, which a cluster points at shared storage) is
    used. Jobs that persist state write below it, so every executor sees the
    same files and a lost executor never takes state with it.
    """
    sc = spark.sparkContext
    value = (spark.conf.get("spark.checkpoint.dir", None)
             or sc.getConf().get("spark.checkpoint.dir", None)
             or sc.getCheckpointDir())
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("No shared folder: set spark.checkpoint.dir to a folder every "
                               "executor can reach")
        value = f"{warehouse.rstrip('/')}/_exposurelens_shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")
