"""Spark session defaults and the shared storage location for written tables.

Every job in this package is a function of DataFrames; the helpers here only
build a session with sensible defaults and decide where tables that a job
writes (snapshots, training sets, quarantine tables, stream checkpoints) live.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.courtside.store.dir"


def build_session(master: str = "local[*]", app: str = "courtside",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session in UTC with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    Uses ``spark.courtside.store.dir`` when set, else the cluster's checkpoint
    folder (``spark.checkpoint.dir``), else the SQL warehouse folder. All three
    name storage every executor can reach on a cluster.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/courtside"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/courtside"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, pointed at the store when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = store_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def checkpointed(spark: SparkSession, df):
    """``df`` written to the checkpoint folder and read back, lineage cut.

    Used where one intermediate table feeds several branches of a job, so it
    is computed once, and where a lost executor should re-read rather than
    recompute it.
    """
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def source_tag(*parts: str) -> str:
    """Stable short folder name for a source, so reruns land in one place."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def table_path(spark: SparkSession, name: str, *source: str) -> str:
    """Deterministic location of a written table for a given source."""
    root = store_root(spark)
    return f"{root}/{name}/{source_tag(*source)}" if source else f"{root}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job (stream sinks and checkpoints)."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex}"
