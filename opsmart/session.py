"""Spark session construction and the shared storage root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock and adaptive re-planning with skew handling.
# (Bronze writes ask for dynamic partition overwrite per write, not session-wide.)
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "opsmart", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable part of SESSION_SETTINGS to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Where jobs keep their tables: the shared checkpoint dir, else the session's warehouse dir."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the storage root for one run's tables."""
    return f"{storage_root(spark)}/opsmart-{purpose}-{uuid.uuid4().hex[:12]}"
