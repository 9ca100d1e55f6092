"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every Pitchside job relies on: UTC instants, ANSI casts (bad text fails instead of
# turning NULL) and adaptive execution (runtime join choice, partition coalescing, skew splits).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "pitchside", **conf: str) -> SparkSession:
    """Get or create a session with the required settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**REQUIRED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on, for a session created elsewhere."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it.  It must be set: a
    machine-local temporary folder would not survive the loss of an executor.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder (not created until written)."""
    return f"{shared_dir(spark)}/pitchside/{label}-{uuid.uuid4().hex}"
