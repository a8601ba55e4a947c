"""Spark session helpers and the shared work folder.

Jobs that write tables (the mart, landed payloads, exported CSV) put them under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every yuholake session relies on: adaptive execution re-plans joins
# and coalesces shuffle partitions from runtime sizes; timestamps are read as
# written (no zone shifts).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "yuholake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def on_one_machine(master: str) -> bool:
    """Whether a session with this master runs in one process, as on a laptop or in a test."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used as is. Only a local session without one (a laptop or a test run)
    gets a fresh local folder; on a cluster its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not on_one_machine(sc.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="yuholake-checkpoint-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: beside the checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/yuholake"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused subfolder of the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
