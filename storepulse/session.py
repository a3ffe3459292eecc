"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every storepulse job relies on: adaptive execution re-plans joins and
# shuffle sizes at run time, skew handling splits hot partitions, and the
# zone-less timestamps of the store tables are read in UTC so no hour shifts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "storepulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the storepulse defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write tables need it; a machine-local temporary folder would not
    survive the loss of an executor, so on a cluster an unset folder is an
    error.  In local mode the driver is the whole cluster, and a fresh
    temporary folder is set as the checkpoint folder instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-local-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; storepulse writes intermediate "
            "tables and streaming checkpoints under that shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if unset."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), "storepulse", *parts, uuid.uuid4().hex])
