"""Session settings and shared scratch locations.

Every job computes calendar values without depending on the session time
zone, but the session is still pinned to UTC so that timestamps shown or
collected by callers read as UTC clock time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Weather rows take ten to thirty times their stored size when they are sorted. Small
# parts, which become more as the tables grow, keep the memory of a task the same.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Rows for one or two partitions are written as they come, without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the UTC, ANSI and adaptive-execution settings the jobs rely on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_local_session(cores: int = 8, app_name: str = "stratolake") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
        return context.getCheckpointDir() or configured
    if context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stratolake-checkpoints-"))
        return context.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/stratolake/{purpose}-{uuid.uuid4().hex[:12]}"
