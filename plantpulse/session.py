"""Session settings and the shared work folder used by jobs that store tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
LOCAL_WORK_DIR_CONF = "plantpulse.localWorkDir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on.

    Timestamps are zone-less and read as UTC; adaptive execution re-plans joins
    and coalesces small shuffle partitions at run time and splits skewed join
    partitions.  Only runtime SQL settings are changed, so a session built by
    the deployment keeps its resources.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Partitioned writes keep up to this many files open per task instead of
    # sorting each task's rows by partition first.  A task reads some dozens of small
    # landed files, each with readings of about ten days, which all are partitions.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "256")
    # Tables of many small folders are listed by this many tasks, not one for each folder.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "200")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment, since a folder local
    to one machine is not visible to the executors.  Only a local-mode session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.sparkContext.getConf().get(WORK_DIR_CONF, None) or spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get(LOCAL_WORK_DIR_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} to a shared folder before running jobs that store tables")
        root = tempfile.mkdtemp(prefix="plantpulse-")
        spark.conf.set(LOCAL_WORK_DIR_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
