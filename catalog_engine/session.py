"""Session construction and the shared working folder.

Jobs that must persist something (snapshots, quarantined rows, stored vectors,
streaming checkpoints) write below one working folder.  On a cluster that is the
shared folder named by ``spark.catalog_engine.workdir`` or, failing that, by
``spark.checkpoint.dir``.  Only a local-mode session without either setting gets
a fresh temporary folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.catalog_engine.workdir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "catalog_engine",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins at runtime (broadcasting a side only when its measured
    size is under the threshold, splitting skewed partitions), and the Spark UI
    stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Root of the folders the jobs write, read from the session settings."""
    root = spark.conf.get(WORKDIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/catalog_engine"
    if not _is_local(spark):
        raise RuntimeError(
            f"set {WORKDIR_CONF} or {CHECKPOINT_CONF} to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="catalog-engine-")
    spark.conf.set(WORKDIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable; keeps a folder the cluster already names."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    spark.sparkContext.setCheckpointDir(configured or work_dir(spark) + "/checkpoints")


def source_key(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Working folder of one job over one input folder."""
    return f"{work_dir(spark)}/{job}/{source_key(source)}"
