"""Session defaults and the shared work folder.

Jobs that cut lineage (iterations, materialised intermediate tables, stream
state) write under one shared folder.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``: it must live on storage every executor and
the driver can reach, and it survives the loss of an executor.  Only when the
session names no such folder (local runs, tests) do we create one.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def local_session(app: str = "cograph", cores: str = "*", shuffle_partitions: int = 8,
                  work_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at runtime and
    splits skewed join partitions; the UI is off because nothing reads it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if work_dir:
        builder = builder.config("spark.checkpoint.dir", work_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  If the session names none, a local folder is
    created and registered as the checkpoint directory; that fallback only
    suits single-machine runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage all nodes share")
        configured = tempfile.mkdtemp(prefix="cograph-work-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    This materialises the result once, cuts the lineage (a lost executor
    re-reads the files instead of recomputing the plan) and lets several
    consumers share one computation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
