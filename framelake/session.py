"""Session helpers: a local session for tools and tests, and checkpoint-folder lookup."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "framelake") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results that several branches read.

    With a checkpoint folder (shared storage) the rows are written there as a Parquet table and
    survive the loss of any executor; without one they are kept with ``MEMORY_AND_DISK`` and
    recomputed from lineage if lost.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base:
        path = f"{base.rstrip('/')}/framelake-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def scratch_location(spark: SparkSession, name: str) -> str:
    """A folder under the session's checkpoint directory for job-owned intermediate tables.

    Intermediate tables must live on storage every executor can reach. A session that runs in one
    process gets a temporary folder if none is configured; on a cluster that is an error.
    """
    base = checkpoint_dir(spark)
    if not base and re.match(r"local($|\[)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="framelake-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) for jobs that write intermediate tables")
    return os.path.join(base.rstrip("/"), name)
