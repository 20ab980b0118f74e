"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables, models or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "monthcast") -> SparkSession:
    """A local session configured as the library expects: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session without the setting gets a
    new private folder, which is also registered as its checkpoint directory. A
    cluster session without it is an error, because a machine-local folder is
    not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    existing = spark.conf.get("monthcast.workDir", None)
    if existing:
        return existing
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and job outputs survive the loss of an executor"
        )
    base = tempfile.mkdtemp(prefix="monthcast-")
    spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    spark.conf.set("monthcast.workDir", base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used for small intermediate tables (monthly panels, feature tables) that
    several later jobs read: each is computed once, and a lost executor cannot
    force the scan of the raw table to run again.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, job: str):
    """``df`` written as Parquet under the work folder and read back: computed once, and compact to read again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
