"""Session settings and the shared work folder used for checkpoints and stored tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wattgrid", driver_memory: str = "8g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE, no web UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # one BLAS thread per task: tasks already fill the cores
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh private folder, which is
    then recorded as the checkpoint folder for the rest of the session.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="wattgrid-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    import uuid

    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
