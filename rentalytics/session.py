"""Spark session defaults and the shared work folder.

Jobs never build their own session; callers pass one. ``build_session`` is a
convenience for scripts and tests with the settings these jobs are tuned for.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "rentalytics",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and no web UI.

    The number of shuffle partitions stays as the cluster or the caller configured it
    unless ``shuffle_partitions`` is given. ``driver_memory`` matters in local mode, where the driver JVM also runs the tasks;
    it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streaming de-duplication keeps every seen payment id: keep that state on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and job state.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset (a local
    session, as in tests) a fresh folder is made and registered as the checkpoint
    folder, so that later calls in the same session share it.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured and not registered:
        # Named in the configuration but not yet registered with the context.
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or registered
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="rentalytics-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_KEY, local)
    return spark.conf.get(CHECKPOINT_KEY)


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the work root for one job; ``fresh`` gives a new one per call."""
    root = work_root(spark)
    if fresh:
        return f"{root}/{name}/{uuid.uuid4().hex}"
    return f"{root}/{name}"
