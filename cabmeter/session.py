"""Session helpers: the shared work folder and a builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Root folder on shared storage for checkpoints and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Every
    executor and the driver can reach it, unlike a machine-local temporary
    folder, so written tables and checkpoints survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_work_dir(spark)}/checkpoints-{uuid.uuid4().hex}")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs below the shared work folder."""
    return "/".join([shared_work_dir(spark), "cabmeter", *parts])


def local_session(app_name: str = "cabmeter", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on, for trying the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
