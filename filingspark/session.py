"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe casts are used throughout, UTC keeps
# timestamp arithmetic stable, and AQE re-plans joins and partition counts
# from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

WORK_CONF = "spark.filingspark.work.dir"


def build_session(master: str | None = None, app_name: str = "filingspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the running session (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``).  When neither is set, a ``_checkpoints``
    folder below the session's warehouse folder (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and set on the context.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(configured)
        path = sc.getCheckpointDir()
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the stored tables of one run of ``job``.

    The base is ``spark.filingspark.work.dir`` when set, else the shared
    checkpoint folder; every call gets its own sub-folder.
    """
    base = spark.conf.get(WORK_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/filingspark/{job}/{uuid.uuid4().hex}"
