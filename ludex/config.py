"""Session construction and the shared working folder.

Jobs that materialise layers or cut lineage write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  Only a local-mode session
without one (tests, a laptop) gets a fresh temporary folder; a cluster session
without a shared folder is refused, since executors cannot share a local one.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ludex",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; a local-mode session without one gets a temporary one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach (HDFS, object store)")
    local = tempfile.mkdtemp(prefix="ludex-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for materialised layers: next to the session's checkpoints."""
    return os.path.join(ensure_checkpoint_dir(spark), "ludex")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder for one run of a job."""
    return os.path.join(workspace_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
