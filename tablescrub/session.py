"""Session helpers: where jobs write their tables, and a local session for trying things out."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and streaming progress go below it, so they survive the
    loss of any executor. When the setting is absent on a local session a
    folder is created for it; on a cluster a machine-local folder would be
    wrong, so the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescrub-"))
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/tablescrub/{name}-{uuid.uuid4().hex}"


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tablescrub")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
