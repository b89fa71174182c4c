"""Session settings and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trellis",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for reliable checkpoints, as named by the session.

    It is `spark.checkpoint.dir` (or a directory already set on the context).
    Only a local-mode session without one gets a fresh private folder, since a
    machine-local folder is shared by every task of a single JVM but not by the
    executors of a cluster; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trellis-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "iterative operators need spark.checkpoint.dir set to a folder every executor can reach")


def stable_root(spark: SparkSession) -> str:
    """The folder that the session's configuration names for checkpoints.

    Spark keeps each session's checkpoints in a new folder below it; results that later
    sessions look for belong beside those.
    """
    own = checkpoint_root(spark).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or own.rsplit("/", 1)[0]).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/trellis-{name}-{uuid.uuid4().hex[:12]}"

