"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from measured sizes (so a
# small side is broadcast only once its real size is known), splits skewed
# shuffle partitions and coalesces tiny ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hustings",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package defaults applied.

    On a cluster pass no ``master`` and let spark-submit decide; ``conf``
    overrides or extends the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables, job outputs and stream checkpoints.

    It is the session's checkpoint folder, which a cluster sets to shared
    storage through ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder; on a cluster a missing setting
    is an error, because a machine-local folder would lose data with its
    executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hustings-"))
        folder = sc.getCheckpointDir()
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one run of ``job``."""
    return os.path.join(shared_dir(spark), "outputs", job, uuid.uuid4().hex)
