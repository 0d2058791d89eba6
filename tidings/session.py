"""Session construction and the shared working folder.

Jobs that must write (tables, text folders, stream checkpoints) write below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, unlike a machine-local temporary folder, so a lost executor
never takes written output with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidings", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    On a local master with no folder configured, a fresh scratch folder is
    set as the session's checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tidings/{job}-{uuid.uuid4().hex[:12]}"
