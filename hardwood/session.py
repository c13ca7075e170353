"""Session construction and the shared scratch location for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "hardwood",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that joins against small game-level tables
    become broadcasts only after their runtime size is known, and skewed
    shuffle partitions are split.  The UI is off: jobs are non-interactive.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_root(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own, which is also
    registered as the checkpoint directory.
    """
    root = _configured_checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="hardwood-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/hardwood-work/{label}-{uuid.uuid4().hex[:12]}"
    local = urlparse(path).path if path.startswith("file:") else path
    if "://" not in local and ":" not in local.split("/", 1)[0]:
        os.makedirs(local, exist_ok=True)
    return path
