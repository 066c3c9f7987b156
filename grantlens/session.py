"""Session helpers: a local session for development, and the shared work folder.

Jobs never change session settings they do not own. Iterative jobs cut their lineage with
``checkpoint()``, which writes to the folder the cluster names in ``spark.checkpoint.dir`` so a
lost executor costs a recomputation of one step, not of the whole loop.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "grantlens") -> SparkSession:
    """A local session sized for development and tests; on a cluster use the cluster's session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the SparkContext's folder, else ``spark.checkpoint.dir``. Only a local-mode session
    without either gets a fresh folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="grantlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint folder for a job's intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/grantlens-{purpose}-{uuid.uuid4().hex}"
