"""Session helpers: the shared working folder and a session builder for command-line use."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, load registries and job outputs without an explicit path live below it,
    so they survive the loss of any executor.  Only a session that runs in one process, as in
    tests, gets a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="shiplens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "shiplens-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the session found it, for the few jobs that run Python there."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)


def build_session(app_name: str = "shiplens", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on (the default settings the jobs are tuned for)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
