"""Where jobs put the tables they write when the caller names no path.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system every executor can reach. Each run
gets its own sub-folder, so a re-run never reads half of an older run's
output. A session on one machine may leave the folder unset and gets a fresh
temporary one; on a cluster that is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="gridledger-checkpoints-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
