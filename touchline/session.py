"""Where jobs keep what they write.

Jobs that write tables put them under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage. Only a local session without one gets a private
temporary folder; on a cluster a missing setting is an error, never a silent local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
        folder = sc.getCheckpointDir()
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
