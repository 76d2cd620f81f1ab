"""Where jobs keep their outputs and checkpoints.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Only when the session has none - a local test
session - is a fresh folder created and registered as the checkpoint folder.
Every run takes a new sub-folder, so no run reads or overwrites another's
output or checkpoint.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docflow-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of the job ``name``."""
    return f"{work_root(spark).rstrip('/')}/docflow/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored in a fresh folder and read back, for a result that is read more than once or joined on a skewed key."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
