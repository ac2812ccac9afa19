"""Where jobs keep checkpoints, sinks and intermediate tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the
setting is read from the session and only filled in when it is unset (local
runs and tests), never overridden.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A fresh local folder is made only for a local master with nothing set; a
    cluster must name a shared folder, since executors on other machines
    cannot read a machine-local one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="streamload-"))
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _status(spark: SparkSession, path: str):
    """What the file system that serves ``path`` says about it; None when nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; any other trouble with the storage is raised."""
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Operators that read their input in more than one branch (a window and a
    per-bucket summary) would otherwise recompute the whole upstream plan,
    JSON parsing included, once per branch.  A reliable checkpoint also cuts
    the lineage, so a lost executor does not send the job back to the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
