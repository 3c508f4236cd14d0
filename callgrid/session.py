"""Where jobs keep durable intermediate and output data.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local-mode session
without that setting (a test or a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callgrid-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir().rstrip("/")


def durable_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job over one input location finds its state after a restart.

    It lies in the configured shared folder itself: Spark gives every session a
    checkpoint folder of its own below that, which a new session would not find.
    """
    own = work_root(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or own
    return f"{root.rstrip('/')}/callgrid/{job}/{_digest(source)}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input location, the same throughout a session.

    Re-running the same job on the same input reuses the folder, so outputs are
    replaced and streaming checkpoints resume; another input gets another folder.
    """
    return f"{work_root(spark)}/callgrid/{job}/{_digest(source)}"


def _digest(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
