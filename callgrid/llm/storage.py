"""Folders for what a job writes on its way, in the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder; on a
    cluster a machine's own folder would be lost with the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="callgrid-llm-")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    folder = new_folder(spark, job)
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
