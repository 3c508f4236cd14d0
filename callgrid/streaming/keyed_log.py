"""An upsertable table for streaming results, kept as a log of micro-batch versions.

A streaming aggregation in update mode emits, per micro-batch, the full new
value of every key it changed.  Each batch is written to its own folder
``batch_id=<n>``, overwriting that folder, so a batch replayed after a
restart rewrites the same rows instead of adding copies.  Readers see the
table as the latest version of each key, picked by one aggregation.  Writes
never touch earlier batches, so no job reads and overwrites the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid.sources.files import read_if_present


class KeyedVersionLog:
    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store this batch's changed keys under its own folder.

        One action per batch: a second action on the batch would run the
        stateful part of the micro-batch again.
        """
        batch.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """The table now: for each key, the values of its latest batch."""
        stored_schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
        log = read_if_present(lambda: spark.read.schema(stored_schema).parquet(self.path))
        if log is None:
            return spark.createDataFrame([], self.schema)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
        return latest.select(*self.keys, *[F.col(f"__v.{v}").alias(v) for v in values]).select(
            *[f.name for f in self.schema.fields]
        )
