"""Stored datasets: Parquet read and write, data-file listings and sizes.

File listings use the ``binaryFile`` source with only the path and length
columns selected, so no file content is read; row counts per file use the
``_metadata`` column of the Parquet scan.  Hidden and marker files (names
starting with ``_`` or ``.``) are never listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset (a file or a folder) in full."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its location does not exist yet.

    Any other fault is raised: data that cannot be read must not pass for data
    that was never written.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the location held before."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_state(spark: SparkSession, paths: list[str]) -> int:
    """A number that changes when a data file under ``paths`` is added, removed or replaced."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(paths)
    return listing.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet data file under ``path``: path, file_name, length."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("_metadata.file_path", "path", "length")
    )
    return listing.select("file_path", "path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "length")


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each data file under ``path``; files without rows report 0."""
    counted = (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(path)
        .select("_metadata.file_path")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Folders of one dataset can repeat a file name, so files are told apart by their full path.
    files = data_files(spark, path).select("file_path", "file_name")
    return files.join(counted, "file_path", "left").select(
        "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition of ``df`` as Spark reads it; empty partitions report 0."""
    spark = df.sparkSession
    counted = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(df.rdd.getNumPartitions()).select(F.col("id").cast("int").alias("partition"))
    return every.join(counted, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def stored_size_mb(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Total bytes of the data files under ``path`` in MiB, rounded half up to two places.

    Rounding is done in integer hundredths so no binary fraction can tip it.
    """
    sizes = data_files(spark, path).agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    hundredths = F.expr("(bytes * 100 + 524288) div 1048576")
    return sizes.select(F.lit(table_name).alias("table_name"), (hundredths / F.lit(100.0)).alias("size_mb"))
