"""Read the input tables of a data folder under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrid import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder (``<name>.parquet``, a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table (``users``, ``calls``, ...) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers: id, phone number, user name, email."""
    return read_table(spark, data_dir, "users")


def cell_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell towers: id, name, location."""
    return read_table(spark, data_dir, "cell_towers")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls: ids of both users and towers, start, end and type."""
    return read_table(spark, data_dir, "calls")


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo call feed: names, times, integer duration, type and coordinates."""
    return read_table(spark, data_dir, "call_records")


def flat_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat call feed, every column text."""
    return read_table(spark, data_dir, "flat_call_records")
