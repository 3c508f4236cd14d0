"""Streaming call load: per clock hour, per tower quarter hour, per caller.

The calls table is read as a file stream.  Rows may arrive late (a call can
land up to ``LATENESS`` after calls that started later); a watermark of that
length on the start time bounds the state kept for de-duplicating exact
re-deliveries and for open windows, while every row within it still counts.
The watermark needs a ``timestamp`` column, so the wall-clock start is read
as a UTC instant (``event_time``); windows on it align to wall-clock hours.

Each job writes update-mode results through ``foreachBatch`` into a
:class:`~callgrid.streaming.keyed_log.KeyedVersionLog` and checkpoints its
offsets and state, so a stopped run resumes where it left off.  A file stream
never rereads a path, so a job starts a new count when a file it has read was
replaced, and when rows came too late for the windows that it has closed.
Totals per caller have no windows to close: they accept rows however late, and
keep one state entry for each distinct call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_types

from callgrid import schemas
from callgrid.functions import time as T
from callgrid.session import durable_folder
from callgrid.sources import tables
from callgrid.sources.files import read_if_present
from callgrid.streaming.keyed_log import KeyedVersionLog

LATENESS = "21 days"

HOURLY_SCHEMA = T_types.StructType(
    [
        T_types.StructField("window_start", T_types.TimestampNTZType(), True),
        T_types.StructField("calls", T_types.LongType(), True),
        T_types.StructField("seconds", T_types.LongType(), True),
    ]
)
TOWER_SCHEMA = T_types.StructType(
    [
        T_types.StructField("caller_tower_id", T_types.LongType(), True),
        T_types.StructField("window_start", T_types.TimestampNTZType(), True),
        T_types.StructField("calls", T_types.LongType(), True),
        T_types.StructField("callers", T_types.LongType(), True),
    ]
)
USER_SCHEMA = T_types.StructType(
    [
        T_types.StructField("caller_user_id", T_types.LongType(), True),
        T_types.StructField("calls", T_types.LongType(), True),
        T_types.StructField("seconds", T_types.LongType(), True),
    ]
)
_FILES_SCHEMA = T_types.StructType(
    [
        T_types.StructField("path", T_types.StringType(), True),
        T_types.StructField("length", T_types.LongType(), True),
        T_types.StructField("modificationTime", T_types.TimestampType(), True),
        T_types.StructField("count_no", T_types.LongType(), True),
    ]
)


def read_calls_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Calls files under ``folder`` (matching ``file_glob``) as a stream.

    All files that wait when a run starts form one micro-batch.  In smaller ones
    the watermark would move on between files that were written side by side,
    and drop rows of the later ones.
    """
    return (
        spark.readStream.schema(schemas.CALLS)
        .option("pathGlobFilter", file_glob)
        .parquet(folder)
    )


def distinct_calls(stream: DataFrame, lateness: str | None = LATENESS) -> DataFrame:
    """Exact re-deliveries dropped; state per row is released once the watermark passes it.

    Without ``lateness`` there is no watermark and no row is ever too late.
    """
    timed = stream.withColumn("event_time", T.wall_clock_instant("call_start_date_time"))
    return (timed.withWatermark("event_time", lateness) if lateness else timed).dropDuplicates()


def _seconds() -> F.Column:
    return T.duration_seconds("call_start_date_time", "call_end_date_time")


def hourly_load(calls: DataFrame) -> DataFrame:
    """Distinct calls and their whole seconds (null ends skipped) per hour of the start."""
    return calls.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum(_seconds()), F.lit(0)).cast("bigint").alias("seconds")
    ).select(T.instant_wall_clock("w.start").alias("window_start"), "calls", "seconds")


def tower_windows(calls: DataFrame) -> DataFrame:
    """Distinct calls and distinct callers per caller tower and quarter hour of the start.

    Distinct callers are counted exactly from the set of caller ids kept in
    each (tower, quarter hour) state entry, which a quarter hour bounds.
    """
    return calls.groupBy("caller_tower_id", F.window("event_time", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.size(F.collect_set("caller_user_id")).cast("bigint").alias("callers")
    ).select("caller_tower_id", T.instant_wall_clock("w.start").alias("window_start"), "calls", "callers")


def user_totals(calls: DataFrame) -> DataFrame:
    """Running calls and seconds per caller id over calls whose end is known and not before the start."""
    valid = F.col("call_end_date_time").isNotNull() & (F.col("call_end_date_time") >= F.col("call_start_date_time"))
    return calls.where(valid).groupBy("caller_user_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(_seconds()).cast("bigint").alias("seconds")
    )


def run_to_table(result: DataFrame, table: KeyedVersionLog, checkpoint: str) -> int:
    """Process everything available now into ``table``, checkpointing offsets and state.

    Returns how many rows came later than the watermark allows, and so do not count.
    """
    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file-name pattern to stream a stored table from.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its parent folder, filtered to that file name.
    """
    path = path.rstrip("/")
    files = spark.read.schema(schemas.CALLS).parquet(path).inputFiles()
    name = path.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rsplit("/", 1)[0], name
    return path, "*.parquet"


def note_files(spark: SparkSession, folder: str, pattern: str, record: str, anew: bool = False) -> int:
    """Add the stream's files to ``record``; return the number of the count that they belong to.

    It is one higher than before if a noted file now has another length or
    modification time, or if ``anew`` asks for a new count.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    files = reader.load(folder).select("path", "length", "modificationTime")
    noted = read_if_present(lambda: spark.read.schema(_FILES_SCHEMA).parquet(record))
    if noted is None:
        noted = spark.createDataFrame([], _FILES_SCHEMA)
    count_no = noted.agg(F.max("count_no")).first()[0] or 0
    noted = noted.where(F.col("count_no") == count_no).drop("count_no")
    new = files.subtract(noted)
    if anew or not new.join(noted, "path", "left_semi").isEmpty():
        count_no, new = count_no + 1, files
    if not new.isEmpty():
        new.withColumn("count_no", F.lit(count_no).cast("bigint")).write.mode("append").parquet(record)
    return count_no


def _run(spark: SparkSession, data_dir: str, job: str, build, keys: list[str], schema, lateness: str | None = LATENESS) -> DataFrame:
    folder = durable_folder(spark, job, data_dir)
    source, pattern = stream_source(spark, tables.table_path(data_dir, "calls"))
    late = 0
    while True:
        # Noted before they are read: a file replaced meanwhile then counts as changed in the next run.
        state = f"{folder}/count={note_files(spark, source, pattern, f'{folder}/files', anew=late > 0)}"
        table = KeyedVersionLog(f"{state}/table", keys, schema)
        stream = distinct_calls(read_calls_stream(spark, source, file_glob=pattern), lateness)
        late = run_to_table(build(stream), table, f"{state}/checkpoint")
        if not late:  # a new count reads all files in one batch, before any window closes
            break
    note_files(spark, source, pattern, f"{folder}/files")  # those that came in between
    return table.current(spark)


def streaming_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per clock hour, maintained from the calls stream."""
    return _run(spark, data_dir, "streaming_hourly_load", hourly_load, ["window_start"], HOURLY_SCHEMA)


def streaming_tower_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-hour call load and distinct callers per caller tower, from the calls stream."""
    return _run(
        spark, data_dir, "streaming_tower_windows", tower_windows, ["caller_tower_id", "window_start"], TOWER_SCHEMA
    )


def streaming_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running call counts and talk time per caller id, upserted as calls stream in."""
    return _run(spark, data_dir, "streaming_user_totals", user_totals, ["caller_user_id"], USER_SCHEMA, lateness=None)


_DISTINCT_CALLS = "(SELECT DISTINCT * FROM calls)"
_SECONDS_SQL = "CAST(trunc((epoch_us(call_end_date_time) - epoch_us(call_start_date_time)) / 1000000.0) AS BIGINT)"
STREAMING_HOURLY_LOAD_SQL = f"""
SELECT date_trunc('hour', call_start_date_time) AS window_start, CAST(count(*) AS BIGINT) AS calls,
       CAST(coalesce(sum({_SECONDS_SQL}), 0) AS BIGINT) AS seconds
FROM {_DISTINCT_CALLS} c GROUP BY 1
"""
STREAMING_TOWER_WINDOWS_SQL = f"""
SELECT caller_tower_id, time_bucket(INTERVAL 15 MINUTE, call_start_date_time) AS window_start,
       CAST(count(*) AS BIGINT) AS calls, CAST(count(DISTINCT caller_user_id) AS BIGINT) AS callers
FROM {_DISTINCT_CALLS} c GROUP BY 1, 2
"""
STREAMING_USER_TOTALS_SQL = f"""
SELECT caller_user_id, CAST(count(*) AS BIGINT) AS calls, CAST(sum({_SECONDS_SQL}) AS BIGINT) AS seconds
FROM {_DISTINCT_CALLS} c
WHERE call_end_date_time IS NOT NULL AND call_end_date_time >= call_start_date_time
GROUP BY 1
"""
