"""Publish, load and inspect the six marts.

A publish run cleans its input once and writes ``processed_data`` first;
every other mart is derived from that stored copy, not from the raw input,
so the cleaning (a full de-duplication) runs once, nothing is cached in
executor memory, and a lost executor only re-reads stored files.  Each run
publishes to a folder of its own, which readers see once it is whole.  Any error fails
the run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgrid.operators import cleaning, enrich, towers, traffic, users
from callgrid.operators.ordering import rank_descending
from callgrid.plans import record_reports as rr
from callgrid.plans import star_reports as sr
from callgrid.session import job_folder, work_root
from callgrid.sources import files, tables

log = logging.getLogger(__name__)

MARTS = (
    "processed_data",
    "busiest_hour",
    "call_duration_per_user",
    "high_value_users",
    "low_usage_users",
    "call_data_by_tower",
)


def _write_all(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], root: str) -> dict[str, StructType]:
    """Build and write independent marts as concurrent Spark jobs; any failure fails the run.

    Small marts then share the executors instead of leaving them idle one
    write at a time.
    """

    # Resolve the checkpoint folder once, before builders checkpoint from several threads.
    work_root(spark)

    def build_and_write(name: str) -> StructType:
        df = builders[name]()
        files.parquet_sink(df, f"{root}/{name}")
        return df.schema

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build_and_write, name) for name in builders}
        return {name: future.result() for name, future in futures.items()}


def _segments(per_user_path: str, spark: SparkSession, root: str, cutoff: int) -> dict[str, StructType]:
    stored = spark.read.parquet(per_user_path)
    ranked = rank_descending(stored, "total_call_duration", stored=True)
    ranked = ranked.select("id", "caller_user_name", "total_call_duration", F.col("rank").cast("bigint"))
    return _write_all(
        spark,
        {
            "high_value_users": lambda: users.high_value_users(ranked, cutoff),
            "low_usage_users": lambda: users.low_usage_users(ranked, cutoff),
        },
        root,
    )


def publish_record_marts(
    records: DataFrame, root: str, cutoff: int = users.HIGH_VALUE_CUTOFF
) -> dict[str, StructType]:
    """Clean the geo feed once and write its six marts under ``root``; returns their schemas."""
    spark = records.sparkSession
    processed = traffic.with_call_hours(cleaning.clean_records(records))
    files.parquet_sink(processed, f"{root}/processed_data")
    stored = spark.read.schema(processed.schema).parquet(f"{root}/processed_data")
    usable = cleaning.nonnegative_duration(stored)
    written = {"processed_data": processed.schema}
    written |= _write_all(
        spark,
        {
            "busiest_hour": lambda: traffic.hourly_load(stored),
            "call_duration_per_user": lambda: users.duration_per_user(usable),
            "call_data_by_tower": lambda: towers.tower_usage_geo(usable),
        },
        root,
    )
    written |= _segments(f"{root}/call_duration_per_user", spark, root, cutoff)
    return written


def publish_star_marts(
    calls: DataFrame, users_df: DataFrame, towers_df: DataFrame, root: str, cutoff: int = users.HIGH_VALUE_CUTOFF
) -> dict[str, StructType]:
    """Join, derive durations, clean once and write the six star marts under ``root``.

    ``busiest_hour`` here counts calls per ``start hour-end hour`` label.
    """
    spark = calls.sparkSession
    details = enrich.clean_call_details(calls, users_df, towers_df)
    files.parquet_sink(details, f"{root}/processed_data")
    stored = spark.read.schema(details.schema).parquet(f"{root}/processed_data")
    usable = cleaning.nonnegative_duration(stored)
    written = {"processed_data": details.schema}
    written |= _write_all(
        spark,
        {
            "busiest_hour": lambda: traffic.hour_span_counts(stored).select("call_hour", "count"),
            "call_duration_per_user": lambda: users.duration_per_user(usable),
            "call_data_by_tower": lambda: towers.tower_usage(usable),
        },
        root,
    )
    written |= _segments(f"{root}/call_duration_per_user", spark, root, cutoff)
    return written


def mart_row_counts(spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None) -> DataFrame:
    """One row per mart under ``root``: its name and row count.

    With the marts' ``schemas`` (as returned by a publish run) the files are
    read without a schema-inference pass.
    """

    def read(name: str) -> DataFrame:
        reader = spark.read if not schemas else spark.read.schema(schemas[name])
        return reader.parquet(f"{root}/{name}")

    parts = [
        read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart"), "row_count"
        )
        for name in MARTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published mart as stored; an unknown name is an error."""
    if name not in MARTS:
        raise ValueError(f"unknown mart {name!r}; expected one of {', '.join(MARTS)}")
    return spark.read.parquet(f"{root}/{name}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mart_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each data file of each mart (empty files report 0)."""
    return _union(
        [files.rows_per_file(spark, f"{root}/{name}").select(F.lit(name).alias("mart"), "file_name", "rows") for name in MARTS]
    )


def mart_partition_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each partition of each mart as Spark reads it (empty partitions report 0)."""
    return _union(
        [
            files.rows_per_partition(spark.read.parquet(f"{root}/{name}")).select(
                F.lit(name).alias("mart"), "partition", "rows"
            )
            for name in MARTS
        ]
    )


def inspect_marts(spark: SparkSession, root: str, preview: int = 10) -> DataFrame:
    """Rows and data files per mart; logs each mart's first rows and per-file and per-partition counts."""
    summaries = []
    for name in MARTS:
        path = f"{root}/{name}"
        mart = spark.read.parquet(path)
        for row in mart.limit(preview).collect():
            log.info("%s preview: %s", name, row.asDict())
        per_file = files.rows_per_file(spark, path)
        for row in per_file.collect():
            log.info("%s file %s: %d rows", name, row["file_name"], row["rows"])
        for row in files.rows_per_partition(mart).collect():
            log.info("%s partition %d: %d rows", name, row["partition"], row["rows"])
        summaries.append(
            per_file.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("file_count"),
            ).select(F.lit(name).alias("mart"), "row_count", "file_count")
        )
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- jobs


_RELEASE = "number bigint, root string, source bigint"


def release(spark: SparkSession, base: str, source: int, publish: Callable[[str], dict[str, StructType]]) -> tuple[str, dict[str, StructType]]:
    """Publish marts to a folder of their own and then note them as the latest release under ``base``.

    Readers keep the last release until the new one is whole.  ``source`` is the
    state of the tables before they are read.  Assumes a single writer.
    """
    root = f"{base}/{uuid.uuid4().hex}"
    written = publish(root)
    last = latest_release(spark, base)
    note = [(last.number + 1 if last else 0, root, source)]
    spark.createDataFrame(note, _RELEASE).coalesce(1).write.mode("append").parquet(f"{base}/releases")
    return root, written


def latest_release(spark: SparkSession, base: str) -> Row | None:
    """Number, folder and source state of the latest complete release, if there is one."""
    noted = files.read_if_present(lambda: spark.read.schema(_RELEASE).parquet(f"{base}/releases"))
    return noted.orderBy(F.desc("number")).first() if noted is not None else None


def record_marts_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the marts last published from the geo feed of ``data_dir``."""
    return _latest_root(spark, job_folder(spark, "record_marts", data_dir))


def star_marts_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the marts last published from the star tables of ``data_dir``."""
    return _latest_root(spark, job_folder(spark, "star_marts", data_dir))


def _latest_root(spark: SparkSession, base: str) -> str:
    last = latest_release(spark, base)
    if last is None:
        raise ValueError(f"no marts have been published under {base}")
    return last.root


def _state(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> int:
    return files.stored_state(spark, [tables.table_path(data_dir, name) for name in names])


_RECORD_SOURCES, _STAR_SOURCES = ("call_records",), ("calls", "users", "cell_towers")


def _release_record_marts(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, StructType]]:
    base, source = job_folder(spark, "record_marts", data_dir), _state(spark, data_dir, _RECORD_SOURCES)
    return release(spark, base, source, lambda root: publish_record_marts(tables.call_records(spark, data_dir), root))


def _release_star_marts(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, StructType]]:
    base, source = job_folder(spark, "star_marts", data_dir), _state(spark, data_dir, _STAR_SOURCES)
    stars = tables.calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir)
    return release(spark, base, source, lambda root: publish_star_marts(*stars, root))


def _current_root(spark: SparkSession, data_dir: str, job: str, sources: tuple[str, ...], publish: Callable) -> str:
    """The latest release, published anew only if the tables have changed since."""
    last = latest_release(spark, job_folder(spark, job, data_dir))
    if last and last.source == _state(spark, data_dir, sources):
        return last.root
    return publish(spark, data_dir)[0]


_RANKED_TOTALS = f"(SELECT *, rank() OVER (ORDER BY total_call_duration DESC) AS rank FROM ({rr.USER_TOTALS_SQL}) t)"
PUBLISH_MARTS_FROM_RECORDS_SQL = f"""
SELECT 'processed_data' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM ({rr.CLEAN_RECORDS_SQL}) c
UNION ALL SELECT 'busiest_hour', CAST(count(DISTINCT hour(call_start_date_time)) AS BIGINT) FROM ({rr.CLEAN_RECORDS_SQL}) c
UNION ALL SELECT 'call_duration_per_user', CAST(count(*) AS BIGINT) FROM ({rr.USER_TOTALS_SQL}) t
UNION ALL SELECT 'high_value_users', CAST(count(*) AS BIGINT) FROM {_RANKED_TOTALS} r WHERE rank <= 100
UNION ALL SELECT 'low_usage_users', CAST(count(*) AS BIGINT) FROM {_RANKED_TOTALS} r WHERE rank > 100
UNION ALL SELECT 'call_data_by_tower', CAST(count(DISTINCT caller_tower_name) AS BIGINT) FROM ({rr.USABLE_RECORDS_SQL}) u
"""


def publish_marts_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the geo feed once, publish its six marts, and report each mart's rows."""
    return mart_row_counts(spark, *_release_record_marts(spark, data_dir))


_STAR_USABLE = f"(SELECT * FROM ({sr.CLEAN_DETAILS_SQL}) d WHERE call_duration >= 0)"
_STAR_TOTALS = f"(SELECT caller_user_name, sum(call_duration) AS total_call_duration FROM {_STAR_USABLE} u GROUP BY 1)"
_STAR_RANKED = f"(SELECT *, rank() OVER (ORDER BY total_call_duration DESC) AS rank FROM {_STAR_TOTALS} t)"
PUBLISH_MARTS_FROM_STAR_SQL = f"""
SELECT 'processed_data' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM ({sr.CLEAN_DETAILS_SQL}) c
UNION ALL SELECT 'busiest_hour', CAST(count(DISTINCT CAST(hour(call_start_date_time) AS VARCHAR) || '-' || CAST(hour(call_end_date_time) AS VARCHAR)) AS BIGINT) FROM ({sr.CLEAN_DETAILS_SQL}) c
UNION ALL SELECT 'call_duration_per_user', CAST(count(*) AS BIGINT) FROM {_STAR_TOTALS} t
UNION ALL SELECT 'high_value_users', CAST(count(*) AS BIGINT) FROM {_STAR_RANKED} r WHERE rank <= 100
UNION ALL SELECT 'low_usage_users', CAST(count(*) AS BIGINT) FROM {_STAR_RANKED} r WHERE rank > 100
UNION ALL SELECT 'call_data_by_tower', CAST(count(DISTINCT caller_tower_name) AS BIGINT) FROM {_STAR_USABLE} u
"""


def publish_marts_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the star tables, derive durations, clean once, publish six marts, report their rows."""
    return mart_row_counts(spark, *_release_star_marts(spark, data_dir))


def _published_record_marts(spark: SparkSession, data_dir: str) -> str:
    """Root of the marts published from the geo feed as it now stands."""
    return _current_root(spark, data_dir, "record_marts", _RECORD_SOURCES, _release_record_marts)


MART_REPORT_SQL = rr.HOURLY_MART_SQL


def mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published hourly mart (``busiest_hour``) loaded by name, as stored."""
    return load_mart(spark, _published_record_marts(spark, data_dir), "busiest_hour")


STAR_MART_REPORT_SQL = _STAR_TOTALS[1:-1]
STAR_BUSIEST_HOUR_MART_SQL = f"""
SELECT CAST(hour(call_start_date_time) AS VARCHAR) || '-' || CAST(hour(call_end_date_time) AS VARCHAR) AS call_hour, CAST(count(*) AS BIGINT) AS count
FROM ({sr.CLEAN_DETAILS_SQL}) c GROUP BY 1
"""


def _star_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A mart published from the star tables as they now stand."""
    return load_mart(spark, _current_root(spark, data_dir, "star_marts", _STAR_SOURCES, _release_star_marts), name)


def star_mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk time per user from the star tables' published mart, without its row ids."""
    return _star_mart(spark, data_dir, "call_duration_per_user").select("caller_user_name", "total_call_duration")


def star_busiest_hour_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per start-hour to end-hour label from the star tables' published mart."""
    return _star_mart(spark, data_dir, "busiest_hour")


def inspect_record_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored files of each mart published from the geo feed."""
    return inspect_marts(spark, _published_record_marts(spark, data_dir))


PROCESSED_CALL_RECORDS_SQL = f"""
SELECT *, CAST(hour(call_start_date_time) AS INTEGER) AS call_start_hour, CAST(hour(call_end_date_time) AS INTEGER) AS call_end_hour
FROM ({rr.CLEAN_RECORDS_SQL}) c
"""


def processed_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, hour-enriched geo records, written as the ``processed_data`` mart and read back."""
    path = f"{job_folder(spark, 'processed_call_records', data_dir)}/processed_data"
    files.parquet_sink(traffic.with_call_hours(cleaning.clean_records(tables.call_records(spark, data_dir))), path)
    return spark.read.parquet(path)


PARQUET_SINK_SQL = "SELECT * FROM call_records"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo feed written as Parquet over any earlier output, then read back."""
    path = f"{job_folder(spark, 'parquet_sink', data_dir)}/call_records"
    files.parquet_sink(tables.call_records(spark, data_dir), path)
    return spark.read.parquet(path)
