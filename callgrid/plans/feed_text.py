"""Jobs over text feeds: the flat call feed and CSV exports of the call view.

The flat feed lands as text.  Its durations are spans like ``0 days 00:12:34``
and its times ``yyyy-MM-dd HH:mm:ss``; both are parsed strictly, and rows that
do not parse are quarantined with a reason instead of being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_types

from callgrid import schemas
from callgrid.functions import intervals
from callgrid.functions import time as T
from callgrid.operators import enrich
from callgrid.session import job_folder
from callgrid.sources import csv, files, tables

_SPAN_RE = "^(-?[0-9]+) days ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
_TS_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Seconds of a 'D days HH:MM:SS' span in DuckDB; null for any other text.
def _span_seconds_sql(c: str) -> str:
    parts = [f"CAST(regexp_extract({c}, '{_SPAN_RE}', {i}) AS BIGINT)" for i in (1, 2, 3, 4)]
    total = f"{parts[0]} * 86400 + {parts[1]} * 3600 + {parts[2]} * 60 + {parts[3]}"
    return f"CASE WHEN regexp_matches({c}, '{_SPAN_RE}') THEN {total} END"


# Strict 'yyyy-MM-dd HH:mm:ss' parse in DuckDB.
def _strict_ts_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_TS_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flat_call_records(spark, data_dir)


INTERVAL_TO_SECONDS_SQL = f"SELECT call_id, {_span_seconds_sql('call_duration')} AS call_duration FROM flat_call_records"


def interval_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat feed's text duration spans as whole seconds (null when not a span)."""
    flat = _flat(spark, data_dir)
    return flat.select("call_id", intervals.span_text_to_seconds("call_duration").alias("call_duration"))


_SPLIT_DATE = "CASE WHEN strpos(call_start_date_time, ' ') > 0 THEN substr(call_start_date_time, 1, strpos(call_start_date_time, ' ') - 1) ELSE call_start_date_time END"
_SPLIT_TIME = "CASE WHEN strpos(call_start_date_time, ' ') > 0 THEN substr(call_start_date_time, strpos(call_start_date_time, ' ') + 1) END"
COMPOSE_TIMESTAMP_SQL = (
    "SELECT call_id, CAST("
    + _strict_ts_sql(f"(({_SPLIT_DATE}) || ' ' || ({_SPLIT_TIME}))")
    + " AS TIMESTAMP) AS call_start_date_time FROM flat_call_records"
)


def compose_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call starts rebuilt from separate date and time text, null where the text does not parse."""
    flat = _flat(spark, data_dir)
    date_part, time_part = T.split_at_first_space("call_start_date_time")
    return flat.select("call_id", T.compose_timestamp(date_part, time_part).alias("call_start_date_time"))


CSV_SCAN_SQL = "SELECT * FROM flat_call_records"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat feed written as CSV with a header, then read back under the fixed all-text schema."""
    path = f"{job_folder(spark, 'csv_scan', data_dir)}/flat_call_records_csv"
    line_breaks = csv.write_csv(_flat(spark, data_dir), path)
    return csv.read_csv(spark, path, schemas.FLAT_CALL_RECORDS, line_breaks)


# ---------------------------------------------------------------- ingestion

_WHOLE_NUMBER = r"^[0-9]+\z"


def validate_flat_records(raw: DataFrame) -> DataFrame:
    """Typed columns, a rejection ``reason`` (null when valid) and the original text.

    A row is valid when its trimmed call id is a whole number, both times parse
    strictly as ``yyyy-MM-dd HH:mm:ss``, and its duration is null or an exact
    ``D days HH:MM:SS`` span.  The duration is never recomputed from the times.
    """
    id_text = F.trim(F.col("call_id"))
    call_id = F.when(id_text.rlike(_WHOLE_NUMBER), id_text.try_cast("bigint"))
    start = T.strict_timestamp("call_start_date_time")
    end = T.strict_timestamp("call_end_date_time")
    seconds = intervals.span_text_to_seconds("call_duration")
    reason: Column = (
        F.when(call_id.isNull(), F.lit("call_id is not a whole number"))
        .when(start.isNull(), F.lit("call_start_date_time is not yyyy-MM-dd HH:mm:ss"))
        .when(end.isNull(), F.lit("call_end_date_time is not yyyy-MM-dd HH:mm:ss"))
        .when(F.col("call_duration").isNotNull() & seconds.isNull(), F.lit("call_duration is not a D days HH:MM:SS span"))
    )
    return raw.select(
        call_id.alias("call_id"),
        "caller_user_name",
        "callee_user_name",
        "caller_tower_name",
        "callee_tower_name",
        start.alias("call_start_date_time"),
        end.alias("call_end_date_time"),
        seconds.alias("call_duration"),
        "call_type",
        reason.alias("reason"),
        *[F.col(c).alias(f"raw_{c}") for c in raw.columns],
    )


def write_ingested_flat_records(raw: DataFrame, out: str) -> str:
    """Validate the flat feed in one pass and write typed and quarantined rows together.

    Both outcomes are written by one job as the two values (``typed``,
    ``quarantine``) of a partition column, so the feed is read and parsed once;
    typed columns are null on quarantined rows and the original text is null
    on typed rows.  Returns the dataset path; see :func:`read_typed` and
    :func:`read_quarantine`.
    """
    checked = validate_flat_records(raw)
    valid = F.col("reason").isNull()
    typed_cols = [f.name for f in schemas.FLAT_TYPED.fields]
    raw_cols = [f"raw_{c}" for c in raw.columns]
    outcome = F.when(valid, F.lit("typed")).otherwise(F.lit("quarantine"))
    tidy = checked.select(
        *[F.when(valid, F.col(c)).alias(c) for c in typed_cols],
        *[F.when(~valid, F.col(c)).alias(c) for c in raw_cols],
        "reason",
        outcome.alias("outcome"),
    )
    path = f"{out}/by_outcome"
    files.parquet_sink(tidy, path, partition_by=["outcome"])
    return path


def _outcome_schema(raw_columns: list[str]) -> T_types.StructType:
    fields = list(schemas.FLAT_TYPED.fields)
    fields += [T_types.StructField(f"raw_{c}", T_types.StringType(), True) for c in raw_columns]
    fields += [
        T_types.StructField("reason", T_types.StringType(), True),
        T_types.StructField("outcome", T_types.StringType(), True),
    ]
    return T_types.StructType(fields)


def read_typed(spark: SparkSession, path: str, raw_columns: list[str]) -> DataFrame:
    """Typed rows of an ingested feed (empty when none were valid)."""
    stored = spark.read.schema(_outcome_schema(raw_columns)).parquet(path)
    return stored.where(F.col("outcome") == "typed").select(*[f.name for f in schemas.FLAT_TYPED.fields])


def read_quarantine(spark: SparkSession, path: str, raw_columns: list[str]) -> DataFrame:
    """Quarantined rows of an ingested feed: original text and the reason."""
    stored = spark.read.schema(_outcome_schema(raw_columns)).parquet(path)
    return stored.where(F.col("outcome") == "quarantine").select(*[f"raw_{c}" for c in raw_columns], "reason")


_FLAT_ID_OK = "regexp_matches(trim(call_id), '^[0-9]+$') AND TRY_CAST(trim(call_id) AS BIGINT) IS NOT NULL"
INGEST_FLAT_RECORDS_SQL = f"""
SELECT CAST(trim(call_id) AS BIGINT) AS call_id, caller_user_name, callee_user_name, caller_tower_name, callee_tower_name,
       CAST({_strict_ts_sql('call_start_date_time')} AS TIMESTAMP) AS call_start_date_time,
       CAST({_strict_ts_sql('call_end_date_time')} AS TIMESTAMP) AS call_end_date_time,
       {_span_seconds_sql('call_duration')} AS call_duration,
       call_type
FROM flat_call_records
WHERE {_FLAT_ID_OK}
  AND {_strict_ts_sql('call_start_date_time')} IS NOT NULL
  AND {_strict_ts_sql('call_end_date_time')} IS NOT NULL
  AND (call_duration IS NULL OR ({_span_seconds_sql('call_duration')}) IS NOT NULL)
"""


def ingest_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the flat feed, quarantine rows that do not parse, write both; return the typed rows."""
    raw = _flat(spark, data_dir)
    path = write_ingested_flat_records(raw, job_folder(spark, "ingest_flat_records", data_dir))
    return read_typed(spark, path, raw.columns)


# ---------------------------------------------------------------- CSV export of the call view

EXPORT_COLUMNS = [
    "call_id",
    "caller_user_name",
    "callee_user_name",
    "caller_tower_name",
    "callee_tower_name",
    "call_start_date_time",
    "call_start_date",
    "call_start_time",
    "call_end_date_time",
    "call_end_date",
    "call_end_time",
    "call_type",
]


def write_call_details_csv(details: DataFrame, path: str) -> bool:
    """Write the call view as CSV with a header, lines in call-id order across files.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` text.  ``orderBy`` range-
    partitions by call id, so file ``part-00000`` holds the lowest ids.  Returns
    whether a field holds a line break.
    """
    text = details.select(
        F.col("call_id").cast("string").alias("call_id"),
        "caller_user_name",
        "callee_user_name",
        "caller_tower_name",
        "callee_tower_name",
        F.substring(F.col("call_start_date_time").cast("string"), 1, 19).alias("call_start_date_time"),
        "call_start_date",
        "call_start_time",
        F.substring(F.col("call_end_date_time").cast("string"), 1, 19).alias("call_end_date_time"),
        "call_end_date",
        "call_end_time",
        "call_type",
        F.col("call_id").alias("__order"),
    )
    return csv.write_csv(text.orderBy("__order").drop("__order"), path)


EXPORT_CALL_DETAILS_CSV_SQL = """
SELECT CAST(c.id AS VARCHAR) AS call_id, a.user_name AS caller_user_name, b.user_name AS callee_user_name,
       x.tower_name AS caller_tower_name, y.tower_name AS callee_tower_name,
       strftime(c.call_start_date_time, '%Y-%m-%d %H:%M:%S') AS call_start_date_time,
       strftime(c.call_start_date_time, '%Y-%m-%d') AS call_start_date,
       strftime(c.call_start_date_time, '%H:%M:%S') AS call_start_time,
       strftime(c.call_end_date_time, '%Y-%m-%d %H:%M:%S') AS call_end_date_time,
       strftime(c.call_end_date_time, '%Y-%m-%d') AS call_end_date,
       strftime(c.call_end_date_time, '%H:%M:%S') AS call_end_time,
       c.call_type
FROM calls c
JOIN users a ON c.caller_user_id = a.id JOIN users b ON c.callee_user_id = b.id
JOIN cell_towers x ON c.caller_tower_id = x.id JOIN cell_towers y ON c.callee_tower_id = y.id
"""


def export_call_details_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the call view to CSV in call-id order and return the files read back as text."""
    details = enrich.call_details(
        tables.calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir)
    )
    path = f"{job_folder(spark, 'export_call_details_csv', data_dir)}/call_details_csv"
    line_breaks = write_call_details_csv(details, path)
    return csv.read_csv(spark, path, csv.text_schema(EXPORT_COLUMNS), line_breaks)
