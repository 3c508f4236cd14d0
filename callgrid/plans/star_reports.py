"""Jobs over the star tables: calls, users and cell_towers.

Calls join their dimensions by id; a call whose user or tower reference is
missing (or null) drops out of every joined report.  Durations are derived
from start and end, in whole seconds truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators import enrich, integrity, towers, traffic
from callgrid.operators.ordering import top_n
from callgrid.session import job_folder
from callgrid.sources import files, tables

_DETAILS_FROM = """
FROM calls c
JOIN users a ON c.caller_user_id = a.id
JOIN users b ON c.callee_user_id = b.id
JOIN cell_towers x ON c.caller_tower_id = x.id
JOIN cell_towers y ON c.callee_tower_id = y.id
"""
# Whole seconds from start to end, truncated toward zero (DuckDB).
_SECONDS = "CAST(trunc((epoch_us({e}) - epoch_us({s})) / 1000000.0) AS BIGINT)"

# The twelve-column call view.
CALL_DETAILS_SQL = f"""
SELECT c.id AS call_id, a.user_name AS caller_user_name, b.user_name AS callee_user_name,
       x.tower_name AS caller_tower_name, y.tower_name AS callee_tower_name,
       c.call_start_date_time,
       strftime(c.call_start_date_time, '%Y-%m-%d') AS call_start_date,
       strftime(c.call_start_date_time, '%H:%M:%S') AS call_start_time,
       c.call_end_date_time,
       strftime(c.call_end_date_time, '%Y-%m-%d') AS call_end_date,
       strftime(c.call_end_date_time, '%H:%M:%S') AS call_end_time,
       c.call_type
{_DETAILS_FROM}
"""
_DETAILS_WITH_DURATION_SQL = f"""
SELECT d.*, {_SECONDS.format(s="call_start_date_time", e="call_end_date_time")} AS call_duration
FROM ({CALL_DETAILS_SQL}) d
"""
# Clean details: no nulls, exact repeats once.
CLEAN_DETAILS_SQL = f"""
SELECT DISTINCT * FROM ({_DETAILS_WITH_DURATION_SQL}) d
WHERE call_id IS NOT NULL AND caller_user_name IS NOT NULL AND callee_user_name IS NOT NULL
  AND caller_tower_name IS NOT NULL AND callee_tower_name IS NOT NULL AND call_start_date_time IS NOT NULL
  AND call_start_date IS NOT NULL AND call_start_time IS NOT NULL AND call_end_date_time IS NOT NULL
  AND call_end_date IS NOT NULL AND call_end_time IS NOT NULL AND call_type IS NOT NULL AND call_duration IS NOT NULL
"""


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.calls(spark, data_dir)


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.call_details(_calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir))


def clean_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call details with duration, rows with a null dropped, exact repeats once."""
    return enrich.clean_call_details(
        _calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir)
    )


# ---------------------------------------------------------------- joins

JOIN_USERS_SQL = """
SELECT c.id, c.caller_user_id, c.callee_user_id, a.user_name AS caller_user_name, b.user_name AS callee_user_name
FROM calls c JOIN users a ON c.caller_user_id = a.id JOIN users b ON c.callee_user_id = b.id
"""
JOIN_TOWERS_SQL = """
SELECT c.id, c.caller_tower_id, c.callee_tower_id, x.tower_name AS caller_tower_name, y.tower_name AS callee_tower_name
FROM calls c JOIN cell_towers x ON c.caller_tower_id = x.id JOIN cell_towers y ON c.callee_tower_id = y.id
"""


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with caller and callee user names attached."""
    return enrich.join_users(_calls(spark, data_dir), tables.users(spark, data_dir))


def join_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with caller and callee tower names attached."""
    return enrich.join_towers(_calls(spark, data_dir), tables.cell_towers(spark, data_dir))


def call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-column denormalised call view."""
    return _details(spark, data_dir)


PROCESSED_CALL_DETAILS_SQL = CLEAN_DETAILS_SQL


def processed_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned call view with durations, written as the ``processed_data`` mart and read back."""
    path = f"{job_folder(spark, 'star_marts', data_dir)}/processed_data"
    files.parquet_sink(clean_details(spark, data_dir), path)
    return files.parquet_scan(spark, path)


RENAME_REORDER_SQL = "SELECT * FROM calls"


def rename_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls as exported under the database's spelling, renamed and reordered to the project's columns."""
    exported = enrich.to_source_spelling(
        _calls(spark, data_dir),
        order=[
            "CALL_TYPE",
            "ID",
            "CALEE_TOWER_ID",
            "CALLER_USER_ID",
            "CALL_END_DATE_TIME",
            "CALEE_USER_ID",
            "CALLER_TOWER_ID",
            "CALL_START_DATE_TIME",
        ],
    )
    return enrich.rename_reorder(exported)


# ---------------------------------------------------------------- integrity

FK_ORPHANS_SQL = """
SELECT DISTINCT * FROM (
  SELECT id AS call_id, 'caller_user' AS constraint_name, caller_user_id AS missing_id FROM calls
   WHERE caller_user_id IS NOT NULL AND caller_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT id, 'callee_user', callee_user_id FROM calls
   WHERE callee_user_id IS NOT NULL AND callee_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT id, 'caller_tower', caller_tower_id FROM calls
   WHERE caller_tower_id IS NOT NULL AND caller_tower_id NOT IN (SELECT id FROM cell_towers WHERE id IS NOT NULL)
  UNION ALL
  SELECT id, 'callee_tower', callee_tower_id FROM calls
   WHERE callee_tower_id IS NOT NULL AND callee_tower_id NOT IN (SELECT id FROM cell_towers WHERE id IS NOT NULL))
"""


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose user or tower references point at rows that do not exist."""
    return integrity.fk_orphans(_calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir))


# Ids a cascade-delete run removes: users whose id is a multiple of 997, towers of 101.
DELETED_USER_ID_MULTIPLE = 997
DELETED_TOWER_ID_MULTIPLE = 101

CASCADE_DELETE_SQL = f"""
SELECT * FROM calls
WHERE NOT coalesce(caller_user_id IN (SELECT id FROM users WHERE id % {DELETED_USER_ID_MULTIPLE} = 0), false)
  AND NOT coalesce(callee_user_id IN (SELECT id FROM users WHERE id % {DELETED_USER_ID_MULTIPLE} = 0), false)
  AND NOT coalesce(caller_tower_id IN (SELECT id FROM cell_towers WHERE id % {DELETED_TOWER_ID_MULTIPLE} = 0), false)
  AND NOT coalesce(callee_tower_id IN (SELECT id FROM cell_towers WHERE id % {DELETED_TOWER_ID_MULTIPLE} = 0), false)
"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete chosen users and towers with every call referencing them; write the survivors anew.

    The surviving users, towers and calls are written to a new location; the
    calls are returned as read back from it.
    """
    u, t, c = tables.users(spark, data_dir), tables.cell_towers(spark, data_dir), _calls(spark, data_dir)
    gone_users = u.where(F.col("id") % DELETED_USER_ID_MULTIPLE == 0).select("id")
    gone_towers = t.where(F.col("id") % DELETED_TOWER_ID_MULTIPLE == 0).select("id")
    kept_users, kept_towers, kept_calls = integrity.cascade_delete(c, u, t, gone_users, gone_towers)
    out = job_folder(spark, "cascade_delete", data_dir)
    files.parquet_sink(kept_users, f"{out}/users")
    files.parquet_sink(kept_towers, f"{out}/cell_towers")
    files.parquet_sink(kept_calls, f"{out}/calls")
    return files.parquet_scan(spark, f"{out}/calls")


_CALL_COLUMN_LIST = [
    "id",
    "caller_user_id",
    "callee_user_id",
    "caller_tower_id",
    "callee_tower_id",
    "call_start_date_time",
    "call_end_date_time",
    "call_type",
]
CONSTRAINT_AUDIT_SQL = """
WITH u AS (SELECT id, count(*) n FROM users GROUP BY id),
     t AS (SELECT id, count(*) n FROM cell_towers GROUP BY id),
     c AS (SELECT id, count(*) n FROM calls GROUP BY id)
SELECT 'users' AS table_name, 'users.id.duplicate' AS rule, CAST(coalesce((SELECT sum(n) FROM u WHERE n > 1 AND id IS NOT NULL), 0) AS BIGINT) AS violations
UNION ALL SELECT 'users', 'users.user_name.null', (SELECT count(*) FROM users WHERE user_name IS NULL)
UNION ALL SELECT 'users', 'users.user_name.too_long', (SELECT count(*) FROM users WHERE length(user_name) > 255)
UNION ALL SELECT 'users', 'users.user_email.too_long', (SELECT count(*) FROM users WHERE length(user_email) > 255)
UNION ALL SELECT 'cell_towers', 'cell_towers.id.duplicate', CAST(coalesce((SELECT sum(n) FROM t WHERE n > 1 AND id IS NOT NULL), 0) AS BIGINT)
UNION ALL SELECT 'cell_towers', 'cell_towers.tower_name.null', (SELECT count(*) FROM cell_towers WHERE tower_name IS NULL)
UNION ALL SELECT 'cell_towers', 'cell_towers.tower_name.too_long', (SELECT count(*) FROM cell_towers WHERE length(tower_name) > 255)
UNION ALL SELECT 'cell_towers', 'cell_towers.tower_location.too_long', (SELECT count(*) FROM cell_towers WHERE length(tower_location) > 255)
UNION ALL SELECT 'calls', 'calls.id.duplicate', CAST(coalesce((SELECT sum(n) FROM c WHERE n > 1 AND id IS NOT NULL), 0) AS BIGINT)
""" + "".join(
    f"UNION ALL SELECT 'calls', 'calls.{col}.null', (SELECT count(*) FROM calls WHERE {col} IS NULL)\n"
    for col in _CALL_COLUMN_LIST
) + "UNION ALL SELECT 'calls', 'calls.call_type.too_long', (SELECT count(*) FROM calls WHERE length(call_type) > 255)\n"


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the star tables' key, not-null and length rules, per rule."""
    return integrity.constraint_audit(tables.users(spark, data_dir), tables.cell_towers(spark, data_dir), _calls(spark, data_dir))


# ---------------------------------------------------------------- per-call functions

HOUR_SPAN_LABEL_SQL = """
SELECT id, CAST(hour(call_start_date_time) AS VARCHAR) || '-' || CAST(hour(call_end_date_time) AS VARCHAR) AS call_hour
FROM calls
"""
CALENDAR_KEYS_SQL = """
SELECT id, CAST(call_start_date_time AS DATE) AS call_date, strftime(call_start_date_time, '%Y-%m') AS call_month FROM calls
"""
CALL_DURATION_SECONDS_SQL = f"""
SELECT id, {_SECONDS.format(s="call_start_date_time", e="call_end_date_time")} AS call_duration FROM calls
"""
SPLIT_DATE_TIME_SQL = """
SELECT id, strftime(call_start_date_time, '%Y-%m-%d') AS call_start_date, strftime(call_start_date_time, '%H:%M:%S') AS call_start_time,
       strftime(call_end_date_time, '%Y-%m-%d') AS call_end_date, strftime(call_end_date_time, '%H:%M:%S') AS call_end_time
FROM calls
"""


def hour_span_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's unpadded ``start hour-end hour`` label."""
    c = _calls(spark, data_dir)
    return c.select("id", T.hour_span_label("call_start_date_time", "call_end_date_time").alias("call_hour"))


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's start date and ``yyyy-MM`` month key."""
    c = _calls(spark, data_dir)
    return c.select(
        "id", T.call_date("call_start_date_time").alias("call_date"), T.call_month("call_start_date_time").alias("call_month")
    )


def call_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's duration in whole seconds, truncated toward zero."""
    c = _calls(spark, data_dir)
    return c.select("id", T.duration_seconds("call_start_date_time", "call_end_date_time").alias("call_duration"))


def split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's start and end as separate date text and time text."""
    c = _calls(spark, data_dir)
    return c.select(
        "id",
        T.date_text("call_start_date_time").alias("call_start_date"),
        T.time_text("call_start_date_time").alias("call_start_time"),
        T.date_text("call_end_date_time").alias("call_end_date"),
        T.time_text("call_end_date_time").alias("call_end_time"),
    )


# ---------------------------------------------------------------- reports

HOUR_SPAN_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY call_hour) AS INTEGER) AS position, call_hour, count
FROM (SELECT CAST(hour(call_start_date_time) AS VARCHAR) || '-' || CAST(hour(call_end_date_time) AS VARCHAR) AS call_hour,
             CAST(count(*) AS BIGINT) AS count
      FROM ({CLEAN_DETAILS_SQL}) d GROUP BY 1) s
"""
TOWER_USAGE_SQL = f"""
SELECT caller_tower_name, CAST(sum(call_duration) AS BIGINT) AS total_call_duration,
       CAST(count(caller_user_name) AS BIGINT) AS total_users
FROM ({CLEAN_DETAILS_SQL}) d WHERE call_duration >= 0 GROUP BY caller_tower_name
"""
TOWER_DISTINCT_USERS_SQL = f"""
SELECT caller_tower_name, CAST(sum(call_duration) AS BIGINT) AS total_call_duration,
       CAST(count(DISTINCT caller_user_id) AS BIGINT) AS total_users
FROM (SELECT DISTINCT c.id AS call_id, c.caller_user_id, a.user_name AS caller_user_name, b.user_name AS callee_user_name,
             x.tower_name AS caller_tower_name, y.tower_name AS callee_tower_name,
             c.call_start_date_time, c.call_end_date_time, c.call_type,
             {_SECONDS.format(s="c.call_start_date_time", e="c.call_end_date_time")} AS call_duration
      {_DETAILS_FROM}) r
WHERE call_id IS NOT NULL AND caller_user_id IS NOT NULL AND caller_user_name IS NOT NULL AND callee_user_name IS NOT NULL
  AND caller_tower_name IS NOT NULL AND callee_tower_name IS NOT NULL AND call_start_date_time IS NOT NULL
  AND call_end_date_time IS NOT NULL AND call_type IS NOT NULL AND call_duration IS NOT NULL AND call_duration >= 0
GROUP BY caller_tower_name
"""
DAILY_TOWER_LOAD_SQL = f"""
SELECT CAST(c.call_start_date_time AS DATE) AS call_date, c.caller_tower_id, t.tower_name,
       CAST(count(*) AS BIGINT) AS calls,
       CAST(coalesce(sum(CASE WHEN c.call_end_date_time IS NOT NULL AND c.call_end_date_time >= c.call_start_date_time
                              THEN {_SECONDS.format(s="c.call_start_date_time", e="c.call_end_date_time")} END), 0) AS BIGINT) AS seconds
FROM (SELECT DISTINCT * FROM calls) c JOIN cell_towers t ON c.caller_tower_id = t.id
GROUP BY 1, 2, 3
"""
TABLE_ROW_COUNTS_SQL = """
SELECT CAST((SELECT count(*) FROM users) AS BIGINT) AS total_users,
       CAST((SELECT count(*) FROM cell_towers) AS BIGINT) AS total_towers,
       CAST((SELECT count(*) FROM calls) AS BIGINT) AS total_calls
"""
PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, caller_user_id NULLS FIRST, callee_user_id NULLS FIRST,
         caller_tower_id NULLS FIRST, callee_tower_id NULLS FIRST, call_start_date_time NULLS FIRST,
         call_end_date_time NULLS FIRST, call_type NULLS FIRST) AS INTEGER) AS position, *
FROM calls
ORDER BY position LIMIT 10
"""
PARQUET_SCAN_SQL = "SELECT * FROM calls"


STAR_HOURLY_LOAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY call_start_hour) AS BIGINT) AS call_hour_id,
       call_start_hour, total_call_count, total_call_duration
FROM (SELECT CAST(hour(call_start_date_time) AS INTEGER) AS call_start_hour,
             CAST(count(*) AS BIGINT) AS total_call_count,
             CAST(sum(call_duration) AS BIGINT) AS total_call_duration
      FROM ({CLEAN_DETAILS_SQL}) d GROUP BY 1) h
"""


def star_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per start hour over the cleaned star details, with a dense hour id.

    The hourly mart built from the operational tables rather than the flat
    feed: calls joined to users and towers, durations derived, nulls dropped
    and exact repeats kept once; negative durations stay.
    """
    return traffic.hourly_load(clean_details(spark, data_dir))


def hour_span_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per start-hour to end-hour label over clean details, in text order of the label."""
    return traffic.hour_span_counts(clean_details(spark, data_dir))


def tower_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk time and call count per caller tower name over clean star details."""
    usable = clean_details(spark, data_dir).where(F.col("call_duration") >= 0)
    return towers.tower_usage(usable)


def tower_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct callers (by user id) per caller tower name over clean star details."""
    stars = _calls(spark, data_dir), tables.users(spark, data_dir), tables.cell_towers(spark, data_dir)
    # Duration derives from start and end, so it is added after the de-duplication.
    kept = enrich.with_duration(enrich.clean_joined(enrich.details_with_caller_id, *stars))
    usable = kept.where(F.col("call_duration") >= 0)
    return towers.tower_distinct_users(usable)


def daily_tower_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per day and caller tower, for capacity planning."""
    return traffic.daily_tower_load(_calls(spark, data_dir), tables.cell_towers(spark, data_dir))


def approx_distinct_callers_per_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct callers per caller tower id, cheap at any scale."""
    return towers.approx_distinct_callers(_calls(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of users, cell_towers and calls in one summary row."""
    def count_of(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        count_of(tables.users(spark, data_dir)).alias("total_users"),
        count_of(tables.cell_towers(spark, data_dir)).alias("total_towers"),
        count_of(_calls(spark, data_dir)).alias("total_calls"),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten calls in a repeatable order (id, then every further column, nulls first)."""
    c = _calls(spark, data_dir)
    head = top_n(c, [(name, True) for name in c.columns], 10)
    return head.select("position", *c.columns)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored calls dataset read back in full."""
    return files.parquet_scan(spark, tables.table_path(data_dir, "calls"))

# The calls table of a data folder is stored as the single file calls.parquet.
PARTITION_ROW_COUNTS_SQL = "SELECT 'calls.parquet' AS file_name, CAST(count(*) AS BIGINT) AS rows FROM calls"


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each stored data file of calls, empty files reported as zero."""
    return files.rows_per_file(spark, tables.table_path(data_dir, "calls"))


def table_size_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of the calls table in MiB, to two decimals."""
    return files.stored_size_mb(spark, tables.table_path(data_dir, "calls"), "calls")
