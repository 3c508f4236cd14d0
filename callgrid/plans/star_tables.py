"""The star tables as typed Spark SQL tables: create, load, truncate, append.

Tables live in a database of their own whose files sit under the shared work
folder.  Loading enforces what the operational database declares (keys,
not-null columns, foreign keys) and quarantines calls that break a rule,
with the rule, instead of dropping them silently.  Loads append only rows
not yet present, so running the same load again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid import schemas
from callgrid.operators.ordering import dense_ids
from callgrid.session import job_folder, work_root
from callgrid.sources import files, tables

STAR_TABLES = ("users", "cell_towers", "calls")
_SCHEMAS = {"users": schemas.USERS, "cell_towers": schemas.CELL_TOWERS, "calls": schemas.CALLS}


def database_for(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """A database name and folder for one job over one input location."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"callgrid_{job}_{digest}", job_folder(spark, job, data_dir)


def ensure_star_tables(spark: SparkSession, database: str, location: str) -> dict[str, bool]:
    """Create the database and the three typed tables when absent; never replace one.

    Returns, per table, whether this call created it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    created = {}
    for name in STAR_TABLES:
        exists = spark.catalog.tableExists(f"{database}.{name}")
        if not exists:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _SCHEMAS[name].fields)
            # Managed tables under the database folder (so TRUNCATE TABLE is allowed).
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")
        created[name] = not exists
    return created


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _SCHEMAS[name].fields])


def table_columns(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the three tables: name, Spark type and 1-based position."""
    rows = [
        (name, field.name, field.dataType.simpleString(), i + 1)
        for name in STAR_TABLES
        for i, field in enumerate(spark.table(f"{database}.{name}").schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


CREATE_STAR_TABLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', '{f.name}', '{f.dataType.simpleString()}', {i + 1})"
    for name in STAR_TABLES
    for i, f in enumerate(_SCHEMAS[name].fields)
) + ") AS t(table_name, column_name, data_type, position)"


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed star tables if absent, fill those without rows, and list their columns.

    A run that was stopped after creating a table is so completed by the next.
    """
    database, location = database_for(spark, "create_star_tables", data_dir)
    ensure_star_tables(spark, database, location)
    for name in STAR_TABLES:
        if spark.table(f"{database}.{name}").isEmpty():
            _typed(tables.read_table(spark, data_dir, name), name).write.insertInto(f"{database}.{name}")
    return table_columns(spark, database)


# ---------------------------------------------------------------- constraint-checked load

_CALL_COLUMNS = [f.name for f in schemas.CALLS.fields]


def check_calls(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """Calls (every copy) with ``broken_rule``: null when the row may load.

    Rules, first broken one reported: every column non-null; both user ids in
    users; both tower ids in cell_towers; the id has exactly one distinct row.
    """
    one_version = calls.dropDuplicates().groupBy("id").agg(F.count(F.lit(1)).alias("__versions"))
    flagged = calls
    for column, parent in (
        ("caller_user_id", users),
        ("callee_user_id", users),
        ("caller_tower_id", towers),
        ("callee_tower_id", towers),
    ):
        # Parent ids are unique; a distinct() here would keep adaptive execution from splitting a busy caller.
        keys = parent.select(F.col("id").alias(column), F.lit(True).alias(f"__ok_{column}"))
        flagged = flagged.join(keys, column, "left")
    flagged = flagged.join(one_version, "id", "left")
    any_null = F.lit(False)
    for c in _CALL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    rule = F.when(any_null, F.lit("not_null"))
    for column, name in (
        ("caller_user_id", "caller_user_fk"),
        ("callee_user_id", "callee_user_fk"),
        ("caller_tower_id", "caller_tower_fk"),
        ("callee_tower_id", "callee_tower_fk"),
    ):
        rule = rule.when(F.col(f"__ok_{column}").isNull(), F.lit(name))
    rule = rule.when(F.col("__versions") != 1, F.lit("id_has_several_versions"))
    return flagged.select(*_CALL_COLUMNS, rule.alias("broken_rule"))


def load_checked_star_tables(
    spark: SparkSession, users: DataFrame, towers: DataFrame, calls: DataFrame, database: str, location: str
) -> DataFrame:
    """Load users, then towers, then checked calls; quarantine rejected calls with their rule.

    Only rows whose key is not yet in a table are appended, so a rerun on the
    same input leaves every table unchanged.  Returns, per table, the rows now
    in it and the input rows rejected (each copy counted).
    """
    ensure_star_tables(spark, database, location)
    for name, df in (("users", users), ("cell_towers", towers)):
        target = spark.table(f"{database}.{name}").select("id")
        _typed(df, name).join(target, "id", "left_anti").write.insertInto(f"{database}.{name}")
    work_root(spark)
    checked = check_calls(calls, users, towers).checkpoint(eager=True)
    rejected_path = f"{location}/calls_rejected"
    files.parquet_sink(checked.where(F.col("broken_rule").isNotNull()), rejected_path)
    accepted = checked.where(F.col("broken_rule").isNull()).select(*_CALL_COLUMNS).dropDuplicates()
    present = spark.table(f"{database}.calls").select("id")
    _typed(accepted, "calls").join(present, "id", "left_anti").write.insertInto(f"{database}.calls")
    counts = None
    for name in STAR_TABLES:
        if name == "calls":
            rejected = spark.read.parquet(rejected_path).select(F.count(F.lit(1))).scalar()
        else:
            rejected = F.lit(0)
        part = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(name).alias("table_name"), "loaded_rows", rejected.cast("bigint").alias("rejected_rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


_ACCEPTED_CALLS_SQL = """
SELECT * FROM calls
WHERE id IS NOT NULL AND caller_user_id IS NOT NULL AND callee_user_id IS NOT NULL AND caller_tower_id IS NOT NULL
  AND callee_tower_id IS NOT NULL AND call_start_date_time IS NOT NULL AND call_end_date_time IS NOT NULL AND call_type IS NOT NULL
  AND caller_user_id IN (SELECT id FROM users) AND callee_user_id IN (SELECT id FROM users)
  AND caller_tower_id IN (SELECT id FROM cell_towers) AND callee_tower_id IN (SELECT id FROM cell_towers)
  AND id IN (SELECT id FROM (SELECT DISTINCT * FROM calls) d GROUP BY id HAVING count(*) = 1)
"""
LOAD_STAR_TABLES_SQL = f"""
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS loaded_rows, CAST(0 AS BIGINT) AS rejected_rows FROM users
UNION ALL SELECT 'cell_towers', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM cell_towers
UNION ALL SELECT 'calls', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ({_ACCEPTED_CALLS_SQL}) a) d) AS BIGINT),
                 CAST((SELECT count(*) FROM calls) - (SELECT count(*) FROM ({_ACCEPTED_CALLS_SQL}) a) AS BIGINT)
"""


def load_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed star tables if absent and load them, quarantining calls that break a rule."""
    database, location = database_for(spark, "load_star_tables", data_dir)
    return load_checked_star_tables(
        spark,
        tables.users(spark, data_dir),
        tables.cell_towers(spark, data_dir),
        tables.calls(spark, data_dir),
        database,
        location,
    )


# ---------------------------------------------------------------- truncate

TRUNCATE_TABLES_SQL = (
    "SELECT * FROM (VALUES ('users', CAST(0 AS BIGINT), CAST(4 AS BIGINT)), ('cell_towers', 0, 3), ('calls', 0, 8)) "
    "AS t(table_name, row_count, column_count)"
)


def truncate_star_tables(spark: SparkSession, database: str) -> None:
    """Empty the three tables together, keeping their schemas."""
    for name in STAR_TABLES:
        spark.sql(f"TRUNCATE TABLE {database}.{name}")


def truncate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star tables as given, empty all three, and report rows and columns left."""
    database, location = database_for(spark, "truncate_tables", data_dir)
    ensure_star_tables(spark, database, location)
    for name in STAR_TABLES:
        _typed(tables.read_table(spark, data_dir, name), name).write.insertInto(f"{database}.{name}", overwrite=True)
    truncate_star_tables(spark, database)
    counts = None
    for name in STAR_TABLES:
        t = spark.table(f"{database}.{name}")
        part = t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).cast("bigint").alias("column_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- append with consecutive ids

APPEND_WITH_IDS_SQL = """
SELECT id, phone_number, user_name, user_email FROM users
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY caller_user_name) AS BIGINT),
       CAST(NULL AS BIGINT), caller_user_name, CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT caller_user_name FROM call_records WHERE caller_user_name IS NOT NULL) n
"""


def append_users_with_ids(existing: DataFrame, new_names: DataFrame) -> DataFrame:
    """Existing users plus one row per new name, keyed max(id)+1, max(id)+2, ... in name order.

    Assumes a single writer.  Names already present are still appended.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    names = new_names.where(F.col("user_name").isNotNull()).select("user_name").distinct()
    numbered = dense_ids(names, ["user_name"], out="__position")
    appended = numbered.select(
        (F.lit(top) + F.col("__position")).cast("bigint").alias("id"),
        F.lit(None).cast("bigint").alias("phone_number"),
        "user_name",
        F.lit(None).cast("string").alias("user_email"),
    )
    return _typed(existing, "users").unionByName(appended)


def append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's caller names to users under consecutive new ids; write and return the table."""
    users = tables.users(spark, data_dir)
    names = tables.call_records(spark, data_dir).select(F.col("caller_user_name").alias("user_name"))
    path = f"{job_folder(spark, 'append_with_ids', data_dir)}/users"
    files.parquet_sink(append_users_with_ids(users, names), path)
    return spark.read.parquet(path)
