"""Referential and constraint checks on the star tables.

The operational database declares keys, not-null columns, 255-character text
columns and cascading foreign keys, but exports arrive without them enforced.
These operators find and apply those rules as Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 255

# (constraint name, calls column, parent table) of the four foreign keys.
FOREIGN_KEYS = (
    ("caller_user", "caller_user_id", "users"),
    ("callee_user", "callee_user_id", "users"),
    ("caller_tower", "caller_tower_id", "cell_towers"),
    ("callee_tower", "callee_tower_id", "cell_towers"),
)


def fk_orphans(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """One row per distinct (call_id, constraint_name, missing_id) of a broken foreign key.

    Per parent table, the two references into it are unpivoted into one
    column and checked with a single anti-join, so the planner can broadcast a
    small parent (towers) while a large one (users) is shuffled once, not
    once per role.  Null references are not reported.
    """
    parents = {"users": users, "cell_towers": towers}
    parts = []
    for parent in ("users", "cell_towers"):
        keys = [(name, column) for name, column, table in FOREIGN_KEYS if table == parent]
        stack_args = ", ".join(f"'{name}', {column}" for name, column in keys)
        refs = calls.select(
            F.col("id").alias("call_id"),
            F.expr(f"stack({len(keys)}, {stack_args}) AS (constraint_name, missing_id)"),
        ).where(F.col("missing_id").isNotNull())
        known = parents[parent].select(F.col("id").alias("missing_id"))
        # Each id is looked up once, however many calls refer to it.
        missing = refs.select("missing_id").distinct().join(known, "missing_id", "left_anti")
        parts.append(refs.join(missing, "missing_id"))
    orphans = parts[0].unionByName(parts[1])
    return orphans.select("call_id", "constraint_name", F.col("missing_id").cast("bigint")).distinct()


def cascade_delete(
    calls: DataFrame, users: DataFrame, towers: DataFrame, deleted_users: DataFrame, deleted_towers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the given user and tower ids and every call referencing them in either role.

    ``deleted_users`` and ``deleted_towers`` hold one column ``id``.  Returns
    the surviving (users, towers, calls); repeats are kept and references to
    ids that never existed (or nulls) do not remove a call.
    """
    du = deleted_users.select("id").distinct()
    dt = deleted_towers.select("id").distinct()
    surviving_calls = calls
    for column, gone in (
        ("caller_user_id", du),
        ("callee_user_id", du),
        ("caller_tower_id", dt),
        ("callee_tower_id", dt),
    ):
        surviving_calls = surviving_calls.join(gone.withColumnRenamed("id", column), column, "left_anti")
    surviving_calls = surviving_calls.select(*calls.columns)
    return users.join(du, "id", "left_anti"), towers.join(dt, "id", "left_anti"), surviving_calls


def _audit_table(df: DataFrame, table: str, not_null: list[str], length_limited: list[str]) -> DataFrame:
    """Violations of one table's rules in a single scan: per-id counts, then one global sum."""
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in not_null],
        *[F.count_if(F.char_length(c) > MAX_TEXT_LENGTH).alias(f"too_long:{c}") for c in length_limited],
    )
    dup = F.sum(F.when(F.col("id").isNotNull() & (F.col("__rows") > 1), F.col("__rows")).otherwise(0))
    sums = [dup.alias("duplicate:id")]
    sums += [F.sum(F.col(f"`null:{c}`")).alias(f"null:{c}") for c in not_null]
    sums += [F.sum(F.col(f"`too_long:{c}`")).alias(f"too_long:{c}") for c in length_limited]
    totals = per_id.agg(*sums)
    names = [("id", "duplicate")] + [(c, "null") for c in not_null] + [(c, "too_long") for c in length_limited]
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(f"{table}.{c}.{kind}").alias("rule"),
            F.coalesce(F.col(f"`{kind}:{c}`"), F.lit(0)).cast("bigint").alias("violations"),
        )
        for c, kind in names
    ]
    return totals.select(F.inline(F.array(*entries)))


def constraint_audit(users: DataFrame, towers: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows breaking the declared key, not-null and 255-character rules, one row per rule."""
    call_columns = [
        "id",
        "caller_user_id",
        "callee_user_id",
        "caller_tower_id",
        "callee_tower_id",
        "call_start_date_time",
        "call_end_date_time",
        "call_type",
    ]
    return (
        _audit_table(users, "users", ["user_name"], ["user_name", "user_email"])
        .unionByName(_audit_table(towers, "cell_towers", ["tower_name"], ["tower_name", "tower_location"]))
        .unionByName(_audit_table(calls, "calls", call_columns, ["call_type"]))
    )
