"""Star-schema joins: attach user and tower names to calls.

All joins are inner equi-joins on the dimension keys, so calls whose
references are missing (or null) drop out.  The planner picks the strategy:
small dimensions are broadcast automatically under Spark's size threshold
(re-checked at run time by adaptive execution); large ones are sort-merge
joined, with adaptive skew handling splitting the partitions of heavy callers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators.cleaning import drop_null_rows
from callgrid.session import work_root

#: Up to this many repeated call ids are sent to every executor; more are joined by a shuffle.
MOST_SENT_IDS = 1_000_000

# Call-details view columns, in order.
DETAIL_COLUMNS = [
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

# Column order of the calls table.
CALL_COLUMNS = [
    "id",
    "caller_user_id",
    "callee_user_id",
    "caller_tower_id",
    "callee_tower_id",
    "call_start_date_time",
    "call_end_date_time",
    "call_type",
]


def join_users(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Calls with caller and callee user names; calls with an unknown user drop out."""
    u = users.select("id", "user_name")
    c = calls.select("id", "caller_user_id", "callee_user_id").alias("c")
    j = c.join(u.alias("cu"), F.col("c.caller_user_id") == F.col("cu.id")).join(
        u.alias("eu"), F.col("c.callee_user_id") == F.col("eu.id")
    )
    return j.select(
        "c.id",
        "c.caller_user_id",
        "c.callee_user_id",
        F.col("cu.user_name").alias("caller_user_name"),
        F.col("eu.user_name").alias("callee_user_name"),
    )


def join_towers(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Calls with caller and callee tower names; unknown or null tower ids drop out."""
    t = towers.select("id", "tower_name")
    c = calls.select("id", "caller_tower_id", "callee_tower_id").alias("c")
    j = c.join(t.alias("ct"), F.col("c.caller_tower_id") == F.col("ct.id")).join(
        t.alias("et"), F.col("c.callee_tower_id") == F.col("et.id")
    )
    return j.select(
        "c.id",
        "c.caller_tower_id",
        "c.callee_tower_id",
        F.col("ct.tower_name").alias("caller_tower_name"),
        F.col("et.tower_name").alias("callee_tower_name"),
    )


def _joined_names(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """Calls joined to users and towers in both roles.

    Each dimension is joined twice through aliases of the same projection, so
    the planner builds its exchange (broadcast or shuffle) once and reuses it
    for the second role.
    """
    u = users.select("id", "user_name")
    t = towers.select("id", "tower_name")
    c = calls.alias("c")
    j = (
        c.join(u.alias("cu"), F.col("c.caller_user_id") == F.col("cu.id"))
        .join(u.alias("eu"), F.col("c.callee_user_id") == F.col("eu.id"))
        .join(t.alias("ct"), F.col("c.caller_tower_id") == F.col("ct.id"))
        .join(t.alias("et"), F.col("c.callee_tower_id") == F.col("et.id"))
    )
    return j.select(
        "c.*",
        F.col("cu.user_name").alias("caller_user_name"),
        F.col("eu.user_name").alias("callee_user_name"),
        F.col("ct.tower_name").alias("caller_tower_name"),
        F.col("et.tower_name").alias("callee_tower_name"),
    )


# Joined call columns from which every other view column is derived.
BASE_COLUMNS = [
    "call_id",
    "caller_user_name",
    "callee_user_name",
    "caller_tower_name",
    "callee_tower_name",
    "call_start_date_time",
    "call_end_date_time",
    "call_type",
]


def joined_calls(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """Calls with the four names attached: the columns the view derives from."""
    return _joined_names(calls, users, towers).select(F.col("id").alias("call_id"), *BASE_COLUMNS[1:])


def view_columns(base: DataFrame) -> DataFrame:
    """The twelve view columns from the joined base columns (date and time texts added)."""
    return base.select(
        "call_id",
        "caller_user_name",
        "callee_user_name",
        "caller_tower_name",
        "callee_tower_name",
        "call_start_date_time",
        T.date_text("call_start_date_time").alias("call_start_date"),
        T.time_text("call_start_date_time").alias("call_start_time"),
        "call_end_date_time",
        T.date_text("call_end_date_time").alias("call_end_date"),
        T.time_text("call_end_date_time").alias("call_end_time"),
        "call_type",
    )


def call_details(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """The twelve-column denormalised call view (no duration); repeats kept."""
    return view_columns(joined_calls(calls, users, towers))


def clean_call_details(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """The call view with duration, rows holding a null dropped, exact repeats kept once.

    The date and time texts and the duration are functions of the start and
    end in the same row, so a row is null-free and distinct over all view
    columns exactly when it is so over the eight joined base columns.  Nulls
    are dropped and repeats removed on those, and the derived columns are
    added afterwards, so no text is formatted for rows that are then discarded.
    """
    return with_duration(view_columns(clean_joined(joined_calls, calls, users, towers)))


def clean_joined(
    join: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], calls: DataFrame, users: DataFrame, towers: DataFrame
) -> DataFrame:
    """What ``join`` gives for the calls, with rows holding a null dropped and exact repeats kept once.

    Repeats share a call id.  Joined to distinct names, a call whose id occurs
    once gives no repeats, so only the other calls are shuffled to find them.
    """
    names = users.select("id", "user_name").distinct(), towers.select("id", "tower_name").distinct()
    once, several = _by_repeated_id(calls)
    return drop_null_rows(join(once, *names)).unionByName(drop_null_rows(join(several, *names)).dropDuplicates())


def _by_repeated_id(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls whose id occurs once, and those whose id occurs several times; null ids drop out."""
    work_root(calls.sparkSession)
    repeated = calls.where("id is not null").groupBy("id").count().where("count > 1").select("id").checkpoint()
    if repeated.count() <= MOST_SENT_IDS:
        repeated = F.broadcast(repeated)
    return calls.where("id is not null").join(repeated, "id", "left_anti"), calls.join(repeated, "id", "left_semi")


def details_with_caller_id(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """Joined base columns with the caller's user id kept beside the names."""
    j = _joined_names(calls, users, towers)
    return j.select(F.col("id").alias("call_id"), "caller_user_id", *BASE_COLUMNS[1:])


def with_duration(details: DataFrame) -> DataFrame:
    """Add ``call_duration``: whole seconds from start to end, truncated."""
    return details.withColumn("call_duration", T.duration_seconds("call_start_date_time", "call_end_date_time"))


def call_details_with_duration(calls: DataFrame, users: DataFrame, towers: DataFrame) -> DataFrame:
    """The call view plus ``call_duration``."""
    return with_duration(call_details(calls, users, towers))


def clean_details(details: DataFrame) -> DataFrame:
    """Details with any null dropped, then exact repeats kept once."""
    return drop_null_rows(details).dropDuplicates()


# How the operational database spells the calls columns.
SOURCE_SPELLING = {
    "ID": "id",
    "CALLER_USER_ID": "caller_user_id",
    "CALEE_USER_ID": "callee_user_id",
    "CALLER_TOWER_ID": "caller_tower_id",
    "CALEE_TOWER_ID": "callee_tower_id",
    "CALL_START_DATE_TIME": "call_start_date_time",
    "CALL_END_DATE_TIME": "call_end_date_time",
    "CALL_TYPE": "call_type",
}


def to_source_spelling(calls: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Rename calls columns to the operational database's spelling, optionally reordering."""
    back = {v: k for k, v in SOURCE_SPELLING.items()}
    renamed = calls.select(*[F.col(c).alias(back[c]) for c in calls.columns])
    return renamed.select(*order) if order else renamed


def rename_reorder(df: DataFrame) -> DataFrame:
    """Give calls in the database's spelling (any case, ``CALEE``) the project's names and order."""
    lookup = {k.lower(): v for k, v in SOURCE_SPELLING.items()}
    lookup.update({v: v for v in SOURCE_SPELLING.values()})
    present = {}
    for c in df.columns:
        target = lookup.get(c.lower())
        if target is None:
            raise ValueError(f"unknown calls column: {c}")
        present[target] = c
    missing = [c for c in CALL_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"missing calls columns: {missing}")
    return df.select(*[F.col(f"`{present[c]}`").alias(c) for c in CALL_COLUMNS])
