"""Per-subscriber usage: totals, statistics, ranks and customer segments.

Users are keyed by caller name compared exactly (namesakes merge; case,
spaces and Unicode forms differ).  The group-by uses partial aggregation, so
a caller placing a large share of all calls is reduced to one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.operators.ordering import dense_ids, rank_descending, row_positions, top_n

HIGH_VALUE_CUTOFF = 100
TOP_USERS = 20


def per_user_totals(usable: DataFrame, key: str = "caller_user_name") -> DataFrame:
    """Total ``call_duration`` per caller over usable (clean, non-negative) rows."""
    return usable.groupBy(key).agg(F.sum("call_duration").cast("bigint").alias("total_call_duration"))


def duration_per_user(usable: DataFrame) -> DataFrame:
    """Per-caller totals with ids 1, 2, ... in code-point order of the name."""
    totals = per_user_totals(usable)
    return dense_ids(totals, ["caller_user_name"]).select(
        F.col("id").cast("bigint"), "caller_user_name", "total_call_duration"
    )


def user_stats(usable: DataFrame) -> DataFrame:
    """Per caller: total and average duration and number of calls."""
    return usable.groupBy("caller_user_name").agg(
        F.sum("call_duration").cast("bigint").alias("total_call_duration"),
        F.avg("call_duration").alias("avg_call_duration"),
        F.count(F.lit(1)).alias("total_calls"),
    )


def user_rank(totals: DataFrame) -> DataFrame:
    """Rank callers by descending total; ties share a rank and the next rank skips."""
    return rank_descending(totals, "total_call_duration").select(
        "caller_user_name", "total_call_duration", F.col("rank").cast("bigint")
    )


def user_row_number(totals: DataFrame) -> DataFrame:
    """Number callers 1..n by descending total, ties broken by name."""
    numbered = row_positions(totals, [("total_call_duration", False), ("caller_user_name", True)], out="rank")
    return numbered.select("caller_user_name", "total_call_duration", F.col("rank").cast("bigint"))


def ranked_users(usable: DataFrame) -> DataFrame:
    """Per-caller totals with their dense id and descending-total rank."""
    ids = duration_per_user(usable)
    return rank_descending(ids, "total_call_duration").select(
        "id", "caller_user_name", "total_call_duration", F.col("rank").cast("bigint")
    )


def high_value_users(ranked: DataFrame, cutoff: int = HIGH_VALUE_CUTOFF) -> DataFrame:
    """Callers ranked at most ``cutoff``; ties at the cut can make more rows."""
    return ranked.where(F.col("rank") <= cutoff)


def low_usage_users(ranked: DataFrame, cutoff: int = HIGH_VALUE_CUTOFF) -> DataFrame:
    """Callers ranked below ``cutoff``."""
    return ranked.where(F.col("rank") > cutoff)


def user_segments_report(usable: DataFrame, cutoff: int = HIGH_VALUE_CUTOFF) -> DataFrame:
    """Users, calls, talk time and total range of the high-value and low-usage segments."""
    stats = user_stats(usable)
    ranked = rank_descending(stats, "total_call_duration")
    segment = F.when(F.col("rank") <= cutoff, F.lit("high_value")).otherwise(F.lit("low_usage"))
    return ranked.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_calls").cast("bigint").alias("calls"),
        F.sum("total_call_duration").cast("bigint").alias("total_call_duration"),
        F.min("total_call_duration").alias("min_total"),
        F.max("total_call_duration").alias("max_total"),
    )


def top_users(stats: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """The ``n`` callers with the most talk time (name breaks ties), with positions."""
    head = top_n(stats, [("total_call_duration", False), ("caller_user_name", True)], n)
    return head.select("position", "caller_user_name", "total_call_duration", "avg_call_duration", "total_calls")
