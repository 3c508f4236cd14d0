"""Traffic over time: hourly load, hour spans, daily and monthly trends, peaks.

Every report groups by a key derived from the wall-clock start.  The hourly
mart has at most 24 rows, so steps over it (ids, thresholds, labels) work on
a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators.ordering import dense_ids, row_positions


def with_call_hours(records: DataFrame) -> DataFrame:
    """Add ``call_start_hour`` and ``call_end_hour`` (0-23, wall clock)."""
    return records.withColumns(
        {
            "call_start_hour": T.hour_of_day("call_start_date_time"),
            "call_end_hour": T.hour_of_day("call_end_date_time"),
        }
    )


def hourly_load(clean: DataFrame) -> DataFrame:
    """The busiest-hour mart: calls and talk time per start hour, with a dense id.

    ``clean`` is cleaned records; ``call_start_hour`` is used when present and
    derived from the start time otherwise.
    """
    hour = F.col("call_start_hour") if "call_start_hour" in clean.columns else T.hour_of_day("call_start_date_time")
    per_hour = clean.groupBy(hour.alias("call_start_hour")).agg(
        F.count(F.lit(1)).alias("total_call_count"),
        F.sum("call_duration").alias("total_call_duration"),
    )
    # At most 24 hours: the ids come from one small window.
    with_ids = dense_ids(per_hour, ["call_start_hour"], out="call_hour_id", bounded=True)
    return with_ids.select(
        F.col("call_hour_id").cast("bigint"),
        F.col("call_start_hour").cast("int"),
        F.col("total_call_count").cast("bigint"),
        F.col("total_call_duration").cast("bigint"),
    )


def hour_span_counts(clean_details: DataFrame) -> DataFrame:
    """Calls per ``start hour-end hour`` label, positioned in text order of the label."""
    label = T.hour_span_label("call_start_date_time", "call_end_date_time")
    counts = clean_details.groupBy(label.alias("call_hour")).agg(F.count(F.lit(1)).alias("count"))
    # At most 24 x 24 labels.
    positioned = row_positions(counts, [("call_hour", True)], bounded=True)
    return positioned.select(F.col("position").cast("int"), "call_hour", F.col("count").cast("bigint"))


def hourly_stats(records: DataFrame) -> DataFrame:
    """Per start hour: calls with a recorded duration and their total duration."""
    return records.groupBy(T.hour_of_day("call_start_date_time").alias("call_hour")).agg(
        F.count("call_duration").alias("total_calls"),
        F.sum("call_duration").alias("total_call_duration"),
    )


def hourly_reaggregate(mart: DataFrame) -> DataFrame:
    """Sum a stored hourly mart's counts and durations per hour."""
    return mart.groupBy("call_start_hour").agg(
        F.sum("total_call_count").cast("bigint").alias("total_calls"),
        F.sum("total_call_duration").cast("bigint").alias("total_call_duration"),
    )


def daily_trend(clean: DataFrame) -> DataFrame:
    """Calls and talk time per calendar day of the start; a call counts wholly on its start day."""
    return clean.groupBy(T.call_date("call_start_date_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("call_duration").alias("total_call_duration"),
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Calls and talk time per ``yyyy-MM`` month of the start."""
    return clean.groupBy(T.call_month("call_start_date_time").alias("call_month")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("call_duration").alias("total_call_duration"),
    )


def ordered_series(series: DataFrame, key: str) -> DataFrame:
    """A trend in ascending ``key`` order with a 1-based ``position`` column first.

    A trend has one row per day or month of the covered period, a count set
    by the calendar rather than by the data volume, so one window numbers it.
    """
    positioned = row_positions(series, [(key, True)], bounded=True)
    return positioned.select(F.col("position").cast("int"), *series.columns)


def peak_threshold(mart: DataFrame, percentile: float = 0.9) -> DataFrame:
    """The count at rank ceil(p * n) of the hourly counts (a value that occurs); null when empty."""
    expr = F.expr(f"percentile_disc({percentile}) WITHIN GROUP (ORDER BY total_call_count)")
    return mart.agg(expr.cast("bigint").alias("threshold"))


def peak_hour_label(mart: DataFrame, percentile: float = 0.9) -> DataFrame:
    """Add ``peak_hour``: 1 when the hour's count is strictly above the threshold of
    :func:`peak_threshold`, else 0.

    The threshold is a window aggregate over the whole mart (at most 24 rows),
    so the mart is computed once, in the same plan.
    """
    threshold = F.expr(f"percentile_disc({percentile}) WITHIN GROUP (ORDER BY total_call_count) OVER ()")
    flag = F.when(F.col("total_call_count") > threshold, 1).otherwise(0)
    return mart.withColumn("peak_hour", flag.cast("int"))


def busiest_hours(mart: DataFrame) -> DataFrame:
    """Every hour whose call count equals the largest count (ties kept).

    The maximum is a window over the whole mart (at most 24 rows), so the
    mart is computed once.
    """
    top = F.max("total_call_count").over(Window.partitionBy(F.lit(0)))
    return (
        mart.withColumn("__top", top)
        .where(F.col("total_call_count") == F.col("__top"))
        .select("call_start_hour", "total_call_count", "total_call_duration")
    )


def daily_tower_load(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Calls and talk time per (start date, caller tower) over distinct calls.

    Seconds count only calls with an end not before the start.  The calls are
    aggregated to one row per (day, tower) before the join, so only the
    aggregate meets the tower table.
    """
    distinct_calls = calls.dropDuplicates()
    secs = T.duration_seconds("call_start_date_time", "call_end_date_time")
    valid = F.col("call_end_date_time").isNotNull() & (F.col("call_end_date_time") >= F.col("call_start_date_time"))
    per_day = distinct_calls.groupBy(
        T.call_date("call_start_date_time").alias("call_date"), F.col("caller_tower_id")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum(F.when(valid, secs)), F.lit(0)).cast("bigint").alias("seconds"),
    )
    names = towers.select(F.col("id").alias("caller_tower_id"), "tower_name")
    return per_day.join(names, "caller_tower_id").select("call_date", "caller_tower_id", "tower_name", "calls", "seconds")
