"""Per-tower usage: totals, representative locations, map points, distinct callers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.functions import geo
from callgrid.operators.ordering import dense_ids, top_n

TOP_TOWERS = 20
MAP_TOWERS = 100
# Relative standard deviation asked of the distinct-caller sketch.
DISTINCT_CALLERS_RSD = 0.01


def tower_usage(usable: DataFrame, distinct_users: bool = False) -> DataFrame:
    """Per caller tower name: total duration and the rows with a caller name.

    ``total_users`` counts calls, not distinct users, as the published tower
    mart always has; ``distinct_users=True`` counts distinct caller names
    instead, and :func:`tower_distinct_users` counts distinct caller ids.
    """
    users = F.countDistinct("caller_user_name") if distinct_users else F.count("caller_user_name")
    return usable.groupBy("caller_tower_name").agg(
        F.sum("call_duration").cast("bigint").alias("total_call_duration"),
        users.alias("total_users"),
    )


def tower_usage_geo(usable: DataFrame) -> DataFrame:
    """The tower mart: totals per caller tower name, a representative location and a dense id.

    The location is that of the tower's row with the lowest call id (ties by
    lowest latitude, then longitude), taken as the minimum of a struct so it is
    part of the same partial aggregation.
    """
    per_tower = usable.groupBy("caller_tower_name").agg(
        F.sum("call_duration").cast("bigint").alias("total_call_duration"),
        F.count(F.lit(1)).alias("total_users"),
        F.min(F.struct("call_id", "caller_latitude", "caller_longitude")).alias("__first"),
    )
    with_ids = dense_ids(per_tower, ["caller_tower_name"], out="location_id")
    return with_ids.select(
        F.col("location_id").cast("bigint"),
        "caller_tower_name",
        "total_call_duration",
        "total_users",
        F.col("__first.caller_latitude").alias("caller_latitude"),
        F.col("__first.caller_longitude").alias("caller_longitude"),
    )


def tower_stats(mart: DataFrame) -> DataFrame:
    """Re-aggregate a tower mart per tower name, summing its stored totals."""
    return mart.groupBy("caller_tower_name").agg(
        F.sum("total_call_duration").cast("bigint").alias("total_call_duration"),
        F.sum("total_users").cast("bigint").alias("total_users"),
    )


def tower_geo_stats(mart: DataFrame) -> DataFrame:
    """Tower totals keyed by name and the mart's location: the data behind the map."""
    return mart.groupBy("caller_tower_name", "caller_latitude", "caller_longitude").agg(
        F.sum("total_call_duration").cast("bigint").alias("total_call_duration"),
        F.sum("total_users").cast("bigint").alias("total_users"),
    )


def top_towers(stats: DataFrame, n: int = TOP_TOWERS) -> DataFrame:
    """The ``n`` towers with the most talk time (name breaks ties), with positions."""
    head = top_n(stats, [("total_call_duration", False), ("caller_tower_name", True)], n)
    return head.select("position", "caller_tower_name", "total_call_duration", "total_users")


def tower_map_points(geo_stats: DataFrame, n: int = MAP_TOWERS, color: str | None = None) -> DataFrame:
    """Mercator map points of the ``n`` busiest towers that fall inside the map frame.

    Bubble size is talk time / 1000; an optional ``color`` column of the
    input passes through for colouring the bubbles.
    """
    order = [
        ("total_call_duration", False),
        ("caller_tower_name", True),
        ("caller_latitude", True),
        ("caller_longitude", True),
    ]
    head = top_n(geo_stats, order, n)
    lat, lon = F.col("caller_latitude"), F.col("caller_longitude")
    return head.where(geo.in_map_frame(lat, lon)).select(
        "caller_tower_name",
        "caller_latitude",
        "caller_longitude",
        geo.mercator_x(lon).alias("x"),
        geo.mercator_y(lat).alias("y"),
        (F.col("total_call_duration") / F.lit(1000.0)).alias("size"),
        *([color] if color else []),
    )


def tower_distinct_users(usable_with_ids: DataFrame) -> DataFrame:
    """Per caller tower name: total duration and the exact number of distinct caller ids."""
    return usable_with_ids.groupBy("caller_tower_name").agg(
        F.sum("call_duration").cast("bigint").alias("total_call_duration"),
        F.countDistinct("caller_user_id").alias("total_users"),
    )


def approx_distinct_callers(calls: DataFrame, rsd: float = DISTINCT_CALLERS_RSD) -> DataFrame:
    """Estimated distinct callers per caller tower id (HyperLogLog++, mergeable per task)."""
    return calls.groupBy("caller_tower_id").agg(
        F.approx_count_distinct("caller_user_id", rsd=rsd).cast("bigint").alias("callers")
    )
