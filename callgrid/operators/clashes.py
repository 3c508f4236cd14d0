"""Subscribers who are on calls at different towers at one moment, a sign of a cloned SIM card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators.calling import END, START
from callgrid.operators.timeline import add_running_totals

_TICKS_PER_HOUR = 2 * 3_600_000_000


def placements(calls: DataFrame) -> DataFrame:
    """Where each call places its users while it lasts: ``user_id``, ``tower_id``, ``call_id``, start and end.

    Calls without an end after their start place nobody, nor does a role without a
    tower.  ``twins`` is 1 if the call places its user at a second tower as well, as
    a call to oneself can.
    """
    roles = F.array(*[F.struct(F.col(f"{r}_user_id").alias("user_id"), F.col(f"{r}_tower_id").alias("tower_id")) for r in ("caller", "callee")])
    known = F.array_distinct(F.filter(roles, lambda role: role["user_id"].isNotNull() & role["tower_id"].isNotNull()))
    lasting = calls.where(F.col(END) > F.col(START)).withColumn("known", known)
    twins = F.expr("size(known) = 2 and get(known, 0).user_id = get(known, 1).user_id").cast("int")
    return lasting.select(F.col("id").alias("call_id"), START, END, twins.alias("twins"), F.explode("known").alias("at")).select("at.*", "call_id", START, END, "twins")


def tower_clashes(calls: DataFrame) -> DataFrame:
    """Users with calls in progress at different towers at one moment.

    Returns ``user_id``, ``clashing_calls`` (calls that clash with at least one other)
    and ``first_clash`` (when two such calls were first both in progress).

    No calls are paired.  A call clashes if others are in progress elsewhere when it
    starts, or start elsewhere before it ends; both follow from running counts of the
    user's starts and ends, less those at the call's own tower.
    """
    # An end comes before the starts of the same moment, so calls that only touch don't clash.
    sides = F.array(
        F.struct((T.wall_clock_micros(START) * 2 + 1).alias("tick"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct((T.wall_clock_micros(END) * 2).alias("tick"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    events = placements(calls).select("user_id", "tower_id", "call_id", "twins", START, F.explode(sides).alias("side")).select("*", "side.*").drop("side").checkpoint()
    everywhere = add_running_totals(events, ["user_id"], "tick", _TICKS_PER_HOUR, {"starts": "all_starts", "ends": "all_ends"})
    counted = add_running_totals(everywhere.checkpoint(), ["user_id", "tower_id"], "tick", _TICKS_PER_HOUR, {"starts": "own_starts", "ends": "own_ends"})
    started = F.col("all_starts") - F.col("own_starts")
    going_on = started - (F.col("all_ends") - F.col("own_ends")) - F.col("twins")
    met = (F.col("starts") == 1) & (going_on > 0)
    per_call = counted.groupBy("user_id", "call_id").agg(
        F.min(F.when(met, F.col(START))).alias("met_at"),
        F.sum(started * (F.col("ends") - F.col("starts"))).alias("started_meanwhile"),
    )
    clashing = per_call.where("met_at is not null or started_meanwhile > 0")
    return clashing.groupBy("user_id").agg(F.count(F.lit(1)).alias("clashing_calls"), F.min("met_at").alias("first_clash"))
