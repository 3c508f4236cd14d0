"""Where subscribers are seen, and how they move between towers.

A call shows its caller at the caller's tower and its callee at the callee's, both
when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrid.operators.timeline import add_running


def sightings(calls: DataFrame) -> DataFrame:
    """Who was seen where and when: ``user_id``, ``tower_id``, ``seen_at``; equal sightings once."""
    roles = F.array(*[F.struct(F.col(f"{r}_user_id").alias("user_id"), F.col(f"{r}_tower_id").alias("tower_id")) for r in ("caller", "callee")])
    seen = calls.select(F.explode(roles).alias("at"), F.col("call_start_date_time").alias("seen_at"))
    return seen.select("at.user_id", "at.tower_id", "seen_at").where("user_id is not null and tower_id is not null").distinct()


def movement_flows(seen: DataFrame) -> DataFrame:
    """Moves between different towers from stored sightings, and the number of users who made them."""
    here = seen.withColumn("here", F.struct("seen_at", "tower_id"))
    steps = add_running(here, ["user_id"], "seen_at", "here", "last", F.max, order=["tower_id"], until="previous")
    moves = steps.where("last.tower_id != tower_id").groupBy(
        F.col("last.tower_id").alias("from_tower_id"), F.col("tower_id").alias("to_tower_id"), "user_id"
    )
    return (
        moves.agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_tower_id", "to_tower_id")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users"))
    )


def last_seen_before_call(calls: DataFrame, seen: DataFrame) -> DataFrame:
    """For each call, the latest sighting of its callee before it starts.

    Of several at that time the highest tower id counts.  Calls and sightings share
    one time line for each user, so a user with very many of either is never
    gathered in one task.
    """
    asked = calls.select(
        F.col("id").alias("call_id"), "callee_user_id", "callee_tower_id", F.col("call_start_date_time").alias("at"), F.lit(None).cast("struct<seen_at:timestamp_ntz,tower_id:bigint>").alias("here")
    )
    shown = seen.select(
        F.lit(None).cast("bigint").alias("call_id"), F.col("user_id").alias("callee_user_id"), F.lit(None).cast("bigint").alias("callee_tower_id"), F.col("seen_at").alias("at"), F.struct("seen_at", "tower_id").alias("here")
    )
    both = asked.withColumn("is_call", F.lit(True)).unionByName(shown.withColumn("is_call", F.lit(False)))
    found = add_running(both.where("callee_user_id is not null"), ["callee_user_id"], "at", "here", "last", F.max, until="earlier")
    columns = ["call_id", "callee_user_id", "callee_tower_id"]
    known = found.where("is_call").select(*columns, F.col("last.tower_id").alias("last_tower_id"), F.col("last.seen_at").alias("last_seen"))
    nobody = asked.where("callee_user_id is null").select(*columns, F.lit(None).cast("bigint").alias("last_tower_id"), F.lit(None).cast("timestamp_ntz").alias("last_seen"))
    return known.unionByName(nobody)


#: Pairs of towers are looked up on a busy user's fullest days before all others.
FULLEST_DAYS = 8


def frequent_paths(seen: DataFrame, least_users: int = 3) -> DataFrame:
    """Chains of towers that at least ``least_users`` users pass in this order within a day.

    Other towers may lie between.  Paths grow by one tower at a time.  For each path
    and day of a user only the earliest sighting at which it can end is kept, since
    every longer path can start from there.  Only towers, and steps from one tower to
    the next, that enough users share can be part of a longer path.

    A switchboard passes nearly every pair of towers in a day.  Too few users to make
    a path frequent by themselves may be as busy as that; they are only asked whether
    they follow the paths that the others suggest.
    """
    own_day = Window.partitionBy("user_id", "day")
    stops = seen.select("user_id", F.to_date("seen_at").alias("day"), "tower_id", F.struct("seen_at", "tower_id").alias("at"))
    moved = stops.withColumn("moved", F.min("tower_id").over(own_day) != F.max("tower_id").over(own_day)).where("moved").drop("moved").checkpoint()
    shared = moved.select("tower_id", "user_id").distinct().groupBy("tower_id").count().where(F.col("count") >= least_users)
    stops = moved.join(shared.select("tower_id"), "tower_id").checkpoint()
    busy_ids = _busiest(stops, least_users - 1)
    busy, stops = stops.where(F.col("user_id").isin(busy_ids)), stops.where(~F.col("user_id").isin(busy_ids))
    reached = _first_stops(stops)
    found, steps, busy_reached = None, None, None
    while True:
        last = F.element_at("path", -1)
        onward = reached.join(stops, ["user_id", "day"]).where((F.col("at") > F.col("end")) & (F.col("tower_id") != last))
        if steps is not None:
            onward = onward.withColumn("step", F.array(last, "tower_id")).join(steps, "step", "left_semi")
        longer = F.concat("path", F.array("tower_id")).alias("path")
        reached = onward.groupBy(longer, "user_id", "day").agg(F.min("at").alias("end")).checkpoint()
        users = reached.select("path", "user_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("users"))
        if busy_ids:
            users = users.where(F.col("users") >= least_users - len(busy_ids)).checkpoint()
            asked = users.select("path", F.explode(F.array(*map(F.lit, busy_ids))).alias("user_id"))
            if steps is None:
                passed = _pass_pairs(asked, busy)
            else:
                if busy_reached is None:
                    pairs = asked.select(F.slice("path", 1, 2).alias("path"), "user_id").distinct()
                    busy_reached = _pass(_first_stops(busy), pairs, busy)
                passed = busy_reached = _pass(busy_reached, asked, busy).checkpoint()
            more = passed.select("path", "user_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("more"))
            users = users.join(more, "path", "left").select("path", (F.col("users") + F.coalesce("more", F.lit(0))).alias("users"))
        paths = users.where(F.col("users") >= least_users).checkpoint()
        found = paths if found is None else found.unionByName(paths)
        if paths.isEmpty():
            return found
        steps = paths.select(F.col("path").alias("step")) if steps is None else steps
        reached = reached.join(paths.select("path"), "path", "left_semi")


def _busiest(stops: DataFrame, most: int) -> list[int]:
    """Up to ``most`` users who each make more pairs of stops within a day than all users after them."""
    pairs = stops.groupBy("user_id", "day").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("user_id").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).checkpoint()
    first = pairs.orderBy(F.desc("pairs"), "user_id").limit(most).collect()
    rest = (pairs.agg(F.sum("pairs")).first()[0] or 0) - sum(r.pairs for r in first)
    return [r.user_id for r in first if r.pairs > rest]


def _first_stops(stops: DataFrame) -> DataFrame:
    """Paths of one tower, and when each user first passes them on each day."""
    return stops.groupBy(F.array("tower_id").alias("path"), "user_id", "day").agg(F.min("at").alias("end"))


def _pass(reached: DataFrame, asked: DataFrame, stops: DataFrame) -> DataFrame:
    """The days on which users pass the paths ``asked`` of them, and the earliest end.

    ``reached`` tells the same of these paths without their last tower.
    """
    parts = asked.select("path", "user_id", F.slice("path", F.lit(1), F.size("path") - 1).alias("start"), F.element_at("path", -1).alias("tower_id"))
    onward = reached.withColumnRenamed("path", "start").join(parts, ["start", "user_id"]).join(stops, ["user_id", "day", "tower_id"])
    return onward.where(F.col("at") > F.col("end")).groupBy("path", "user_id", "day").agg(F.min("at").alias("end"))


def _pass_pairs(asked: DataFrame, busy: DataFrame) -> DataFrame:
    """Which of the pairs of towers ``asked`` of busy users they pass on some day."""
    ends = busy.groupBy("user_id", "day", "tower_id").agg(F.min("at").alias("end"), F.max("at").alias("at"), F.count(F.lit(1)).alias("n"))
    days = ends.groupBy("user_id", "day").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n"), "day"))
    ends = ends.drop("n").join(days.select("user_id", "day", (place <= FULLEST_DAYS).alias("full")), ["user_id", "day"]).checkpoint()

    def passed(asked: DataFrame, some: DataFrame) -> DataFrame:
        first = some.select(F.array("tower_id").alias("path"), "user_id", "day", "end")
        return _pass(first, asked, some.select("user_id", "day", "tower_id", "at")).select("path", "user_id").distinct().checkpoint()

    soon = passed(asked, ends.where("full"))
    return soon.unionByName(passed(asked.join(soon, ["path", "user_id"], "left_anti"), ends.where("not full")))
