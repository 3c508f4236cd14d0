"""How subscribers call: load at one moment, sessions, months of activity, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators.timeline import add_running

START, END = "call_start_date_time", "call_end_date_time"
SESSION_GAP = "INTERVAL '30' MINUTE"


def _talk_seconds() -> Column:
    """Whole seconds of a call; 0 if its end is null or before its start."""
    return F.when(F.col(END) >= F.col(START), T.duration_seconds(START, END)).otherwise(0)


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """The most calls in progress at one moment at each caller tower, and the first such moment.

    Every start adds one to the tower's load and every end takes one away.
    """
    sides = F.array(F.struct(F.col(START).alias("at"), F.lit(1).alias("change")), F.struct(F.col(END).alias("at"), F.lit(-1).alias("change")))
    changes = calls.where(F.col("caller_tower_id").isNotNull() & (F.col(END) > F.col(START))).select("caller_tower_id", F.explode(sides).alias("side"))
    load = add_running(changes.select("caller_tower_id", "side.*"), ["caller_tower_id"], "at", "change", "load", F.sum)
    peak = load.groupBy("caller_tower_id").agg(F.min(F.struct((-F.col("load")).alias("least"), "at")).alias("peak"))
    return peak.select("caller_tower_id", (-F.col("peak.least")).alias("peak_calls"), F.col("peak.at").alias("peak_start"))


def calling_sessions(calls: DataFrame) -> DataFrame:
    """Each caller's calls in sessions that more than half an hour without a call separates.

    A call without a valid end counts as ending when it starts.  A session can hold
    any share of all calls: its callees are counted from one row for each.
    """
    end = F.when(F.col(END) >= F.col(START), F.col(END)).otherwise(F.col(START))
    own = calls.where("caller_user_id is not null").select("caller_user_id", "callee_user_id", F.col(START).alias("start"), end.alias("end"), _talk_seconds().alias("seconds"))
    after = add_running(own, ["caller_user_id"], "start", "end", "busy_until", F.max, order=["end"], until="previous")
    opens = F.col("busy_until").isNull() | (F.col("start") > F.col("busy_until") + F.expr(SESSION_GAP))
    marked = after.withColumn("opened", F.when(opens, F.col("start"))).drop("busy_until").checkpoint()
    session = add_running(marked, ["caller_user_id"], "start", "opened", "session_start", F.max)
    callees = session.groupBy("caller_user_id", "session_start", "callee_user_id").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds")
    )
    return callees.groupBy("caller_user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("calls"), F.count("callee_user_id").alias("callees"), F.sum("seconds").alias("talk_seconds")
    )


def monthly_retention(calls: DataFrame) -> DataFrame:
    """Callers of each month by whether, and when, they called before; and those who stopped.

    Works on one row for each caller and month, so a caller's number of calls does not matter.
    """
    month = F.year(START) * 12 + F.month(START) - 1
    active = calls.where("caller_user_id is not null").select("caller_user_id", month.alias("month")).distinct()
    order = Window.partitionBy("caller_user_id").orderBy("month")
    before, after = F.lag("month").over(order), F.lead("month").over(order)
    known = active.select("month", before.alias("before"), after.alias("after"))
    of_month = known.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_callers"),
        F.count_if(F.col("before").isNull()).alias("new_callers"),
        F.count_if(F.col("before") == F.col("month") - 1).alias("retained_callers"),
        F.count_if(F.col("before") < F.col("month") - 1).alias("returning_callers"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.col("month") + 1)).alias("stopped"),
    ).select("*", (F.col("month") + 1).alias("next"))
    lapsed = of_month.select(F.col("next").alias("month"), F.col("stopped").alias("lapsed_callers"))
    text = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return of_month.drop("next", "stopped").join(lapsed, "month", "left").select(
        text.alias("call_month"), "active_callers", "new_callers", "retained_callers", "returning_callers", F.coalesce("lapsed_callers", F.lit(0)).alias("lapsed_callers")
    )


def subscriber_profiles(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls, talk time, contacts, home tower, first and last call of every subscriber.

    Calls are summed for each pair of users and each pair of user and tower first, so
    the last step sees a user's contacts and towers and never all of their calls.
    These pairs are nearly as many as the calls and are dealt over all shuffle
    partitions, which keeps the memory of a task small.
    """
    parts = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def role(own: str, other: str) -> Column:
        placed = own == "caller"
        return F.struct(F.col(f"{own}_user_id").alias("user_id"), F.col(f"{other}_user_id").alias("other"), F.col(f"{own}_tower_id").alias("tower_id"), F.lit(int(placed)).alias("placed"))

    sides = calls.select(F.explode(F.array(role("caller", "callee"), role("callee", "caller"))).alias("side"), F.col(START).alias("at"), _talk_seconds().alias("seconds"))
    sides = sides.select("side.*", "at", "seconds")
    pairs = sides.drop("tower_id").repartition(parts, "user_id", "other").groupBy("user_id", "other").agg(
        F.sum("placed").alias("calls_placed"),
        F.sum(1 - F.col("placed")).alias("calls_received"),
        F.sum(F.col("placed") * F.col("seconds")).alias("seconds_placed"),
        F.sum((1 - F.col("placed")) * F.col("seconds")).alias("seconds_received"),
        F.min("at").alias("first_call"),
        F.max("at").alias("last_call"),
    ).withColumn("contact", (F.col("other") != F.col("user_id")).cast("int")).drop("other")
    towers = sides.where("tower_id is not null").select("user_id", "tower_id").repartition(parts, "user_id", "tower_id").groupBy("user_id", "tower_id").agg(F.count(F.lit(1)).alias("n"))
    towers = towers.select("user_id", F.struct("n", (-F.col("tower_id")).alias("tower")).alias("home"))
    sums = ["calls_placed", "calls_received", "seconds_placed", "seconds_received"]
    profile = pairs.unionByName(towers, allowMissingColumns=True).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in sums], F.sum("contact").alias("contacts"), F.max("home").alias("home"), F.min("first_call").alias("first_call"), F.max("last_call").alias("last_call")
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in (*sums, "contacts")]
    return users.select(F.col("id").alias("user_id"), "user_name").join(profile, "user_id", "left").select(
        "user_id", "user_name", *numbers, (-F.col("home.tower")).alias("home_tower_id"), "first_call", "last_call"
    )
