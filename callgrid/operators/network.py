"""Measures of the network that calls span between subscribers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a member's influence that its links pass on.
PASSED_ON = 0.85


def contact_triangles(calls: DataFrame) -> DataFrame:
    """Contacts of each user, the triangles they form with it, and how many of their pairs know each other.

    Each contact pair is kept once, at the user with fewer contacts.  These lists
    stay short even around a switchboard: none is longer than the square root of
    twice the number of pairs.  A triangle shows as a user in two such lists.
    """
    ids = F.array_sort(F.array("caller_user_id", "callee_user_id"))
    pairs = calls.where("caller_user_id != callee_user_id").select(ids[0].alias("a"), ids[1].alias("b")).distinct().checkpoint()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts")).checkpoint()
    of_a, of_b = (degree.select(F.col("user_id").alias(c), F.struct("contacts", "user_id").alias(f"{c}_place")) for c in "ab")
    placed = pairs.join(of_a, "a").join(of_b, "b")
    lists = placed.groupBy(F.least("a_place", "b_place")["user_id"].alias("user_id")).agg(
        F.collect_list(F.greatest("a_place", "b_place")["user_id"]).alias("others")
    ).checkpoint()
    seconds = lists.select(F.col("user_id").alias("second"), F.col("others").alias("of_second"))
    met = lists.select("user_id", "others", F.explode("others").alias("second")).join(seconds, "second")
    shared = met.select("user_id", "second", F.array_intersect("others", "of_second").alias("thirds")).where(F.size("thirds") > 0)
    size = F.size("thirds").cast("bigint").alias("n")
    members = shared.select("user_id", size).unionAll(shared.select("second", size)).unionAll(shared.select(F.explode("thirds"), F.lit(1).cast("bigint")))
    triangles = members.groupBy("user_id").agg(F.sum("n").alias("triangles"))
    both = degree.join(triangles, "user_id", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))
    known = 2 * F.col("triangles") / (F.col("contacts") * (F.col("contacts") - 1))
    return both.select("user_id", "contacts", "triangles", F.when(F.col("contacts") > 1, known).alias("cohesion"))


def influence(calls: DataFrame, precision: float = 1e-9, most_rounds: int = 250) -> DataFrame:
    """PageRank of every caller and callee over distinct links from caller to callee.

    All members start alike.  In each round a member passes 0.85 of its influence on
    along its links, in equal parts, or to everyone if it has none.  Rounds end when
    no member's influence changes by more than a share of ``precision``.
    """
    used = calls.where("caller_user_id is not null and callee_user_id is not null").select("caller_user_id", "callee_user_id").distinct()
    links = used.where("caller_user_id != callee_user_id")
    share = links.groupBy("caller_user_id").agg((PASSED_ON / F.count(F.lit(1))).alias("share"))
    members = used.select(F.explode(F.array("caller_user_id", "callee_user_id")).alias("user_id")).distinct()
    members = members.join(share.withColumnRenamed("caller_user_id", "user_id"), "user_id", "left").checkpoint()
    # Kept where their caller's influence is joined to them, so that no round moves them.
    parts = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.select(F.col("caller_user_id").alias("user_id"), "callee_user_id").repartition(parts, "user_id").persist(StorageLevel.DISK_ONLY)
    count, unlinked = members.agg(F.count(F.lit(1)), F.count_if(F.col("share").isNull())).first()
    if not count:
        return members.select("user_id", F.lit(0.0).alias("influence"))
    state, to_everyone = members.withColumn("influence", F.lit(1 / count)), unlinked / count
    for _ in range(most_rounds):
        passed = links.join(state, "user_id").groupBy(F.col("callee_user_id").alias("user_id"))
        passed = passed.agg(F.sum(F.col("influence") * F.col("share")).alias("passed"))
        new = F.coalesce("passed", F.lit(0.0)) + F.lit((1 - PASSED_ON + PASSED_ON * to_everyone) / count)
        change = (F.abs(new - F.col("influence")) / new).alias("change")
        state = state.join(passed, "user_id", "left").select("user_id", "share", new.alias("influence"), change).checkpoint()
        most, to_everyone = state.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("share").isNull(), F.col("influence"))), F.lit(0.0))).first()
        if most <= precision:
            links.unpersist()
            return state.select("user_id", "influence")
    raise RuntimeError(f"influence did not settle in {most_rounds} rounds")
