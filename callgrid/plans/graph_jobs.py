"""Who belongs together: subscribers linked by calls, and accounts of one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.operators.graph import connected_components
from callgrid.sources import tables

# Reachability over the undirected call graph, then the smallest reachable id.
CALLER_CALLEE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT c.caller_user_id AS s, c.callee_user_id AS d FROM calls c
  WHERE c.caller_user_id IN (SELECT id FROM users) AND c.callee_user_id IN (SELECT id FROM users)
    AND c.caller_user_id <> c.callee_user_id),
sym AS (SELECT s, d FROM e UNION SELECT d, s FROM e),
reach(node, root) AS (
  SELECT id, id FROM users
  UNION
  SELECT sym.d, reach.root FROM reach JOIN sym ON sym.s = reach.node)
SELECT node AS user_id, min(root) AS component FROM reach GROUP BY node
"""


def call_graph_edges(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Caller-callee pairs of calls whose two user ids both exist; self-calls dropped."""
    ids = users.select("id")  # a repeated id does no harm in a semi-join
    return (
        calls.select(F.col("caller_user_id").alias("src"), F.col("callee_user_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )


def caller_callee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's community: the smallest user id linked to it by a chain of calls."""
    users = tables.users(spark, data_dir)
    return connected_components(users, call_graph_edges(tables.calls(spark, data_dir), users))


RESOLVE_SUBSCRIBERS_SQL = """
WITH RECURSIVE keys AS (
  SELECT id, 'mail ' || lower(trim(user_email, ' ')) AS k FROM users WHERE trim(user_email, ' ') <> ''
  UNION ALL SELECT id, 'phone ' || phone_number FROM users WHERE phone_number BETWEEN 1000000000 AND 9999999999),
reach(id, root) AS (
  SELECT id, id FROM users
  UNION SELECT b.id, r.root FROM reach r JOIN keys a ON a.id = r.id JOIN keys b ON b.k = a.k),
found AS (SELECT id, min(root) AS subscriber_id FROM reach GROUP BY id)
SELECT id AS user_id, subscriber_id, count(*) OVER (PARTITION BY subscriber_id) AS accounts FROM found
"""


def shared_contact_edges(users: DataFrame) -> DataFrame:
    """Link each account to the lowest account id with its email address, and with its phone number.

    Email addresses are compared without case and outer spaces.  Blank ones and
    phone numbers without ten digits link nobody.
    """
    email = F.lower(F.trim("user_email"))
    phone = F.when(F.col("phone_number").between(1_000_000_000, 9_999_999_999), F.col("phone_number").cast("string"))
    both = F.array(F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")), F.struct(F.lit("phone").alias("kind"), phone.alias("value")))
    keys = users.select("id", F.explode(both).alias("key")).select("id", "key.*").where("value is not null")
    lowest = keys.groupBy("kind", "value").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(lowest, ["kind", "value"]).select(F.col("id").alias("src"), "dst")


def resolve_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer behind each account: accounts joined by a chain of shared emails or phone numbers."""
    users = tables.users(spark, data_dir)
    found = connected_components(users, shared_contact_edges(users)).withColumnRenamed("component", "subscriber_id").checkpoint()
    sizes = found.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("accounts"))
    return found.join(sizes, "subscriber_id").select("user_id", "subscriber_id", "accounts")
