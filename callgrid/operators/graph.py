"""Connected components of the caller-callee graph.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014), expressed as DataFrame aggregations and joins.  Each
round links every node toward the smallest id in its neighbourhood; the
graph converges to one star per component centred on its smallest id, in a
logarithmic number of rounds; it stops as soon as the edges form such a
forest of stars.  Neighbourhood minima are partial aggregates,
so a hub node with millions of neighbours is reduced per task before the
shuffle, and each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.session import work_root

MAX_ROUNDS = 200


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = sym.where(F.col("v") > F.col("u")).join(smallest, "u")
    return _canonical(linked, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    # For node u = b, its smaller neighbours are the a's of its edges.
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u").select("v", "m").unionByName(smallest.select(F.col("u").alias("v"), "m"))
    return _canonical(linked, "v", "m")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is one star around its smallest node.

    With edges stored as (a, b), a < b: no node is both a centre (a) and a
    leaf (b), and no leaf has two centres.  Each component is then a centre a
    with its leaves, all larger than a.
    """
    centres = edges.select(F.col("a").alias("n"))
    leaves = edges.select(F.col("b").alias("n"))
    if not centres.join(leaves, "n", "left_semi").isEmpty():
        return False
    return edges.groupBy("b").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each node id with the smallest id reachable from it (itself when isolated).

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst``, read as
    undirected.  Rounds stop once the graph is a forest of stars, each centred
    on its component's smallest id.  Raises if that takes more than
    ``max_rounds`` rounds.
    """
    work_root(nodes.sparkSession)
    current = _canonical(edges, "src", "dst")
    # A round maps a star forest to itself, so the first check comes after one round.
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return nodes.select("id").distinct().join(labels, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("component")
    )
