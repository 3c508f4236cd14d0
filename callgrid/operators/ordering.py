"""Global orderings: positions, ranks, dense ids and top-n lists.

A window with an ``orderBy`` and no ``partitionBy`` sends every row to one task.
The helpers here instead:

1. deal the rows into ranges of the sort key, in the number of partitions that the
   session sets for shuffles (adaptive execution joins small ones), and store them
   with their range's number;
2. run the window within each range, so ranges sort in parallel; and
3. add the total weight of all earlier ranges, one number for each.

The same steps serve every size.  Sort keys must be non-null.  The input is first
checkpointed to the shared checkpoint folder, so the upstream plan (often a
de-duplication of a whole feed) runs once however many passes follow.  Callers
whose input is small by construction (24 hours of a day, one row per date) pass
``bounded=True`` for a single window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrid.session import work_root

Order = Sequence[tuple[str, bool]]  # (column name, ascending)

_RANGE, _EARLIER = "__range", "__earlier"


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions for an ``Order`` (ascending puts nulls first, descending last)."""
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def ordered_prefix_sum(
    df: DataFrame,
    order: Order,
    out: str,
    weight: str | None = None,
    inclusive: bool = True,
    ranges: int | None = None,
    bounded: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row by default) over all rows
    up to this one (``inclusive``) or strictly before it, in the global ``order``.

    With unit weights and ``inclusive=True`` this is a 1-based row number.
    Rows with equal keys are ordered arbitrarily among themselves.
    ``ranges`` fixes the number of key ranges, which otherwise follows the session.
    ``bounded=True`` promises the input has at most a few thousand rows;
    ``stored=True`` says it is a plain read of stored files, so it is not
    checkpointed again.
    """
    spark = df.sparkSession
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    frame_end = Window.currentRow if inclusive else -1
    zero = F.lit(0).cast("bigint")
    if bounded:
        win = Window.orderBy(*sort_columns(order)).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumn(out, F.coalesce(F.sum(w).over(win), zero))
    work_root(spark)
    if not stored:
        df = df.checkpoint(eager=True)
    keys = sort_columns(order)
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    dealt = dealt.withColumn(_RANGE, F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted(dealt.groupBy(_RANGE).agg(F.sum(w)).collect())  # one number for each range
    earlier = accumulate((n for _, n in sizes), initial=0)
    offsets = spark.createDataFrame([(r, before) for (r, _), before in zip(sizes, earlier)], f"{_RANGE} int, {_EARLIER} bigint")
    win = Window.partitionBy(_RANGE).orderBy(*keys).rowsBetween(Window.unboundedPreceding, frame_end)
    placed = dealt.withColumn(out, F.coalesce(F.sum(w).over(win), zero)).join(F.broadcast(offsets), _RANGE)
    return placed.withColumn(out, F.col(out) + F.col(_EARLIER)).drop(_RANGE, _EARLIER)


def row_positions(
    df: DataFrame,
    order: Order,
    out: str = "position",
    ranges: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Number rows 1..n in the global ``order`` (ties in arbitrary order)."""
    return ordered_prefix_sum(df, order, out, ranges=ranges, bounded=bounded)


def dense_ids(
    df: DataFrame,
    keys: Sequence[str],
    out: str = "id",
    ranges: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Give each row of ``df`` (distinct on ``keys``) an id 1, 2, ... in ascending key order."""
    return ordered_prefix_sum(df, [(k, True) for k in keys], out, ranges=ranges, bounded=bounded)


def rank_descending(
    df: DataFrame,
    value: str,
    out: str = "rank",
    ranges: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly greater ``value``.

    Ties share a rank and the next rank skips; a null value gets a null rank
    and counts toward no other row's rank.  The ordering runs over the
    distinct values with their row counts, so a value shared by many rows is a
    single row there; the counts are joined back on the value.  The input is
    checkpointed first unless ``stored`` says it is a plain read of stored files.
    """
    if not stored:
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    greater = ordered_prefix_sum(
        counts, [(value, False)], "__greater", weight="__n", inclusive=False, ranges=ranges
    )
    ranks = greater.select(value, (F.col("__greater") + 1).alias(out))
    # Left join: a row whose value is null keeps its place with a null rank.
    return df.join(ranks, on=value, how="left")


def top_n(df: DataFrame, order: Order, n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows);
    the positions are then numbered over at most n rows.
    """
    head = df.orderBy(*sort_columns(order)).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*sort_columns(order))))
