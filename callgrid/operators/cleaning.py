"""Cleaning steps for call records.

The published marts clean a feed in a fixed order: exact repeats are kept
once, then rows holding a null (or a NaN in a floating column) are dropped,
and the user and tower marts further keep only non-negative durations.

Both filters are row predicates, so Catalyst moves them below the
de-duplication aggregate and into the Parquet scan; only surviving rows are
shuffled for the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row that repeats in every column.

    Null equals null and NaN equals NaN; text compares exactly, so rows that
    differ only in case, spaces or Unicode form both stay.
    """
    return df.dropDuplicates()


def complete_rows(df: DataFrame) -> Column:
    """True where no column is null and no floating column is NaN.

    Written as plain ``IS NOT NULL`` conjuncts (rather than ``na.drop``) so the
    null checks are pushed into the Parquet scan.
    """
    cond = F.lit(True)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cond = cond & c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or a NaN in any floating column.

    Empty strings and (0, 0) coordinates are values and stay.
    """
    return df.where(complete_rows(df))


def nonnegative_duration(df: DataFrame, column: str = "call_duration") -> DataFrame:
    """Keep rows whose duration is zero or more; negative and null durations go."""
    return df.where(F.col(column) >= 0)


def clean_records(df: DataFrame) -> DataFrame:
    """Exact repeats kept once, then rows with any null or NaN dropped."""
    return drop_null_rows(drop_duplicate_rows(df))


def cleaning_summary(df: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, and how many each step removed.

    One row per step (input, deduplicated, non_null, nonnegative) with its
    position, row count and the rows removed relative to the step before.
    All four counts come from one aggregation over the de-duplicated rows,
    each carrying its number of copies, so the input is scanned once.
    """
    complete = complete_rows(df)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = copies.select(
        F.col("__copies"),
        complete.alias("__complete"),
        (complete & (F.col("call_duration") >= 0)).alias("__nonneg"),
    )
    totals = flagged.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("input"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("__complete")).alias("non_null"),
        F.count_if(F.col("__nonneg")).alias("nonnegative"),
    )
    steps = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("step"), F.lit(i + 1).alias("position"), F.col(name).cast("bigint").alias("row_count"))
                    for i, name in enumerate(["input", "deduplicated", "non_null", "nonnegative"])
                ]
            )
        )
    )
    # Four rows from a single-row aggregate: an unpartitioned window is bounded here.
    previous = F.lag("row_count").over(Window.orderBy("position"))
    return steps.select(
        "step", "position", "row_count", F.coalesce(previous - F.col("row_count"), F.lit(0)).cast("bigint").alias("removed")
    )
