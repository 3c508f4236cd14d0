"""Distribution reports over per-user totals and single-call durations.

Moments and quantile sketches are single aggregations with bounded state.
The histogram and the density curve first reduce the values to one row per
distinct value with its multiplicity, then expand each distinct value to the
fixed grid (30 bins or 200 points) inside a projection and re-aggregate by
grid point; each task sends at most one partial row per grid point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.operators.ordering import ordered_prefix_sum
from callgrid.session import work_root

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
# Relative rank error of the approximate median and quantiles.
QUANTILE_RANK_ERROR = 0.01
DURATION_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def duration_stats(totals: DataFrame, column: str = "total_call_duration") -> DataFrame:
    """Count, mean, sample standard deviation and sample variance of the totals."""
    v = F.col(column).cast("double")
    return totals.agg(
        F.count(F.col(column)).alias("users"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.var_samp(v).alias("variance"),
    )


def _accuracy(rank_error: float) -> int:
    return max(1, int(math.ceil(1.0 / rank_error)))


def median_total(
    totals: DataFrame, column: str = "total_call_duration", rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Approximate median: an observed total whose rank is within ``rank_error * n`` of ceil(n/2)."""
    return totals.agg(
        F.percentile_approx(column, 0.5, _accuracy(rank_error)).cast("bigint").alias("median_total")
    )


def exact_median_total(totals: DataFrame, column: str = "total_call_duration") -> DataFrame:
    """Exact median as the total at rank ceil(n/2), found with a distributed ordering.

    The values are numbered in ascending order by range buckets (see
    :mod:`callgrid.operators.ordering`) rather than gathered into one buffer.
    """
    values = totals.where(F.col(column).isNotNull()).select(F.col(column).alias("__v"))
    numbered = ordered_prefix_sum(values, [("__v", True)], "__position")
    n = numbered.count()
    target = (n + 1) // 2
    picked = numbered.where(F.col("__position") == F.lit(target)).select(F.col("__v").cast("bigint").alias("median_total"))
    return picked if n else totals.sparkSession.createDataFrame([(None,)], "median_total bigint")


def approx_quantiles(
    values: DataFrame,
    column: str = "call_duration",
    probabilities: tuple[float, ...] = DURATION_PROBABILITIES,
    rank_error: float = QUANTILE_RANK_ERROR,
) -> DataFrame:
    """One row per probability p: an observed value of rank within ``rank_error * n`` of ceil(p n)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    sketch = values.agg(F.percentile_approx(column, probs, _accuracy(rank_error)).alias("__q"))
    return sketch.select(
        F.inline(F.arrays_zip(probs.alias("p"), F.col("__q").alias("value")))
    ).select(F.col("p").cast("double"), F.col("value").cast("bigint"))


def _materialized(totals: DataFrame) -> DataFrame:
    """Checkpoint the totals: a summary pass and the main pass then read them
    instead of re-running the aggregation behind them."""
    work_root(totals.sparkSession)
    return totals.checkpoint(eager=True)


def _summary(totals: DataFrame, column: str) -> dict:
    row = totals.agg(
        F.count(F.col(column)).alias("n"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.stddev_samp(F.col(column).cast("double")).alias("s"),
    ).first()
    return row.asDict()


def duration_histogram(
    totals: DataFrame, column: str = "total_call_duration", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """``bins`` equal-width bins from min to max, empty bins included; no rows without values.

    Integer totals are binned with exact integer arithmetic,
    ``least(bins - 1, (x - lo) * bins div (hi - lo))``; equal min and max put
    every value in bin 0.
    """
    spark = totals.sparkSession
    totals = _materialized(totals)
    row = totals.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower_edge double, upper_edge double, users bigint")
    width = hi - lo
    if width == 0:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.expr(f"least({bins - 1}, (cast(`{column}` as bigint) - {int(lo)}) * {bins} div {int(width)})")
    counts = totals.where(F.col(column).isNotNull()).groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("users")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    span = F.lit(float(width))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * span / F.lit(float(bins))).alias("lower_edge"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * span / F.lit(float(bins))).alias("upper_edge"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )


def duration_kde(
    totals: DataFrame, column: str = "total_call_duration", points: int = DENSITY_POINTS
) -> DataFrame:
    """Gaussian kernel density of the totals on ``points`` evenly spaced points.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation (Scott's
    rule); x_i = lo + i (hi - lo) / (points - 1).  No rows for fewer than two
    distinct values.
    """
    spark = totals.sparkSession
    totals = _materialized(totals)
    stats = _summary(totals, column)
    # Two or more distinct values exactly when the minimum is below the maximum.
    if not stats["n"] or not stats["lo"] < stats["hi"]:
        return spark.createDataFrame([], "point int, x double, density double")
    n, lo, hi, s = stats["n"], float(stats["lo"]), float(stats["hi"]), float(stats["s"])
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    distinct = totals.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("m")
    )
    grid = distinct.select("v", "m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(hi - lo) / F.lit(float(points - 1))
    z = (x - F.col("v")) / F.lit(h)
    contrib = F.col("m") * F.exp(-(z * z) / 2)
    return grid.groupBy("point").agg(F.sum(contrib).alias("__k")).select(
        F.col("point").cast("int"),
        (F.lit(lo) + F.col("point") * F.lit(hi - lo) / F.lit(float(points - 1))).alias("x"),
        (F.col("__k") * F.lit(norm)).alias("density"),
    )
