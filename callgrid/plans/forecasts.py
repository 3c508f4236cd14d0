"""Forecasts from past calls: load of each tower, and callers about to leave.

Both are tried on the latest part of the data, which they never learn from.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.plans.incremental import pick_latest_versions
from callgrid.session import work_root
from callgrid.sources import tables

START = "call_start_date_time"
#: A weekday counts as much as the average day until it has been seen this often.
WEEKDAY_WEIGHT = 4


def forecast_tower_load(calls: DataFrame, days: int = 7) -> DataFrame:
    """Calls per caller tower on each of the last ``days`` days, as forecast from before and as counted.

    The forecast is the tower's mean per day, days without calls included, times how
    the weekday compares with others over all towers.  Towers first seen in the
    forecast days have no past to go by and are left out.
    """
    work_root(calls.sparkSession)
    daily = calls.where("caller_tower_id is not null").groupBy("caller_tower_id", F.to_date(START).alias("call_date")).agg(F.count(F.lit(1)).alias("calls")).checkpoint()
    first, last = daily.agg(F.min("call_date"), F.max("call_date")).first()
    empty = calls.sparkSession.createDataFrame([], "caller_tower_id bigint, call_date date, calls bigint, forecast double")
    past_days = (last - first).days + 1 - days if first else 0
    if past_days <= 0:
        return empty
    begin = F.date_add(F.lit(last), 1 - days)
    past = daily.where(F.col("call_date") < begin)
    means = past.groupBy("caller_tower_id").agg((F.sum("calls") / past_days).alias("mean"))
    calendar = calls.sparkSession.range(past_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("call_date"))
    totals = past.groupBy("call_date").agg(F.sum("calls").alias("calls"))
    of_day = calendar.join(totals, "call_date", "left").groupBy(F.weekday("call_date").alias("weekday")).agg(F.count(F.lit(1)), F.coalesce(F.sum("calls"), F.lit(0))).collect()
    usual = sum(n for _, _, n in of_day) / past_days
    factors = {w: (n / usual + WEEKDAY_WEIGHT) / (seen + WEEKDAY_WEIGHT) for w, seen, n in of_day}  # seven at most
    factor = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in factors.items() for x in pair]), F.weekday("call_date")), F.lit(1.0))
    ahead = means.select("*", F.explode(F.sequence(begin, F.lit(last))).alias("call_date"))
    return ahead.join(daily, ["caller_tower_id", "call_date"], "left").select(
        "caller_tower_id", "call_date", F.coalesce("calls", F.lit(0)).alias("calls"), (F.col("mean") * factor).alias("forecast")
    )


def _activity(monthly: DataFrame, base: int) -> DataFrame:
    """Callers active in month ``base``: what they did up to its end, and whether they then lapsed."""
    in_base, known = F.col("month") == base, F.col("month") <= base
    per_caller = monthly.where(F.col("month") <= base + 1).groupBy("caller_user_id").agg(
        F.log1p(F.sum(F.when(in_base, F.col("calls")))).alias("recent"),
        F.log1p(F.sum(F.when(known, F.col("calls"))) / F.count_if(known)).alias("usual"),
        (F.count_if(known) / (base + 1 - F.min("month"))).alias("regular"),
        F.log1p(F.count_if(known)).alias("months"),
        F.max(F.when(in_base, F.col("last_day"))).cast("double").alias("last_day"),
        (F.max("month") == base).cast("int").alias("lapsed"),
    )
    return per_caller.where("recent is not null")


def churn_probabilities(calls: DataFrame) -> DataFrame:
    """For each caller of the month before the latest: the estimated chance of no call next month, and the outcome.

    A logistic regression learns from the month before that, whose outcome lies in
    the past too.  Where all or none lapsed then, everyone gets that share, and a
    half without any example.
    """
    work_root(calls.sparkSession)
    month = F.year(START) * 12 + F.month(START) - 1
    monthly = calls.where("caller_user_id is not null").groupBy("caller_user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.dayofmonth(F.max(START)).alias("last_day")
    ).checkpoint()
    target = monthly.agg(F.max("month")).first()[0] or 0
    inputs = ["recent", "usual", "regular", "months", "last_day"]
    features = VectorAssembler(inputCols=inputs, outputCol="features")
    examples = features.transform(_activity(monthly, target - 2)).select("features", "lapsed").checkpoint()
    rows, share = examples.agg(F.count(F.lit(1)), F.avg("lapsed")).first()
    scored = _activity(monthly, target - 1)
    if rows == 0 or share in (0.0, 1.0):
        return scored.select("caller_user_id", "lapsed", F.lit(share if rows else 0.5).alias("lapse_probability"))
    model = LogisticRegression(labelCol="lapsed", regParam=1e-3).fit(examples)
    log_odds = sum((F.col(name) * float(weight) for name, weight in zip(inputs, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return scored.select("caller_user_id", "lapsed", (1 / (1 + F.exp(-log_odds))).alias("lapse_probability"))


def tower_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tower's calls on the last seven days beside their forecast, to plan capacity."""
    return forecast_tower_load(pick_latest_versions(tables.calls(spark, data_dir)))


def subscriber_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each caller was to fall silent in the latest month, and who did."""
    return churn_probabilities(tables.calls(spark, data_dir))
