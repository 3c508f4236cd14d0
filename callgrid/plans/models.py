"""MLlib models of call volume over the hourly mart.

The hourly mart has at most 24 rows, but the operators take feature and
label columns as arguments and aggregate rather than collect, so they also
run on large tables: the split is a seeded hash of the key (independent of
partitioning), and the uniqueness check of a least-squares fit uses the
k x k Gram matrix built by one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.hashing import unit_hash
from callgrid.operators import traffic
from callgrid.plans import record_reports as rr
from callgrid.session import job_folder, work_root

SPLIT_SEED = 42
TEST_FRACTION = 0.2
FOREST_SEED = 42
VOLUME_FEATURES = ("call_start_hour", "total_call_duration")
VOLUME_LABEL = "total_call_count"
PEAK_FEATURES = ("call_start_hour", "total_call_count", "total_call_duration")
PEAK_LABEL = "peak_hour"


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a numeric vector column packing ``features`` in order."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def hash_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: 'test' where md5('<seed>:<key>:split') / 2^32 >= 1 - test_fraction, else 'train'.

    Fails when either side is empty.
    """
    u = unit_hash(seed, key, "split")
    labelled = df.withColumn("split", F.when(u >= 1.0 - test_fraction, F.lit("test")).otherwise(F.lit("train")))
    sides = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sides.get("train") or not sides.get("test"):
        raise ValueError(f"the split leaves a side empty: {sides}")
    return labelled


def random_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` with Spark's ``randomSplit``: about ``test_fraction`` test rows.

    Unlike :func:`hash_split`, the outcome depends on how ``df`` is
    partitioned; use it where that is acceptable.  Fails when a side is empty.
    """
    train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    labelled = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    sides = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sides.get("train") or not sides.get("test"):
        raise ValueError(f"the split leaves a side empty: {sides}")
    return labelled


def constant_label(df: DataFrame, label: str) -> bool:
    """Whether all rows, one at least, have the same label."""
    return (df.agg(F.stddev_pop(F.col(label).cast("double")).alias("sd")).first()["sd"] or 0.0) == 0.0


def require_unique_fit(df: DataFrame, features: Sequence[str], label: str) -> None:
    """Check that a least-squares fit with intercept is unique.

    Raises when the centred features are linearly dependent.  Only the k x k
    sums of products travel to the driver.
    """
    k = len(features)
    cols = [F.col(c).cast("double") for c in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    if not row["n"]:
        raise ValueError("no training rows")
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    if np.any(scale == 0.0) or row["n"] <= k:
        raise ValueError("the least-squares fit is not unique")
    corr = cov / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() <= 1e-10:
        raise ValueError("the least-squares fit is not unique")


def linear_pipeline(features: Sequence[str], label: str) -> Pipeline:
    """Feature assembly and an unregularised least-squares fit with intercept."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0, fitIntercept=True),
        ]
    )


def forest_pipeline(features: Sequence[str], label: str, seed: int = FOREST_SEED) -> Pipeline:
    """Feature assembly and a seeded random-forest regression with default settings."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol=label, seed=seed),
        ]
    )


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with intercept; a constant label gives zero coefficients."""
    require_unique_fit(train, features, label)
    return linear_pipeline(features, label).fit(train)


def linear_coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    """Intercept and coefficients of a fitted linear pipeline."""
    lr = model.stages[-1]
    return float(lr.intercept), [float(v) for v in lr.coefficients]


# ---------------------------------------------------------------- jobs


def stored_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart checkpointed once: model steps run several actions over it,
    and each would otherwise re-run the cleaning of the whole feed."""
    work_root(spark)
    return rr.hourly_mart(spark, data_dir).checkpoint(eager=True)


def hourly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart of ``data_dir`` with its train/test ``split`` column."""
    return hash_split(stored_hourly_mart(spark, data_dir), "call_start_hour")


HOUR_FEATURES_SQL = f"""
SELECT call_start_hour, [CAST(call_start_hour AS DOUBLE), CAST(total_call_duration AS DOUBLE)] AS features,
       total_call_count AS label
FROM ({rr.HOURLY_MART_SQL}) m
"""


def hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's [hour, talk time] as a numeric vector beside its call-count label."""
    mart = rr.hourly_mart(spark, data_dir)
    packed = assemble_features(mart, VOLUME_FEATURES)
    return packed.select(
        "call_start_hour", vector_to_array("features").alias("features"), F.col(VOLUME_LABEL).alias("label")
    )


_U_SQL = "CAST(('0x' || substr(md5('42:' || CAST(call_start_hour AS VARCHAR) || ':split'), 1, 8)) AS BIGINT) / 4294967296.0"
_SPLIT_SQL = f"SELECT m.*, CASE WHEN {_U_SQL} >= 0.8 THEN 'test' ELSE 'train' END AS split FROM ({rr.HOURLY_MART_SQL}) m"
TRAIN_TEST_SPLIT_SQL = f"SELECT call_start_hour, split FROM ({_SPLIT_SQL}) s"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart split about 80/20 by a seeded hash of the hour."""
    return hourly_split(spark, data_dir).select("call_start_hour", "split")


_TRAIN = f"(SELECT * FROM ({_SPLIT_SQL}) s WHERE split = 'train')"
_FIT_SQL = f"""
SELECT (vb * cay - cab * cby) / (va * vb - cab * cab) AS coef_hour,
       (va * cby - cab * cay) / (va * vb - cab * cab) AS coef_duration,
       my, ma, mb, n
FROM (SELECT var_pop(call_start_hour) AS va, var_pop(total_call_duration) AS vb,
             covar_pop(call_start_hour, total_call_duration) AS cab,
             covar_pop(call_start_hour, total_call_count) AS cay,
             covar_pop(total_call_duration, total_call_count) AS cby,
             avg(total_call_count) AS my, avg(call_start_hour) AS ma, avg(total_call_duration) AS mb,
             count(*) AS n
      FROM {_TRAIN} t) g
"""
CALL_VOLUME_LINEAR_SQL = f"""
SELECT my - coef_hour * ma - coef_duration * mb AS intercept, coef_hour, coef_duration, CAST(n AS BIGINT) AS train_rows
FROM ({_FIT_SQL}) f
"""


def call_volume_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of hourly call count on hour and talk time over the training hours."""
    split = hourly_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    model = fit_linear(train, VOLUME_FEATURES, VOLUME_LABEL)
    intercept, (coef_hour, coef_duration) = linear_coefficients(model)
    return train.agg(F.count(F.lit(1)).alias("train_rows")).select(
        F.lit(intercept).alias("intercept"),
        F.lit(coef_hour).alias("coef_hour"),
        F.lit(coef_duration).alias("coef_duration"),
        "train_rows",
    )


SCORE_HOLDOUT_SQL = f"""
SELECT s.call_start_hour, s.total_call_count AS label,
       (f.my - f.coef_hour * f.ma - f.coef_duration * f.mb) + f.coef_hour * s.call_start_hour + f.coef_duration * s.total_call_duration AS prediction,
       s.total_call_count - ((f.my - f.coef_hour * f.ma - f.coef_duration * f.mb) + f.coef_hour * s.call_start_hour + f.coef_duration * s.total_call_duration) AS residual
FROM ({_SPLIT_SQL}) s, ({_FIT_SQL}) f
WHERE s.split = 'test'
"""


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out hours scored by the linear model, with label and residual."""
    split = hourly_split(spark, data_dir)
    model = fit_linear(split.where(F.col("split") == "train"), VOLUME_FEATURES, VOLUME_LABEL)
    scored = model.transform(split.where(F.col("split") == "test"))
    return scored.select(
        "call_start_hour",
        F.col(VOLUME_LABEL).alias("label"),
        F.col("prediction"),
        (F.col(VOLUME_LABEL) - F.col("prediction")).alias("residual"),
    )


def call_volume_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of hourly call count, scored on the held-out hours."""
    split = hourly_split(spark, data_dir)
    model = forest_pipeline(VOLUME_FEATURES, VOLUME_LABEL).fit(split.where(F.col("split") == "train"))
    scored = model.transform(split.where(F.col("split") == "test"))
    return scored.select("call_start_hour", F.col(VOLUME_LABEL).alias("label"), "prediction")


def peak_usage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear score of peak-hour status from hour, call count and talk time (descriptive, not a forecast).

    The peak label is derived from the features themselves, so the fit
    describes the training hours rather than predicting new ones.
    """
    labelled = traffic.peak_hour_label(stored_hourly_mart(spark, data_dir))
    train = hash_split(labelled, "call_start_hour").where(F.col("split") == "train")
    if constant_label(train, PEAK_LABEL):
        constant = train.agg(F.first(PEAK_LABEL).cast("double").alias("intercept"))
        return constant.select("intercept", *[F.lit(0.0).alias(b) for b in ("b_hour", "b_calls", "b_duration")])
    model = fit_linear(train, PEAK_FEATURES, PEAK_LABEL)
    intercept, (b_hour, b_calls, b_duration) = linear_coefficients(model)
    return train.limit(1).select(
        F.lit(intercept).alias("intercept"),
        F.lit(b_hour).alias("b_hour"),
        F.lit(b_calls).alias("b_calls"),
        F.lit(b_duration).alias("b_duration"),
    )


def train_call_volume_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear and forest call-volume models; score the held-out hours with both."""
    split = hourly_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    linear = fit_linear(train, VOLUME_FEATURES, VOLUME_LABEL)
    forest = forest_pipeline(VOLUME_FEATURES, VOLUME_LABEL).fit(train)
    folder = job_folder(spark, "call_volume_models", data_dir)
    linear.write().overwrite().save(f"{folder}/linear")
    forest.write().overwrite().save(f"{folder}/forest")
    by_linear = linear.transform(test).select("call_start_hour", F.col(VOLUME_LABEL).alias("label"), F.col("prediction").alias("linear"))
    by_forest = forest.transform(test).select("call_start_hour", F.col("prediction").alias("forest"))
    return by_linear.join(by_forest, "call_start_hour").select(
        F.col("call_start_hour").cast("bigint").alias("hour"), "label", "linear", "forest"
    )
