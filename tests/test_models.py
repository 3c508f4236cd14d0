"""Model jobs: forest range and repeatability, peak model against numpy, split failures."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgrid.operators import traffic
from callgrid.plans import models
from callgrid.plans import record_reports as rr


def _train_labels(spark, data_dir):
    split = models.hourly_split(spark, data_dir)
    return [r[0] for r in split.where(F.col("split") == "train").select("total_call_count").collect()]


def test_forest_predictions_lie_in_training_range_and_repeat(spark, sf001):
    labels = _train_labels(spark, sf001)
    first = sorted(tuple(r) for r in models.call_volume_forest(spark, sf001).collect())
    again = sorted(tuple(r) for r in models.call_volume_forest(spark, sf001).collect())
    assert first == again and first
    assert all(min(labels) <= r[2] <= max(labels) for r in first)


def test_saved_models_score_the_test_hours(spark, sf001):
    rows = models.train_call_volume_models(spark, sf001).collect()
    test_hours = {r["call_start_hour"] for r in models.train_test_split(spark, sf001).collect() if r["split"] == "test"}
    assert {r["hour"] for r in rows} == test_hours
    linear = {r["call_start_hour"]: r["prediction"] for r in models.score_holdout(spark, sf001).collect()}
    assert all(abs(r["linear"] - linear[r["hour"]]) < 1e-6 for r in rows)


def test_peak_model_matches_least_squares(spark, sf001):
    mart = rr.hourly_mart(spark, sf001)
    labelled = traffic.peak_hour_label(mart)
    train = models.hash_split(labelled, "call_start_hour").where(F.col("split") == "train").collect()
    x = np.array([[1.0, r["call_start_hour"], r["total_call_count"], r["total_call_duration"]] for r in train])
    y = np.array([float(r["peak_hour"]) for r in train])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    row = models.peak_usage_model(spark, sf001).first()
    got = np.array([row["intercept"], row["b_hour"], row["b_calls"], row["b_duration"]])
    assert np.allclose(got, expected, rtol=1e-5, atol=1e-8)


def test_equal_labels_do_not_make_a_fit_unique(spark):
    df = spark.createDataFrame([(h, 10 + h, 0) for h in range(6)], "a int, b bigint, y int")
    assert models.constant_label(df, "y")
    with pytest.raises(ValueError):
        models.fit_linear(df, ["a", "b"], "y")


def test_one_training_row_is_no_unique_fit(spark):
    with pytest.raises(ValueError):
        models.fit_linear(spark.createDataFrame([(1, 2)], "a int, y int"), ["a"], "y")


def test_dependent_features_fail(spark):
    df = spark.createDataFrame([(h, 2 * h, h % 3) for h in range(8)], "a int, b int, y int")
    with pytest.raises(ValueError):
        models.require_unique_fit(df, ["a", "b"], "y")


def test_split_with_an_empty_side_fails(spark):
    # Hours 0 and 2 both hash into the training side.
    df = spark.createDataFrame([(0,), (2,)], "call_start_hour int")
    with pytest.raises(ValueError):
        models.hash_split(df, "call_start_hour")


def test_split_is_the_seeded_hash(spark, sf001):
    tests = sorted(r["call_start_hour"] for r in models.train_test_split(spark, sf001).collect() if r["split"] == "test")
    assert tests == [1, 10, 12, 20, 21]


def test_random_split_has_both_sides(spark):
    df = spark.range(200).withColumnRenamed("id", "call_start_hour")
    sides = {r["split"]: r["count"] for r in models.random_split(df).groupBy("split").count().collect()}
    assert sides["train"] + sides["test"] == 200 and sides["test"] > 10
