"""Approximate and distribution reports checked against brute force on real tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from callgrid.operators import stats, towers
from callgrid.plans import record_reports as rr
from callgrid.plans import star_reports as sr
from callgrid.sources import tables


def _totals(spark, data_dir):
    from callgrid.operators import users

    return users.per_user_totals(rr.usable(spark, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_error(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = sorted(r[0] for r in _totals(spark, data_dir).select("total_call_duration").collect())
    n = len(values)
    got = rr.duration_median(spark, data_dir).first()["median_total"]
    target = math.ceil(0.5 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quantiles_rank_error_and_order(spark, sf001):
    values = sorted(r[0] for r in rr.usable(spark, sf001).select("call_duration").collect())
    n = len(values)
    rows = rr.approx_duration_quantiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_callers_error(spark, sf001):
    calls = tables.calls(spark, sf001)
    exact = {r[0]: r[1] for r in calls.groupBy("caller_tower_id").agg(F.countDistinct("caller_user_id")).collect()}
    approx = {r["caller_tower_id"]: r["callers"] for r in sr.approx_distinct_callers_per_tower(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_histogram_covers_every_total(spark, sf001):
    n = _totals(spark, sf001).count()
    rows = rr.duration_histogram(spark, sf001).collect()
    assert [r["bin"] for r in sorted(rows, key=lambda r: r["bin"])] == list(range(30))
    assert sum(r["users"] for r in rows) == n


def test_histogram_of_equal_and_no_values(spark):
    equal = spark.createDataFrame([("a", 5), ("b", 5)], "caller_user_name string, total_call_duration bigint")
    rows = stats.duration_histogram(equal).collect()
    assert {r["bin"]: r["users"] for r in rows if r["users"]} == {0: 2}
    empty = spark.createDataFrame([], "caller_user_name string, total_call_duration bigint")
    assert stats.duration_histogram(empty).count() == 0


def test_density_needs_two_distinct_values_and_is_positive(spark, sf001):
    one = spark.createDataFrame([("a", 5), ("b", 5)], "caller_user_name string, total_call_duration bigint")
    assert stats.duration_kde(one).count() == 0
    rows = rr.duration_kde(spark, sf001).collect()
    assert len(rows) == 200 and all(r["density"] > 0 for r in rows)


def test_single_user_has_no_spread(spark):
    one = spark.createDataFrame([("a", 7)], "caller_user_name string, total_call_duration bigint")
    row = stats.duration_stats(one).first()
    assert (row["users"], row["mean"], row["stddev"], row["variance"]) == (1, 7.0, None, None)


def test_tower_distinct_users_counts_ids_not_names(spark):
    rows = spark.createDataFrame(
        [("T", 1, 10), ("T", 2, 5), ("T", 1, 1)], "caller_tower_name string, caller_user_id bigint, call_duration bigint"
    )
    got = towers.tower_distinct_users(rows).first()
    assert (got["total_call_duration"], got["total_users"]) == (16, 2)


def test_exact_median_is_the_middle_rank(spark, sf001):
    values = sorted(r[0] for r in _totals(spark, sf001).select("total_call_duration").collect())
    got = stats.exact_median_total(_totals(spark, sf001)).first()["median_total"]
    assert got == values[math.ceil(0.5 * len(values)) - 1]


def test_empty_feed_gives_empty_or_null_reports(spark):
    from callgrid import schemas
    from callgrid.operators import cleaning, traffic, users

    feed = spark.createDataFrame([], schemas.CALL_RECORDS)
    usable = cleaning.nonnegative_duration(cleaning.clean_records(feed))
    totals = users.per_user_totals(usable)
    mart = traffic.hourly_load(cleaning.clean_records(feed))
    assert stats.approx_quantiles(usable).count() == 0
    assert [tuple(r) for r in stats.median_total(totals).collect()] == [(None,)]
    assert [tuple(r) for r in traffic.peak_threshold(mart).collect()] == [(None,)]
    assert traffic.busiest_hours(mart).count() == 0
    assert stats.duration_histogram(totals).count() == 0
    assert stats.duration_kde(totals).count() == 0
    row = stats.duration_stats(totals).first()
    assert (row["users"], row["mean"], row["stddev"]) == (0, None, None)


def test_tower_usage_can_count_distinct_names(spark):
    rows = spark.createDataFrame(
        [("T", "a", 1), ("T", "a", 2), ("T", "b", 3)], "caller_tower_name string, caller_user_name string, call_duration bigint"
    )
    assert towers.tower_usage(rows).first()["total_users"] == 3
    assert towers.tower_usage(rows, distinct_users=True).first()["total_users"] == 2
