"""Generated tables do not depend on partitioning and stay in their ranges."""

from pyspark.sql import functions as F

from callgrid.functions import intervals
from callgrid.operators import cleaning
from callgrid.sources import generate


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_same_rows_under_any_partitioning(spark):
    for make in (
        lambda p: generate.generate_users(spark, 300, partitions=p),
        lambda p: generate.generate_calls(spark, 500, 300, 20, partitions=p),
        lambda p: generate.generate_geo_records(spark, 200, partitions=p),
    ):
        assert _rows(make(1)) == _rows(make(7))


def test_calls_stay_in_range(spark):
    calls = generate.generate_calls(spark, 2000, 50, 5)
    row = calls.agg(
        F.min("caller_user_id"), F.max("callee_user_id"), F.max("caller_tower_id"),
        F.min((F.col("call_end_date_time") - F.col("call_start_date_time")).cast("interval second").cast("bigint")),
        F.max((F.col("call_end_date_time") - F.col("call_start_date_time")).cast("interval second").cast("bigint")),
    ).first()
    assert row[0] >= 1 and row[1] <= 50 and row[2] <= 5
    assert 10 <= row[3] and row[4] <= 3600


def test_flat_spans_parse_back_to_the_duration(spark):
    flat = generate.generate_flat_records(spark, 300)
    seconds = flat.select(intervals.span_text_to_seconds("call_duration").alias("s"),
                          F.col("call_end_date_time").cast("timestamp_ntz").alias("e"),
                          F.col("call_start_date_time").cast("timestamp_ntz").alias("b"))
    bad = seconds.where(F.col("s").isNull() | (F.col("s") != (F.col("e") - F.col("b")).cast("interval second").cast("bigint")))
    assert bad.count() == 0


def test_geo_records_are_clean(spark):
    geo = generate.generate_geo_records(spark, 500)
    assert cleaning.drop_null_rows(geo).count() == 500
    r = geo.agg(F.min("caller_latitude"), F.max("caller_latitude"), F.min("callee_longitude"), F.max("callee_longitude")).first()
    assert 5.9 <= r[0] and r[1] <= 9.9 and 79.4 <= r[2] and r[3] <= 81.9
