"""Wall-clock helpers ignore the session time zone; text parsing is strict."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callgrid.functions import intervals
from callgrid.functions import time as T


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daylight_saving_gap_is_not_shifted(new_york):
    df = new_york.sql(
        "SELECT timestamp_ntz'2024-03-10 02:30:00.700' AS s, timestamp_ntz'2024-03-10 03:10:00.200' AS e"
    )
    row = df.select(
        T.date_text("s").alias("d"),
        T.time_text("s").alias("t"),
        T.hour_of_day("s").alias("h"),
        T.call_month("s").alias("m"),
        T.duration_seconds("s", "e").alias("secs"),
        T.hour_span_label("s", "e").alias("label"),
        T.instant_wall_clock(T.wall_clock_instant("s")).alias("back"),
    ).first()
    assert (row["d"], row["t"], row["h"], row["m"]) == ("2024-03-10", "02:30:00", 2, "2024-03")
    assert row["secs"] == 2399  # 39 min 59.5 s, truncated
    assert row["label"] == "2-3"
    assert row["back"] == dt.datetime(2024, 3, 10, 2, 30, 0, 700000)


def test_negative_duration_truncates_toward_zero(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-01-01 10:00:00.9' AS s, timestamp_ntz'2024-01-01 09:59:58.1' AS e")
    assert df.select(T.duration_seconds("s", "e")).first()[0] == -2


def test_end_from_duration_handles_negative_and_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 28, 23, 59, 50), 20), (dt.datetime(2024, 1, 1), -12), (dt.datetime(2024, 1, 1), None)],
        "s timestamp_ntz, d bigint",
    )
    got = [r[0] for r in df.select(T.end_from_duration("s", "d")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 0, 0, 10), dt.datetime(2023, 12, 31, 23, 59, 48), None]


@pytest.mark.parametrize(
    "text,seconds",
    [
        ("0 days 00:12:34", 754),
        ("-1 days 23:59:48", -12),
        ("2 days 01:00:00", 176400),
        ("00:12:34", None),
        ("about a minute", None),
        ("0 days 24:00:00", None),
        ("0 days 00:60:00", None),
        ("0 day 00:00:01", None),
        (" 0 days 00:00:01", None),
        (None, None),
    ],
)
def test_span_text_to_seconds(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(intervals.span_text_to_seconds("t")).first()[0] == seconds


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-01 07:08:09", dt.datetime(2026, 3, 1, 7, 8, 9)),
        ("2026-13-01 00:00:00", None),
        ("2026/01/01 00:00:00", None),
        ("2026-02-29 10:00:00", None),
        ("2026-1-01 00:00:00", None),
        ("2026-01-01T00:00:00", None),
        ("", None),
        ("not recorded", None),
        (None, None),
    ],
)
def test_strict_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.strict_timestamp("t")).first()[0] == expected


def test_compose_from_split_text(spark):
    df = spark.createDataFrame([("2026-05-06 01:02:03",), ("2026-05-06",), ("2026/05/06 01:02:03",)], "t string")
    d, t = T.split_at_first_space("t")
    got = [r[0] for r in df.select(T.compose_timestamp(d, t)).collect()]
    assert got == [dt.datetime(2026, 5, 6, 1, 2, 3), None, None]


def test_window_start_round_trips_to_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 1, 44, 59),)], "s timestamp_ntz")
    w = df.select(F.window(T.wall_clock_instant("s"), "15 minutes").alias("w"))
    assert w.select(T.instant_wall_clock("w.start")).first()[0] == dt.datetime(2026, 11, 1, 1, 30)
